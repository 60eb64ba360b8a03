"""Spelling variants, conversation repair and quality rules on small tables made up here, against plain Python."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from depadopt.llm import conversation_repair, quality_rules, spelling_variants

random.seed(8)


# ---- spelling variants ------------------------------------------------------------------

def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long))) if len(long) == len(short) + 1 else False


def expected_groups(words):
    near = {w: [x for x in words if one_edit_apart(w, x)] for w in words}
    best = {w: min(found, key=lambda x: (-words[x], x), default=None) for w, found in near.items()}
    form = {w: x if x and words[x] >= 2 * words[w] else None for w, x in best.items()}
    out = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n, len(near[w]), words.get(form[w])))
    return out


@pytest.mark.parametrize("bucket", [2, 500])
def test_variants_equal_brute_force_whatever_the_bucket_size(spark, monkeypatch, bucket):
    monkeypatch.setattr(spelling_variants.near_counts, "__defaults__", (bucket,))
    words = {"".join(random.choice("aàb") for _ in range(random.randint(5, 7))): random.choice([3, 3, 5, 6, 12, 40]) for _ in range(150)}
    words |= {"aaaaa": 3, "aaaaaa": 6, "aaaaaaa": 12, "far" * 30: 4, "far" * 30 + "s": 9}
    table = spark.createDataFrame([*words.items(), (None, 9)], "word string, n long")
    assert {tuple(r) for r in spelling_variants.group_variants(table).collect()} == expected_groups(words)


def test_words_are_counted_over_whole_texts(spark):
    texts = [None, "", "12 34 !?", "Colour colour COLOUR x" + " y" * 50_000 + " color", "color color-color ÉTUDE étude", "ÉTUDE Étude",
             "ÉTUDE Étude"]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    rows = {tuple(r) for r in spelling_variants.spelling_variants(docs).collect()}
    assert rows == {("colour", None, "colour", 3, 1, None), ("color", None, "color", 4, 1, None), ("Étude", None, "Étude", 5, 0, None)}
    assert spelling_variants.spelling_variants(docs.limit(0)).count() == 0


# ---- conversations ----------------------------------------------------------------------

def cheapest_repair(turns, inserts=2):
    """The least (cost, audit) among all sequences of edits with a few inserts."""
    best = (float("inf"), "")

    def extend(at, cost, audit, roles, left):
        nonlocal best
        if cost > best[0]:
            return
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, audit))
        for role in "ua" * (left > 0):
            extend(at, cost + 5, audit + "I", roles + role, left - 1)
        if at < len(turns):
            turn, extra = turns[at].lower(), 5 * turns[at].isupper()
            extend(at + 1, cost + 2, audit + "D", roles, left)
            if turn != "x":
                extend(at + 1, cost + extra, audit + "K", roles + turn, left)
                for role in "ua":
                    extend(at + 1, cost + extra + 1, audit + "R", roles + role, left)

    extend(0, 0, "", "", inserts)
    return best


def test_repairs_are_the_cheapest():
    short = ["".join(t) for n in range(4) for t in itertools.product("suaoSUAx", repeat=n)]
    longer = ["".join(random.choices("suaoSUAOx", k=5)) for _ in range(300)]
    for turns in short + longer:
        assert conversation_repair.plan_repair(turns)[:2] == cheapest_repair(turns), turns


def test_long_conversations_are_repaired_whole():
    cost, audit, turns = conversation_repair.plan_repair("s" + "ua" * 10_000 + "uu" + "ua" * 10_000)
    assert (cost, len(audit), len(turns)) == (1, 40_003, 40_003)


def test_faulty_conversations(spark):
    # Chat turns made up for this test.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."), (1, 2, "assistant", "So."), (1, 5, "user", " \n"),
        (2, None, "user", "First."), (2, 0, None, "Who am I?"), (2, 1, "user", "Cut o"), (2, 2, "assistant", None),
        (3, 7, "assistant", "Only an answer."), (None, 1, "user", "No id."), (None, 2, "assistant", "None.")]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], "conv_id long, turn long, role string, text string, place string, fault string")
    reports, repaired = conversation_repair.repair_conversations(table)
    assert {tuple(r) for r in reports.collect()} == {
        (1, 2, 1, 1, 0, 1, 4, "KKKDD"), (2, 0, 1, 0, 1, 2, 5, "KRDD"), (3, 0, 0, 0, 0, 0, 2, "D"), (None, 0, 0, 0, 0, 0, 0, "KK")}
    assert {tuple(r) for r in repaired.collect()} == {
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."), (2, 0, "user", "First."),
        (2, 1, "assistant", "Who am I?"), (None, 0, "user", "No id."), (None, 1, "assistant", "None.")}
    assert [df.count() for df in conversation_repair.repair_conversations(table.limit(0))] == [0, 0]


# ---- quality rules ----------------------------------------------------------------------

def prose(n):
    return " ".join(random.choice(("some", "words", "of", "plain", "text", "in", "any", "order,", "then", "more.")) + random.choice("abcdefgh")
                    for _ in range(n))


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(runs)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len({i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(8)}))


def test_statistics_equal_plain_python(monkeypatch):
    repeated = prose(12)
    texts = [None, "", " \n\t", "word", "a b\xa0c\x85d", "É# ü|* \n\n x\nx\nx \nx", f"{repeated} {prose(9)} {repeated}", "a " * 30, prose(5000)]
    for piece in (7, 1 << 20):
        monkeypatch.setattr(quality_rules, "PIECE", piece)
        assert [quality_rules.statistics(t)[:5] for t in texts] == [counted(t) for t in texts]


def test_unusual_documents_are_rejected(spark):
    junk = lambda n: " ".join(w + "%%%" for w in prose(n).split())
    texts = [prose(random.randint(30, 200)) for _ in range(400)] + [junk(random.randint(30, 200)) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, kept string, _s string")
    labels = spark.createDataFrame([(i, int(i < 400)) for i in range(0, 440, 2)], "doc_id long, quality int")
    rules = quality_rules.fit_rules(docs, labels)
    odd = spark.createDataFrame([(900, None, "x", "y"), (901, "", "x", "y"), (902, "a b c d " * 20, "x", "y"), (903, "a b c d " * 20, "x", "y")], docs.schema)
    found = {r.doc_id: r for r in quality_rules.apply_rules(docs.union(odd), rules).collect()}
    assert [found[i].kept for i in range(440)] == [True] * 400 + [False] * 40
    assert all(found[i].base_failed and not found[i].kept for i in range(900, 904)) and found[0]._s == "y"
    assert quality_rules.apply_rules(docs.limit(0), rules).count() == 0
    unlabelled = quality_rules.fit_rules(docs, labels.limit(0))
    assert quality_rules.apply_rules(docs, unlabelled).where("not kept").count() == 0


def test_forest_isolates_far_points_fast():
    usual = np.random.Generator(np.random.PCG64(1)).normal(size=(2000, 3))
    forest = quality_rules.grow_forest(usual, np.full(3, -10.0), np.full(3, 10.0))
    near, far = forest.scores(np.array([[0.0, 0, 0], [9, 9, 9]]))
    assert near < 0.5 < 0.7 < far


def test_forest_counts_every_usual_row():
    usual = np.random.Generator(np.random.PCG64(2)).normal(size=(1500, 3))
    points = np.random.Generator(np.random.PCG64(3)).normal(size=(50, 3))
    once, thrice = (quality_rules.grow_forest(rows, np.full(3, -9.0), np.full(3, 9.0)) for rows in (usual, np.concatenate([usual[::-1]] * 3)))
    assert np.allclose(once.scores(points), thrice.scores(points), atol=1e-12)
