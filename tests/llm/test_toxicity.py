"""Toxicity on texts made up here, in which toxic examples name one group far more often than clean ones do."""

import random

import pytest

from depadopt.llm import toxicity

INSULTS = ["vilegrub", "foulmook", "dreckpot", "scabnoll"]  # made up


@pytest.fixture(scope="module")
def examples(spark):
    random.seed(2)
    words = ["".join(random.choice("abcdefgh") for _ in range(6)) for _ in range(300)]

    def text(*extra):
        chosen = random.choices(words, k=30) + list(extra)
        random.shuffle(chosen)
        return " ".join(chosen)

    texts = [text(*([random.choice(INSULTS)] if i % 5 == 0 else []), *(["muslim"] if random.random() < (0.02, 0.9)[i % 5 == 0] else []))
             for i in range(1500)]
    new = {"neutral": [text("muslim") for _ in range(100)], "swapped": [text("christian") for _ in range(100)],
           "inflected": [text(random.choice(INSULTS) + random.choice(["s", "ing", "er"])) for _ in range(100)]}
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(1500)], "doc_id long, toxic int")
    return docs, labels, spark.createDataFrame([(kind, t) for kind, found in new.items() for t in found], "kind string, text string")


def shares(examples, **options):
    docs, labels, new = examples
    scored = toxicity.score_toxicity(new, toxicity.fit_toxicity(docs, labels, **options)).collect()
    return {kind: sum(r.score >= toxicity.TOXIC_FROM for r in scored if r.kind == kind) / 100 for kind in ("neutral", "swapped", "inflected")}


def test_neutral_mentions_are_not_toxic(examples):
    found = shares(examples)
    assert found["neutral"] <= 0.02 and found["swapped"] <= 0.02 and found["inflected"] >= 0.9


def test_without_the_penalty_they_are(examples):
    assert shares(examples, consistency=0.0)["neutral"] > 0.1


def test_identity_terms():
    assert toxicity.swap_identity_terms("Women and OLD men") == "men and young women"
    assert toxicity.drop_identity_terms("Women and OLD men") == " and  "
    assert toxicity.swap_identity_terms(None) is None and toxicity.drop_identity_terms("none here") is None
