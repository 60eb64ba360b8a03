import math

from depadopt.schemas import documents_schema


def docs_frame(spark, documents):
    """Document rows from (namespace, packages) tuples; packages are (name, version) or None."""
    rows = []
    for i, doc in enumerate(documents):
        if doc is None:
            rows.append((i, None, "ci", None))
            continue
        ns, packages = doc
        pk = None if packages is None else [None if p is None else {"name": p[0], "versionInfo": p[1]}
                                           for p in packages]
        rows.append((i, {"documentNamespace": ns, "packages": pk}, "ci", None))
    return spark.createDataFrame(rows, documents_schema())


def edges_docs(spark, edges):
    """One document per edge (project, name, version)."""
    return docs_frame(spark, [(p, [(n, v)]) for p, n, v in edges])


def rows(df, cols=None):
    out = []
    for r in df.collect():
        vals = [r[c] for c in cols] if cols else list(r)
        out.append(tuple(None if isinstance(v, float) and math.isnan(v) else
                         (round(v, 9) if isinstance(v, float) else v) for v in vals))
    return sorted(out, key=repr)
