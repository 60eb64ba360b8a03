"""Text folding for spotting names that differ only in form.

Spark has no Unicode compatibility normalisation built in, so the fold is an
Arrow-batched pandas UDF; callers apply it to distinct names only.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """NFKC form, surrounding white space removed, then Unicode lower case."""
    return names.str.normalize("NFKC").str.strip().str.lower()


def folded(c: Column | str) -> Column:
    return fold_name(F.col(c) if isinstance(c, str) else c)
