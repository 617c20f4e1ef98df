"""Text helpers that Spark's built-ins do not cover."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


@F.pandas_udf("string")
def _shortest_double_text(v: pd.Series) -> pd.Series:
    # NULLs are handled outside; inside the batch they arrive as NaN.
    return v.map(lambda x: repr(float(x)) if x == x else "nan")


def shortest_double_text(c: Column) -> Column:
    """The shortest decimal text that reads back to the same double, with at
    least one fractional digit (``1215.2``, ``50.0``); NULL stays NULL.

    Spark's cast to string switches to scientific notation at 10^7, so the
    text comes from Python's round-trip repr in an Arrow batch UDF.
    """
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(_shortest_double_text(c))
