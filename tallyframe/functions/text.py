"""Text helpers that Spark has no built-in for.

Spark SQL has no Unicode normalization function, so NFC runs as an
Arrow-batched pandas UDF. Callers apply it after aggregating to distinct
values, so it sees one row per distinct string, not one per record.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def nfc(col: Column) -> Column:
    """Unicode NFC normalization of a string column."""
    return _nfc(col)
