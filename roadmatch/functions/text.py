"""Street-name cleaning: Unicode NFC, trimmed, single spaces, lower case.

Spark has no Unicode normalisation built in, so NFC runs as an Arrow-batched
pandas UDF; callers apply it to distinct names only.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def nfc(names: pd.Series) -> pd.Series:
    """Unicode NFC form of each name (nulls stay null)."""
    return names.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def clean_name(name: Column) -> Column:
    """NFC, trimmed, runs of white space made one space, lower case."""
    return F.lower(F.regexp_replace(F.regexp_replace(nfc(name), r"^\s+|\s+$", ""), r"\s+", " "))
