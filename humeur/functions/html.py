"""HTML entity decoding, run inside tasks on Arrow batches.

Spark has no entity decoder, and the HTML5 table holds over 2,000 named
entities, so the standard library's decoder is applied per batch.  Rows
without '&' pass through untouched.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _unescape(value):
    if value is None or "&" not in value:
        return value
    return html.unescape(value)


@pandas_udf(StringType())
def _unescape_batch(texts: pd.Series) -> pd.Series:
    return texts.map(_unescape, na_action="ignore")


def unescape_entities(text: Column) -> Column:
    """Decode named and numeric HTML entities once ('&amp;lt;' gives '&lt;')."""
    return _unescape_batch(text)
