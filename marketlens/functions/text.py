"""Text normalisation for app names.

Spark has no built-in Unicode normalisation, so the name key uses a small
Arrow-batched pandas UDF: Python's ``unicodedata`` does NFC composition and
``str.lower`` applies Unicode case rules.  Callers apply it to distinct names
only (after a partial aggregation), never to every raw row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters stripped from both ends of a name: U+0000 to U+0020.
_EDGE_CHARS = "".join(chr(i) for i in range(0x21))


def name_key_text(name: str | None) -> str | None:
    """NFC form, stripped of U+0000..U+0020 at both ends, lower-cased."""
    if name is None:
        return None
    return unicodedata.normalize("NFC", name).strip(_EDGE_CHARS).lower()


@F.pandas_udf(T.StringType())
def _name_key_udf(names: pd.Series) -> pd.Series:
    return names.map(name_key_text, na_action="ignore")


def name_key(c: Column | str) -> Column:
    """Column form of :func:`name_key_text`."""
    return _name_key_udf(F.col(c) if isinstance(c, str) else c)
