"""Canonical forms of free-text names, for spotting spelling variants."""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BLANK_RUN = re.compile(r"[ \t]+")

# Ship this module's code with the UDF, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def canonical_text(value: str | None) -> str | None:
    """NFC form, spaces and tabs trimmed, inner blank runs made one space, lower case."""
    if value is None:
        return None
    text = unicodedata.normalize("NFC", value)
    return _BLANK_RUN.sub(" ", text.strip(" \t")).lower()


@F.pandas_udf(T.StringType())
def _canonical_udf(values: pd.Series) -> pd.Series:
    return values.map(canonical_text, na_action="ignore")


def canonical_name(name: Column) -> Column:
    """Vectorized :func:`canonical_text`. Spark has no Unicode normalization
    built-in, so callers apply this to distinct names only."""
    return _canonical_udf(name)
