"""Stable pseudonyms that only the holder of a secret can link to names."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def pseudonyms(names: Column, secret: str, purpose: str) -> Column:
    """The keyed SHA-256 of every text of an array, as hexadecimal text.

    Equal texts have equal pseudonyms, for one ``secret`` and ``purpose``. Empty
    texts stay empty and null stays null. The secret travels inside the function:
    written as an SQL expression it would stand in query plans and event logs.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    key = hmac.digest(secret.encode(), purpose.encode(), "sha256")

    @F.pandas_udf("array<string>")
    def hide(lists: pd.Series) -> pd.Series:
        return lists.map(
            lambda texts: [text and hmac.digest(key, text.encode(), "sha256").hex() for text in texts], na_action="ignore"
        )

    return hide(names)
