"""Strict whole-number parsing of amounts that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z anchors at the very end; $ would also accept a trailing line break.
_WHOLE_NUMBER = r"^-?[0-9]+\z"


def whole_number(text: Column, type_name: str) -> Column:
    """Text that is an optional minus and digits only, as ``type_name``.

    Decimals (``12.5``), decimal commas (``12,50``), blanks, empty text and
    values that do not fit the type give null; nothing throws.
    """
    return F.when(text.rlike(_WHOLE_NUMBER), text.try_cast(type_name))
