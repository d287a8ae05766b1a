"""Splitting the ``salesowners`` text into owner names.

Three splitting rules are in use, each pinned by the reports built on it:

* commission rule: split on comma-space, keep the list order, trim spaces
  from each piece but look its rank up in the untrimmed list;
* plastic-volume rule: split on a bare comma, pieces untrimmed (optionally
  trimmed of spaces with empty pieces dropped);
* roster rule: split on a comma, trim spaces and tabs, drop empty pieces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLANKS = " \t"


def comma_space_list(owners: Column) -> Column:
    """Ordered list from splitting on the two characters comma-space."""
    return F.split(owners, ", ")


def bare_comma_list(owners: Column, trim: bool = False) -> Column:
    """Pieces split on a bare comma; with ``trim``, spaces trimmed and empties dropped."""
    pieces = F.split(owners, ",")
    if not trim:
        return pieces
    trimmed = F.transform(pieces, lambda p: F.btrim(p, F.lit(" ")))
    return F.filter(trimmed, lambda p: p != "")


def owner_list(owners: Column) -> Column:
    """Owners split on a comma, spaces and tabs trimmed, empty pieces dropped.

    Null text gives an empty list.
    """
    trimmed = F.transform(F.split(owners, ","), lambda p: F.btrim(p, F.lit(_BLANKS)))
    return F.coalesce(F.filter(trimmed, lambda p: p != ""), F.array().cast("array<string>"))


def space_trim(name: Column) -> Column:
    """Remove leading and trailing spaces only; tabs stay."""
    return F.btrim(name, F.lit(" "))
