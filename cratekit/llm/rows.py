"""Row numbers for tables whose ids may be null or repeated, and finding a few rows again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratekit.session import stored

#: Bits in one of Spark's bitmaps, bits for each key, and the most bitmaps (16 MB).
_BITMAP_BITS = 1 << 15
_BITS_PER_KEY = 32
_MOST_BITMAPS = 1 << 12


def numbered(docs: DataFrame, at_rest: bool = False) -> DataFrame:
    """``row``, which names each row, and ``doc``, the whole row.

    Every later use must see the same names, so the rows are stored once. Rows
    that are ``at_rest``, read from Parquet files as they are, need no copy: they
    are named by their file and place in it. Keeping the row in one column
    leaves its own column names free of clashes.
    """
    if at_rest:
        place = F.concat_ws("#", "_metadata.file_path", F.col("_metadata.row_index").cast("string"))
        return docs.select(place.alias("row"), F.struct(*docs.columns).alias("doc"))
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "documents")


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of :func:`numbered` rows whose number is not in ``dropped``."""
    return rows.join(dropped.select("row"), "row", "left_anti").select("doc.*")


def sifted(docs: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``docs`` without most of the rows whose ``key`` is not in ``wanted``.

    No wanted row is lost, and a few others stay, so a join should follow. That
    join then moves few texts instead of all of them. Every task looks up hashed
    keys in bitmaps of bounded size; with very many keys, more other rows stay.
    """
    bitmaps = min(_MOST_BITMAPS, wanted.count() * _BITS_PER_KEY // _BITMAP_BITS + 1)
    place = F.pmod(F.xxhash64(key), F.lit(bitmaps * _BITMAP_BITS))
    bitmap, bit = F.shiftright(place, 15), place.bitwiseAND(_BITMAP_BITS - 1)
    marked = wanted.groupBy(bitmap.alias("bitmap")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = (bitmap == F.col("bitmap")) & (F.getbit(byte, bit.bitwiseAND(7).cast("int")) == 1)
    return docs.join(F.broadcast(marked), found, "left_semi")
