"""Column expressions against plain-Python statements of their rules, on random text."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from cratekit.functions.numbers import whole_number
from pyspark.sql import functions as F

# Random made-up cells built from JSON punctuation, quotes and blanks.
TEXT = st.one_of(st.none(), st.text(alphabet='"[]{}:, ab\t1-.é', max_size=12))


def repair_rule(cell):
    if cell is None:
        return "[]"
    text = cell.strip('"')
    if not text.startswith("["):
        text = "[" + text
    if not text.endswith("]"):
        text = text + "]"
    return text.replace('""', '"') if cell.startswith('"') else text


def whole_rule(text, bits):
    if text is None or not re.fullmatch(r"-?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


NUMBERS = st.one_of(
    st.none(),
    st.integers(min_value=-(2**70), max_value=2**70).map(str),
    st.text(alphabet="-0123456789.,+ e", max_size=12),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(NUMBERS, min_size=50, max_size=200))
def test_whole_numbers_match_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", whole_number(F.col("t"), "bigint").alias("l"), whole_number(F.col("t"), "int").alias("n")).collect()
    got = {r.i: (r.l, r.n) for r in rows}
    assert [got[i] for i in range(len(texts))] == [(whole_rule(t, 64), whole_rule(t, 32)) for t in texts]
