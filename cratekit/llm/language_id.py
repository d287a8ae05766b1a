"""Language identification by compression.

Each language has a zstandard dictionary of sample text. A text is in the
language whose dictionary compresses it best; how much better than the second
best tells how sure that is.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"

#: Bytes of sample text per language, and the lengths of texts taken for it.
DICTIONARY_BYTES = 112 << 10
SAMPLE_CHARS = (200, 4096)
SAMPLE_TEXTS = 600

#: Below this score a prediction is marked as not reliable.
NARROW_MARGIN = 0.52

_LEVEL = 5
_BLOCK = 16 << 10
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str) -> bytes:
    """Lower-case words of letters, one blank between them."""
    return _NOT_LETTERS.sub(" ", text.lower()).strip().encode()


@dataclass(frozen=True)
class LanguageModel:
    """Sample text by language, in alphabetical order."""

    samples: tuple[tuple[str, bytes], ...]


@lru_cache(maxsize=4)
def _compressors(model: LanguageModel) -> list[zstandard.ZstdCompressor]:
    found = []
    for _, sample in model.samples:
        dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=_LEVEL)
        found.append(zstandard.ZstdCompressor(level=_LEVEL, dict_data=dictionary, write_content_size=False))
    return found


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Dictionaries from labelled ``doc_id``, ``text``, ``lang``.

    A bounded sample is enough: per language, up to ``SAMPLE_TEXTS`` texts drawn
    by a hash, until ``DICTIONARY_BYTES`` are full. Texts of ``SAMPLE_CHARS``
    characters come first; shorter ones, and the beginnings of longer ones, fill
    up what is left. Rows without a letter or language are left out.
    """
    shortest, longest = SAMPLE_CHARS
    taught = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    unsuited = (~F.char_length("text").between(shortest, longest)).cast("int")
    drawn_by = F.struct(unsuited.alias("unsuited"), F.xxhash64("doc_id", "text").alias("hash"))
    taught = taught.select("lang", F.substring("text", 1, longest).alias("text"), drawn_by.alias("draw"))
    slot = F.pmod("draw.hash", F.lit(SAMPLE_TEXTS))
    drawn = taught.groupBy("lang", slot.alias("slot")).agg(F.min("draw").alias("draw"))
    # At most SAMPLE_TEXTS small rows for each language.
    chosen = taught.join(F.broadcast(drawn), ["lang", "draw"]).dropDuplicates(["lang", "draw"])
    samples: dict[str, bytes] = {}
    for lang, text in chosen.orderBy("lang", "draw.unsuited", "slot").select("lang", "text").collect():
        if len(samples.setdefault(lang, b"")) < DICTIONARY_BYTES:
            samples[lang] += letters(text) + b" "
    return LanguageModel(tuple(sorted((lang, sample[:DICTIONARY_BYTES]) for lang, sample in samples.items())))


def _identify(text: str, model: LanguageModel) -> tuple[str, float]:
    content = letters(text)
    if not content or not model.samples:
        return UNDETERMINED, 0.0
    blocks = [content[at : at + _BLOCK] for at in range(0, len(content), _BLOCK)]
    sizes = [sum(len(c.compress(block)) for block in blocks) for c in _compressors(model)]
    best = min(range(len(sizes)), key=sizes.__getitem__)
    second = min((size for at, size in enumerate(sizes) if at != best), default=len(content) + sizes[best])
    return model.samples[best][0], second / (second + sizes[best])


def identify_language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for whole texts.

    The score compares the two best languages' sizes: 0.5 for a tie. Null
    texts and texts without a letter are ``und`` with score 0.
    """

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_identify(text, model) for text in texts], columns=["lang", "score"])

    return identify(F.coalesce(text, F.lit("")))


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``reliable`` for each row."""
    found = docs.select("doc_id", identify_language(F.col("text"), model).alias("found"))
    return found.select(
        "doc_id",
        F.col("found.lang").alias("lang_pred"),
        F.col("found.score").alias("score"),
        (F.col("found.score") >= NARROW_MARGIN).alias("reliable"),
    )
