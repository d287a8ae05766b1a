"""Toxicity scores from character n-grams (Wang and Manning, 2012).

Each n-gram that a text contains counts with its naive Bayes log-count ratio,
how much more often toxic texts contain it than others, and a logistic
regression learns one weight for each of these scaled features. N-grams are
hashed to a fixed number of slots, so a model has the same size for any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratekit.session import stored

#: Labelled texts used for training, at most; they are drawn by a hash.
SAMPLE_TEXTS = 20_000
FEATURES = 1024
TOXIC_FROM = 0.3

_SLOTS_LOG2 = 20
_SLOTS = 1 << _SLOTS_LOG2
_SHORTEST, _LONGEST = 4, 6
_BASE = np.uint32(0x01000193)
_SPREAD = np.uint32(0x9E3779B1)
_RIDGE = 0.05
_NEWTON_STEPS = 12


def ngram_slots(text: str) -> Iterator[np.ndarray]:
    """Slots of all n-grams of ``text``, in lower case with a blank around it; one array per length."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), dtype=np.uint32)
    grams = codes
    for length in range(2, _LONGEST + 1):
        grams = grams[:-1] * _BASE + codes[length - 1 :]
        if length >= _SHORTEST:
            yield ((grams ^ np.uint32(length)) * _SPREAD) >> np.uint32(32 - _SLOTS_LOG2)


@dataclass(frozen=True)
class ToxicityModel:
    """Chosen slots, the weight of each, and the intercept."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float


def _features(text: str, number: np.ndarray) -> np.ndarray:
    """Which chosen n-grams occur in the whole text; ``number`` is -1 for other slots."""
    found = [number[slots] for slots in ngram_slots(text)]
    found = np.concatenate(found) if found else np.empty(0, dtype=np.int32)
    return np.unique(found[found >= 0])


def _numbering(slots: np.ndarray) -> np.ndarray:
    number = np.full(_SLOTS, -1, dtype=np.int32)
    number[slots] = np.arange(len(slots))
    return number


def _log_count_ratios(sample: DataFrame) -> pd.DataFrame:
    """The ``FEATURES`` slots whose ratio differs most surely from zero."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((2, _SLOTS), dtype=np.int32)
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[int(toxic), np.unique(np.concatenate(list(ngram_slots(text))))] += 1
        slots = np.flatnonzero(seen.any(axis=0))
        yield pd.DataFrame({"slot": slots, "clean": seen[0, slots], "toxic": seen[1, slots]})

    counts = stored(
        sample.mapInPandas(count, "slot int, clean long, toxic long")
        .groupBy("slot")
        .agg((F.sum("clean") + 1).alias("clean"), (F.sum("toxic") + 1).alias("toxic")),
        "ngram_counts",
    )
    totals = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).first()
    if totals["clean"] is None:
        return pd.DataFrame({"slot": [], "ratio": []})
    ratio = F.log(F.col("toxic") / totals["toxic"]) - F.log(F.col("clean") / totals["clean"])
    certainty = F.abs(ratio) / F.sqrt(1 / F.col("toxic") + 1 / F.col("clean"))
    return counts.select("slot", ratio.alias("ratio"), certainty.alias("z")).orderBy(F.desc("z"), "slot").limit(
        FEATURES
    ).toPandas()


def _fit(features: list[np.ndarray], toxic: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Ridge logistic regression by Newton's method; returns weights and intercept."""
    x = np.zeros((len(toxic), len(ratios) + 1), dtype=np.float32)
    for row, present in enumerate(features):
        x[row, present] = ratios[present]
    x[:, -1] = 1
    ridge = np.full(x.shape[1], _RIDGE * np.sqrt(max(len(toxic), 1)), dtype=np.float32)
    ridge[-1] = 1e-3
    weights = np.zeros(x.shape[1], dtype=np.float32)
    for _ in range(_NEWTON_STEPS):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (chance - toxic) + ridge * weights
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + np.diag(ridge)
        weights = weights - np.linalg.solve(curve, slope).astype(np.float32)
    return weights[:-1] * ratios, float(weights[-1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> ToxicityModel:
    """Fit a model to ``labels`` (doc_id, toxic 0 or 1) and the texts of ``docs``.

    At most ``sample_texts`` labelled ids are used, drawn by a hash of the id.
    Labels without id or value are left out; an id with several labels is
    toxic if one of them says so. Without labels every score is 0.5.
    """
    chosen = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_texts)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sample = stored(texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "toxicity_sample")
    ratios = _log_count_ratios(sample)
    slots = ratios["slot"].to_numpy(dtype=np.int64)

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = _numbering(slots)
        for batch in batches:
            present = [_features(text, number).astype("<i4").tobytes() for text in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "present": present})

    rows = sample.mapInPandas(mark, "toxic int, present binary").toPandas()
    features = [np.frombuffer(present, dtype="<i4") for present in rows["present"]]
    weights, intercept = _fit(features, rows["toxic"].to_numpy(dtype=np.float32), ratios["ratio"].to_numpy(np.float32))
    return ToxicityModel(slots, weights, intercept)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Chance from 0 to 1 that a whole text is toxic; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        number = _numbering(model.slots)
        totals = [model.intercept + model.weights[_features(text, number)].sum(dtype=float) for text in texts]
        return pd.Series(1 / (1 + np.exp(-np.clip(totals, -500, 500))), dtype=float)

    return score(F.coalesce(text, F.lit("")))


def drop_toxic(docs: DataFrame, model: ToxicityModel, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """``docs`` without those that score ``toxic_from`` or more, all columns as they were."""
    scored = docs.select(F.struct("*").alias("doc"), toxicity(F.col("text"), model).alias("score"))
    return scored.filter(F.col("score") < toxic_from).select("doc.*")
