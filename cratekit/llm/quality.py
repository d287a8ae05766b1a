"""Quality rules whose cutoffs are proven to spare good documents.

Each rule rejects documents with too much of something: symbols, repeated
lines or repeated phrases. How much is too much is read off documents known to
be good. For every stratum, such as a language, a cutoff is allowed only if an
exact binomial test shows that it rejects few good documents, with the error
level divided by the number of tests made; the lowest allowed cutoff is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratekit.session import stored

#: Share of good documents that all rules together may reject, and the chance
#: that this is exceeded anywhere.
FALSE_REJECTIONS = 0.02
ERROR_LEVEL = 0.05

#: Cutoffs tried for every rule, fixed before any data is seen.
CUTOFFS = (0.01, 0.015, 0.02, 0.03, 0.04, 0.06, 0.08, 0.1, 0.13, 0.16, 0.2, 0.25, 0.3, 0.4, 0.5, 0.7)

WINDOW_WORDS = 8
_WORD = r"[^\x20\x09-\x0D]+"


def _covered(positions: Column) -> Column:
    """How many words the windows starting at ascending ``positions`` cover."""
    start = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW_WORDS).alias("last"))

    def add(total: Column, at: Column) -> Column:
        fresh = F.least(F.lit(WINDOW_WORDS), at - total["last"])
        return F.struct((total["words"] + fresh).alias("words"), at.alias("last"))

    return F.aggregate(positions, start, add, lambda total: total["words"])


def _repeated_words(windows: Column) -> Column:
    """Words in windows that occur twice or more, from the windows' hashes."""
    ordered = F.array_sort(F.transform(windows, lambda key, at: F.struct(key.alias("key"), at.alias("at"))))

    def again(pairs: Column) -> Column:
        same = F.filter(
            pairs,
            lambda pair, i: (pair["key"] == F.get(pairs, i - 1)["key"]) | (pair["key"] == F.get(pairs, i + 1)["key"]),
        )
        return _covered(F.array_sort(F.transform(same, lambda pair: pair["at"])))

    # The one-element array gives the sorted pairs a name, so they are sorted once.
    several = F.element_at(F.transform(F.array(ordered), again), 1)
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(several)


def measure(docs: DataFrame, *kept: str) -> DataFrame:
    """Counts over each whole text, beside the columns named in ``kept``.

    n_words; word_chars, the characters in words; n_symbols; n_lines and
    n_dup_lines, lines with a word and those equal to an earlier one; and
    n_repeat_words, words inside eight-word windows that occur at least twice.
    A null text has none of anything.
    """
    text = docs.select(*kept, F.coalesce("text", F.lit("")).alias("text"))
    parts = text.select(
        *kept,
        F.regexp_extract_all("text", F.lit(_WORD), F.lit(0)).alias("words"),
        F.filter(F.split("text", "\n", -1), lambda line: line.rlike(_WORD)).alias("lines"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
    )
    hashed = parts.select(
        *kept,
        F.size("words").alias("n_words"),
        F.char_length(F.concat_ws("", "words")).alias("word_chars"),
        "n_symbols",
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.when(
            F.size("words") >= WINDOW_WORDS,
            F.transform(
                F.sequence(F.lit(1), F.size("words") - (WINDOW_WORDS - 1)),
                lambda at: F.xxhash64(F.slice("words", at, WINDOW_WORDS)),
            ),
        )
        .otherwise(F.array().cast("array<bigint>"))
        .alias("windows"),
    )
    counts = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines")
    return hashed.select(
        *kept, *[F.col(c).cast("long").alias(c) for c in counts], _repeated_words(F.col("windows")).cast("long").alias("n_repeat_words")
    )


def _rules() -> dict[str, Column]:
    """What each rule looks at, as a share; null where there is nothing to divide by."""
    return {
        "symbols": F.try_divide("n_symbols", "word_chars"),
        "repeated_lines": F.try_divide("n_dup_lines", "n_lines"),
        "repeated_words": F.try_divide("n_repeat_words", "n_words"),
    }


def log_chance_at_most(k: Column, n: Column, share: float) -> Column:
    """Logarithm of the chance of at most ``k`` successes in ``n`` draws, exactly.

    Adds up binomial terms from 0 to k, each relative to the next one, so
    nothing underflows however large ``n`` is.
    """
    start = F.struct((n * F.log(F.lit(1 - share))).alias("term"), F.lit(1.0).alias("sum"))

    def add(total: Column, i: Column) -> Column:
        ratio = i * (1 - share) / ((n - i + 1) * share)
        return F.struct((total["term"] - F.log(ratio)).alias("term"), (total["sum"] * ratio + 1).alias("sum"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("bigint"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(steps, start, add, lambda total: total["term"] + F.log(total["sum"]))


def certified_cutoffs(good: DataFrame, false_rejections: float = FALSE_REJECTIONS, error: float = ERROR_LEVEL) -> DataFrame:
    """The lowest cutoff of each ``stratum`` and ``rule`` that is proven to be safe.

    ``good`` has a ``stratum`` and the counts of :func:`measure` for good
    documents. With probability ``1 - error`` no stratum loses more than a
    share of ``false_rejections`` of its good documents to all rules together
    (each rule gets an equal part, each test an equal part of ``error``). A
    stratum with too few good documents to prove anything has no cutoff.
    """
    rules = _rules()
    allowed = false_rejections / len(rules)
    above = [
        F.struct(F.lit(rule).alias("rule"), F.lit(cutoff).alias("cutoff"), F.count_if(share > cutoff).alias("rejected"))
        for rule, share in rules.items()
        for cutoff in CUTOFFS
    ]
    counted = stored(good.groupBy("stratum").agg(F.count("*").alias("n"), F.array(*above).alias("tests")), "good_counts")
    tests = len(above) * max(1, counted.count())
    each = counted.select("stratum", "n", F.inline("tests")).filter(F.col("rejected") < F.col("n") * allowed)
    proven = log_chance_at_most(F.col("rejected"), F.col("n"), allowed) <= F.log(F.lit(error / tests))
    return each.filter(proven).groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff"))


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measured`` with ``failed_rules``: rules whose certified cutoff is exceeded.

    Rows of a stratum without cutoffs fail none.
    """
    by_rule = cutoffs.groupBy("stratum").agg(
        *[F.max(F.when(F.col("rule") == rule, F.col("cutoff"))).alias(f"{rule}_cutoff") for rule in _rules()]
    )
    # One row for each stratum that has hundreds of labelled documents.
    joined = measured.join(F.broadcast(by_rule), "stratum", "left")
    failed = [F.when(share > F.col(f"{rule}_cutoff"), F.lit(rule)) for rule, share in _rules().items()]
    return joined.select(*measured.columns, F.array_compact(F.array(*failed)).alias("failed_rules"))


def apply_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measure whole texts of ``docs`` and judge them, with languages as strata.

    ``labels`` (doc_id, quality 0 or 1) names good documents; ids with
    several labels are good if all say so. A null language is a stratum of
    its own. Returns doc_id, stratum, the counts and failed_rules.
    """
    named = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("stratum"), "text")
    measured = stored(measure(named, "doc_id", "stratum"), "quality_counts")
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).filter("quality = 1")
    return judge(measured, certified_cutoffs(measured.join(good, "doc_id")))
