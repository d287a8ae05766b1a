"""URL verdicts by host and path rules, and by a language model where no rule fits.

The model compares how likely a URL's characters are under two variable-order
Markov models, of accepted and of rejected URLs. Each predicts a character from
up to four before it, backing off smoothly to fewer (a fixed weight on the
shorter context). The logarithm of the ratio is a sum over all substrings of up
to five characters, so it is kept as one weight per substring.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratekit.llm.rows import numbered
from cratekit.llm.text import lower_ascii
from cratekit.session import stored

LONGEST = 5

#: Share of accepted URLs that the calibrated cutoff may block.
WRONGLY_BLOCKED = 0.01

_BACKOFF = 2.0
_ALPHABET = 256
_START, _END = "\x02", "\x03"


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, A to Z in lower case; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule, written ``host/path``, for the host or a parent domain whose path starts so; else null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        inside = (host == domain) | host.endswith(f".{domain}")
        fits.append(F.when(inside & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _marked(url: Column) -> Column:
    """The URL between two marks."""
    return F.concat(F.lit(_START), F.coalesce(url, F.lit("")), F.lit(_END))


def _windows(url: Column) -> Column:
    """The longest substring of up to ``LONGEST`` characters at each end in the marked URL."""

    def cut(text: Column) -> Column:
        ends = F.sequence(F.lit(1), F.char_length(text))
        return F.transform(
            ends, lambda end: F.substring(text, F.greatest(end - LONGEST + 1, F.lit(1)), F.least(end, F.lit(LONGEST)))
        )

    return F.element_at(F.transform(F.array(_marked(url)), cut), 1)


def _substrings(url: Column) -> Column:
    """All substrings of up to ``LONGEST`` characters of the marked URL."""

    def cut(text: Column) -> Column:
        def ending_at(end: Column) -> Column:
            lengths = F.sequence(F.lit(1), F.least(F.lit(LONGEST), end))
            return F.transform(lengths, lambda n: F.substring(text, end - n + 1, n))

        return F.flatten(F.transform(F.sequence(F.lit(1), F.char_length(text)), ending_at))

    return F.element_at(F.transform(F.array(_marked(url)), cut), 1)


def learn_weights(urls: DataFrame) -> DataFrame:
    """``weight`` of each substring ``s``, from ``url`` and ``accepted`` (boolean).

    A substring s, a context h followed by a character, has in each model the
    chance p(s) = (count(s) + b p(s without its first character)) / (count(h) + b).
    Its weight is what the log ratio of p(s) adds to that of the shorter one.
    """
    counts = stored(
        urls.select("accepted", F.explode(_substrings(F.col("url"))).alias("s"))
        .groupBy("s")
        .agg(F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no")),
        "url_substrings",
    )
    total = counts.filter(F.char_length("s") == 1).agg(F.sum("yes").alias("yes"), F.sum("no").alias("no")).first()
    lengths = F.sequence(F.lit(1), F.char_length("s"))
    tails = counts.select("s", F.explode(lengths).alias("n")).select(
        "s", "n", F.expr("right(s, n)").alias("tail"), F.expr("substring(right(s, n), 1, n - 1)").alias("context")
    )
    seen = tails.join(counts.select(F.col("s").alias("tail"), "yes", "no"), "tail").join(
        counts.select(F.col("s").alias("context"), F.col("yes").alias("all_yes"), F.col("no").alias("all_no")),
        "context",
        "left",
    )
    # At most LONGEST rows for each substring, shortest tail first.
    chains = seen.groupBy("s").agg(F.array_sort(F.collect_list(F.struct("n", "yes", "no", "all_yes", "all_no"))).alias("chain"))
    even = F.lit(1.0 / _ALPHABET)

    def extend(state: Column, at: Column) -> Column:
        first = at["n"] == 1

        def chance(count: Column, context: Column, all_urls: int, shorter: Column) -> Column:
            back = F.when(first, F.lit(float(_ALPHABET))).otherwise(_BACKOFF)
            return (count + back * shorter) / (F.when(first, F.lit(all_urls or 0)).otherwise(context) + back)

        return F.struct(
            chance(at["yes"], at["all_yes"], total["yes"], state["yes"]).alias("yes"),
            chance(at["no"], at["all_no"], total["no"], state["no"]).alias("no"),
            (F.log(state["yes"]) - F.log(state["no"])).alias("shorter"),
        )

    start = F.struct(even.alias("yes"), even.alias("no"), F.lit(0.0).alias("shorter"))
    model = chains.select("s", F.aggregate("chain", start, extend).alias("p"), F.element_at("chain", -1).alias("own"))

    def unseen_after(yes: Column, no: Column) -> Column:
        """What a context adds when the character after it was never seen there."""
        return F.log(no + _BACKOFF) - F.log(yes + _BACKOFF)

    gained = F.log("p.yes") - F.log("p.no") - F.col("p.shorter")
    gained = F.when(F.char_length("s") > 1, gained - unseen_after(F.col("own.all_yes"), F.col("own.all_no"))).otherwise(gained)
    as_character = F.when(F.col("s") == _START, 0.0).otherwise(gained)
    as_context = F.when(
        F.col("s").endswith(_END) | (F.char_length("s") == LONGEST), 0.0
    ).otherwise(unseen_after(F.col("own.yes"), F.col("own.no")))
    return model.select("s", (as_character + as_context).alias("weight"))


def score_urls(urls: DataFrame, weights: DataFrame) -> DataFrame:
    """``urls`` with ``score``, the log-likelihood ratio per character; positive speaks for acceptance.

    Every substring ends one window, the longest substring with that end. So
    each different window's weights are added up once, and a URL fetches one
    sum for each of its windows.
    """
    rows = numbered(urls)
    windows = rows.select("row", F.explode(_windows(F.col("doc.url"))).alias("window"))
    counted = stored(windows.groupBy("row", "window").agg(F.count("*").alias("n")), "url_windows")
    ends = counted.select("window").distinct().select("window", F.explode(F.sequence(F.lit(1), F.char_length("window"))).alias("n"))
    known = ends.select("window", F.expr("right(window, n)").alias("s")).join(weights, "s")
    summed = (
        counted.join(known.groupBy("window").agg(F.sum("weight").alias("weight")), "window")
        .groupBy("row")
        .agg(F.sum(F.col("n") * F.col("weight")).alias("sum"))
    )
    length = F.char_length(F.coalesce("doc.url", F.lit(""))) + 1
    return rows.join(summed, "row", "left").select("doc.*", (F.coalesce("sum", F.lit(0.0)) / length).alias("score"))


def judge_urls(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Verdict ``allow`` or ``block`` for each row of ``page_id``, ``url``.

    The longest matching rule decides. URLs decided by rules also teach the
    model: four fifths train it, and on the rest the cutoff is set so that at
    most ``WRONGLY_BLOCKED`` of the accepted ones fall below it. URLs without
    a rule are blocked below the cutoff; without examples of both kinds all
    of them are allowed. Returns page_id, url, host, path, rule, score, verdict.
    """
    parts = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()])
    ruled = ruled.withColumn("ruling", by_rule)
    decided = ruled.filter(F.col("ruling").isNotNull()).select("url", (F.col("ruling") == "allow").alias("accepted"))
    aside = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    weights = stored(learn_weights(decided.filter(~aside)), "url_weights")
    held = score_urls(decided.filter(aside), weights).agg(
        F.percentile_approx(F.when(F.col("accepted"), F.col("score")), WRONGLY_BLOCKED, 10_000).alias("cutoff"),
        F.count_if(~F.col("accepted")).alias("rejected"),
    )
    cutoff, rejected = held.first()
    below = F.col("score") < cutoff if cutoff is not None and rejected else F.lit(False)
    verdict = F.coalesce("ruling", F.when(below, "block").otherwise("allow"))
    return score_urls(ruled, weights).select("page_id", "url", "host", "path", "rule", "score", verdict.alias("verdict"))
