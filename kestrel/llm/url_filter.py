"""Judging URLs by rules, and by two character language models where no rule fits.

One model is trained on accepted URLs, one on rejected ones. Both are Markov models of
variable order: a character's probability given its longest known context is smoothed
with those given shorter contexts (Witten-Bell). A URL's score is the mean difference of
the log-probabilities per character, and the cut-off is calibrated on URLs held out of training.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import broadcast_if_small

START = "\x02"
MODELS = ("accepted", "rejected")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null.

    A rule such as ``("block", "example.com/en/")`` fits its host and all subdomains if
    the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(text: Column, order: int) -> Column:
    """Each character of a text with the ``order`` characters before it."""
    padded = F.concat(F.lit(START * order), text)
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.substring(padded, i, F.lit(order + 1)))


def gram_scores(grams: DataFrame, order: int = 4, alphabet: int = 256) -> DataFrame:
    """``gram`` and ``score``, the log-ratio of its last character's probability in both models.

    ``grams`` has every gram of ``order`` + 1 characters that will be scored, with the
    number of times it occurs in the training URLs of each model (columns ``MODELS``).
    """
    scored = None
    for length in range(1, order + 2):
        tail = F.substring("gram", order + 2 - length, length)
        counts = grams.groupBy(tail.alias("own")).agg(*[F.sum(m).alias(m) for m in MODELS])
        context = F.substring("own", 1, length - 1)
        totals = counts.groupBy(context.alias("context")).agg(
            *[F.sum(m).alias(f"{m}_all") for m in MODELS], *[F.count_if(F.col(m) > 0).alias(f"{m}_kinds") for m in MODELS]
        )
        joined = counts.withColumn("context", context).join(broadcast_if_small(totals), "context")
        if scored is None:
            joined = joined.withColumns({f"{m}_shorter": F.lit(1.0 / alphabet) for m in MODELS})
        else:
            shorter = scored.select(F.col("own").alias("tail"), *[F.col(f"{m}_p").alias(f"{m}_shorter") for m in MODELS])
            joined = joined.withColumn("tail", F.substring("own", 2, length - 1)).join(broadcast_if_small(shorter), "tail")
        # Never seen contexts leave the shorter context's probability as it is.
        smoothed = {
            f"{m}_p": F.when(F.col(f"{m}_all") == 0, F.col(f"{m}_shorter")).otherwise(
                F.try_divide(F.col(m) + F.col(f"{m}_kinds") * F.col(f"{m}_shorter"), F.col(f"{m}_all") + F.col(f"{m}_kinds"))
            )
            for m in MODELS
        }
        scored = joined.withColumns(smoothed).select("own", *smoothed).checkpoint()
    return scored.select(F.col("own").alias("gram"), (F.log("accepted_p") - F.log("rejected_p")).alias("score"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], order: int = 4, held_out: int = 5) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` (``allow`` or ``block``) and ``score`` to ``pages`` with a ``url``.

    A URL's verdict is that of the longest rule that fits. The URLs that rules allow or
    block also train the two models, which judge all other URLs by host and path. One in ``held_out`` of the
    training URLs calibrates the cut-off instead: it is the score at which equal shares of
    both kinds would be misjudged.

    Null URLs and URLs without ``://`` have an empty host and path, no rule and no score, and are allowed, as
    are all URLs if the rules give examples of one kind only. Repeated rows and other columns stay.
    """
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "score")]
    found = matching_rule(F.col("host"), F.col("path"), rules)
    judged = pages.select(*own, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")).withColumn("__found", found)
    address = F.concat("host", "path")

    urls = judged.groupBy(address.alias("address")).agg(F.count(F.lit(1)).alias("n"), F.first("__found.verdict", True).alias("verdict")).checkpoint()
    trains = F.pmod(F.xxhash64("address"), F.lit(held_out)) != 0
    grams = urls.select("n", F.when(trains, F.col("verdict")).alias("verdict"), F.explode(_grams(F.col("address"), order)).alias("gram"))
    counted = grams.groupBy("gram").agg(
        F.sum(F.when(F.col("verdict") == "allow", F.col("n")).otherwise(0)).alias("accepted"),
        F.sum(F.when(F.col("verdict") == "block", F.col("n")).otherwise(0)).alias("rejected"),
    ).checkpoint()
    scores = gram_scores(counted, order)
    placed = urls.select("address", F.explode(_grams(F.col("address"), order)).alias("gram"))
    scored = placed.join(broadcast_if_small(scores), "gram").groupBy("address").agg(F.avg("score").alias("score"))
    scored = scored.join(urls, "address").checkpoint()

    # Calibration on a histogram of at most 2,001 scores.
    bins = F.round(F.greatest(F.lit(-10.0), F.least(F.lit(10.0), F.col("score"))), 2).alias("bin")
    held = scored.where(~trains & F.col("verdict").isNotNull()).groupBy(bins).agg(
        F.sum(F.when(F.col("verdict") == "allow", F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("verdict") == "block", F.col("n")).otherwise(0)).alias("bad"),
    )
    histogram = sorted(held.collect())
    good, bad = sum(r.good for r in histogram), sum(r.bad for r in histogram)
    cut_off, smallest, good_below, bad_below = float("-inf"), 1.0, 0, 0
    for row, lower in zip(histogram, [histogram[0], *histogram]) if good and bad else []:
        apart = abs(good_below / good - (1 - bad_below / bad))
        if apart < smallest:
            cut_off, smallest = (row.bin + lower.bin) / 2, apart
        good_below, bad_below = good_below + row.good, bad_below + row.bad
    judged = judged.withColumn("__address", address)
    scored = scored.select(F.col("address").alias("__scored"), "score")
    method = F.when(F.col("score") < cut_off, "block").otherwise("allow")
    return judged.join(scored, F.col("__address") == F.col("__scored"), "left").select(
        *own, "host", "path", F.col("__found.rule").alias("rule"), F.coalesce("__found.verdict", method).alias("verdict"), "score"
    )
