"""Mixing the sources of a corpus to target weights.

Targets follow capped water-filling: the budget is shared by weight, sources that
would need more than ``max_epochs`` of their words are clamped there, and the excess
goes to the others by weight until no target is too high. A source then contributes
whole repetitions of all its documents and one fractional repetition: its documents
in a seeded random order, up to the remaining number of words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.running import with_total_before
from kestrel.operators.ranking import with_row_number
from kestrel.session import broadcast_if_small

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources in code point order, null last, have ``weights`` in turn, repeating. The
    targets add up to ``share`` of all sizes, or to all caps if those are less.
    """
    ranked = with_row_number(sizes, [F.col("source").asc_nulls_last()], "rank")
    turn = F.array(*[F.lit(float(w)) for w in weights])[(F.pmod(F.col("rank") - 1, F.lit(len(weights)))).cast("int")]
    table = ranked.select("source", "source_size", turn.alias("weight"), (F.col("source_size") * float(max_epochs)).alias("cap")).checkpoint()
    budget = share * (table.agg(F.sum("source_size")).first()[0] or 0)
    level, before = 0.0, None
    while level != before:
        before = level
        full = F.col("weight") * level >= F.col("cap")
        clamped, free = table.agg(F.sum(F.when(full, F.col("cap"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not free:
            level = float("inf")
            break
        level = max(level, (budget - (clamped or 0.0)) / free)
    return table.select("source", "source_size", F.least(F.col("weight") * level, "cap").alias("target"))


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float],
    share: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """All rows of ``documents`` with the number of words that the mix takes of each.

    Adds ``size`` (words of the text), ``source_size`` and ``target`` (those of the
    row's source) and ``taken`` (words taken, repetitions counted; at most ``size`` times the
    number of started repetitions). Columns of ``documents`` with these names are replaced.

    The taken words of each source add up to its target, rounded down for repeated
    rows. The same rows and seed give the same mix. Null and blank texts have size 0
    and are never taken; a null source is a source of its own; rows that repeat both
    doc_id and text share what is taken of them evenly.
    """
    own = documents.drop("size", "source_size", "target", "taken")
    place = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = own.select("source", place.alias("place"), word_count(F.col("text")).alias("size"))
    places = sized.groupBy("source", "place").agg(F.sum("size").alias("size")).checkpoint()
    sizes = places.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, max_epochs).checkpoint()

    order = [F.col("source").asc_nulls_last(), F.col("place")]
    running = with_total_before(places, "size", order, "before")
    starts = running.groupBy("source").agg(F.min("before").alias("start"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.try_divide("target", "source_size"))).otherwise(0).cast("long")
    plans = targets.withColumn("whole", whole).withColumn("rest", F.floor(F.col("target") - F.col("whole") * F.col("source_size")))
    plans = plans.join(starts, plans.source.eqNullSafe(starts.source)).drop(starts.source)
    # The place of each source's fractional repetition at which its words run out.
    ends = running.select(F.col("source").alias("s"), "place", "size", "before")
    cut = ends.join(broadcast_if_small(plans), F.col("s").eqNullSafe(F.col("source"))).select(
        F.col("s"), F.col("place").alias("cut"), F.try_divide(F.col("rest") - F.col("before") + F.col("start"), F.col("size")).alias("part")
    ).where("part >= 0 AND part < 1")
    plans = plans.join(cut, F.col("source").eqNullSafe(F.col("s")), "left").select(
        F.col("source").alias("__source"), "source_size", "target", "whole", "cut", "part"
    )
    extra = F.when(F.col("__place") < F.col("cut"), F.col("size")).when(
        F.col("__place") == F.col("cut"), F.floor(F.col("size") * F.col("part") + 1e-6)
    ).otherwise(0)
    mixed = own.withColumn("size", word_count(F.col("text"))).withColumn("__place", place)
    mixed = mixed.join(broadcast_if_small(plans.checkpoint()), F.col("source").eqNullSafe(F.col("__source")))
    return mixed.withColumn("taken", (F.col("whole") * F.col("size") + extra).cast("long")).select(
        *own.columns, "size", "source_size", "target", "taken"
    )


def repeated_documents(documents: DataFrame, weights: Sequence[float], share: float, max_epochs: float, seed: int = 0) -> DataFrame:
    """The mix itself: each document once per repetition, always whole.

    The one document of a source at which its last repetition ends is taken if at least half of
    its words are, so a source misses its target by half a document at most. Has the columns of
    ``documents``, unchanged; documents of which nothing is taken are left out.
    """
    clashing = {c: f"__own_{c}" for c in ("size", "source_size", "target", "taken") if c in documents.columns}
    mixed = mix_sources(documents.withColumnsRenamed(clashing), weights, share, max_epochs, seed)
    times = F.floor(F.try_divide("taken", "size") + 0.5).cast("int")
    copies = mixed.withColumn("__times", times).where("__times > 0").withColumn("__turn", F.explode(F.sequence(F.lit(1), F.col("__times"))))
    return copies.drop("size", "source_size", "target", "taken").withColumnsRenamed({v: k for k, v in clashing.items()}).select(*documents.columns)
