"""Removing lines that many documents repeat, with a growing index of lines already seen.

The index is a set of sorted runs of line hashes in levels. A new batch of lines is
merge-anti-joined with all runs, which leaves the lines never seen before, and adds
those as a run of its own. Whenever a level has ``fan_out`` runs they are merged into
one run of the next level, so an index of n batches has about log(n) runs to join.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import work_dir

SPACES = " \t\n\x0b\f\r"
KEY = ["key_high", "key_low"]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _normal(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(SPACES)), ascii_uppercase, ascii_lowercase)


class SeenLines:
    """Levelled sorted runs of 128-bit line keys in ``folder``, each with the document that brought it."""

    def __init__(self, spark: SparkSession, folder: str, fan_out: int = 2):
        self.spark, self.folder, self.fan_out = spark, folder, fan_out
        self.levels: list[list[str]] = []
        self.written = 0

    def _write(self, rows: DataFrame, level: int) -> None:
        path = f"{self.folder}/{level}-{self.written}"
        rows.repartition(*KEY).sortWithinPartitions(*KEY).write.parquet(path)
        self.written += 1
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def rows(self) -> DataFrame | None:
        """All runs together: each key once, with its ``owner``; None before the first batch."""
        runs = [self.spark.read.parquet(p) for level in self.levels for p in level]
        return reduce(DataFrame.unionByName, runs) if runs else None

    def add(self, lines: DataFrame) -> None:
        """Add a batch with columns ``KEY`` and ``doc_id``: new keys are owned by their largest doc_id in it."""
        own = lines.groupBy(*KEY).agg(F.max("doc_id").alias("owner"))
        seen = self.rows()
        self._write(own if seen is None else own.join(seen, KEY, "left_anti"), 0)
        level = 0
        while len(self.levels[level]) >= self.fan_out:
            merged = reduce(DataFrame.unionByName, [self.spark.read.parquet(p) for p in self.levels[level]])
            self.levels[level] = []
            self._write(merged, level + 1)
            level += 1


def drop_repeated_lines(documents: DataFrame, min_chars: int = 20, min_documents: int = 3, batches: int = 4) -> DataFrame:
    """Drop each repeated line from all documents but the one with the largest doc_id.

    A line's key is the line without white space at its ends and with ``A-Z`` in lower
    case. Keys of at least ``min_chars`` code points that occur in at least
    ``min_documents`` documents are repeated. Documents enter the index of seen lines in
    ``batches`` ranges of doc_id, the largest first, so the first document to bring a key keeps it.

    Returns all rows and columns of ``documents`` plus ``n_lines`` (before dropping),
    ``n_dropped`` and ``kept_text``; columns with these names are replaced. A null or
    empty text is one empty line. Rows with the same doc_id are one document, and rows
    that also share their text lose the same lines. Rows without a doc_id do not count
    as documents and lose every repeated line.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "repeated-lines")
    own = documents.drop("n_lines", "n_dropped", "kept_text")
    text_id = F.xxhash64("text")
    exploded = own.select("doc_id", text_id.alias("text_id"), F.posexplode(_lines(F.col("text"))).alias("position", "line"))
    keyed = exploded.select("doc_id", "text_id", "position", _normal(F.col("line")).alias("line")).where(F.length("line") >= min_chars)
    keyed.select(
        "doc_id", "text_id", "position", F.xxhash64("line").alias("key_high"), F.xxhash64(F.lit(1), "line").alias("key_low")
    ).write.parquet(f"{folder}/keys")
    keys = spark.read.parquet(f"{folder}/keys")

    frequent = keys.groupBy(*KEY).agg(F.count_distinct("doc_id").alias("documents")).where(F.col("documents") >= min_documents)
    keys.join(frequent.select(*KEY), KEY, "left_semi").write.parquet(f"{folder}/repeated")
    repeated = spark.read.parquet(f"{folder}/repeated")

    cuts = repeated.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 10_000)).first()[0] or []
    edges = [None, *sorted(set(cuts)), None]
    seen = SeenLines(spark, f"{folder}/runs")
    for low, high in reversed(list(zip(edges[:-1], edges[1:]))):
        batch = repeated.where("doc_id IS NOT NULL")
        batch = batch if low is None else batch.where(F.col("doc_id") > low)
        seen.add(batch if high is None else batch.where(F.col("doc_id") <= high))

    dropped = (
        repeated.join(seen.rows(), KEY)
        .where(~F.col("doc_id").eqNullSafe(F.col("owner")))
        .groupBy(F.col("doc_id").alias("__doc"), F.col("text_id").alias("__text"))
        .agg(F.array_sort(F.collect_set("position")).alias("__drop"))
    )
    none = F.array().cast("array<int>")
    joined = own.join(dropped, F.col("doc_id").eqNullSafe(F.col("__doc")) & (text_id == F.col("__text")), "left")
    split = joined.withColumn("__lines", _lines(F.col("text"))).withColumn("__drop", F.coalesce("__drop", none))
    # What stays are the stretches between dropped lines.
    edges = F.concat(F.array(F.lit(-1)), F.col("__drop"), F.array(F.size("__lines")))
    marked = split.withColumn("__edges", edges)
    stretches = F.transform(
        F.sequence(F.lit(0), F.size("__edges") - 2),
        lambda i: F.slice("__lines", F.col("__edges")[i] + 2, F.col("__edges")[i + 1] - F.col("__edges")[i] - 1),
    )
    kept = F.when(F.size("__drop") == 0, F.coalesce("text", F.lit(""))).otherwise(F.array_join(F.flatten(stretches), "\n"))
    return marked.select(
        *own.columns, F.size("__lines").cast("long").alias("n_lines"), F.size("__drop").cast("long").alias("n_dropped"), kept.alias("kept_text")
    )
