"""Text statistics jobs over the documents table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.plans import text as T
from kestrel.session import spread, work_dir
from kestrel.sources import files
from kestrel.sources.tables import read_table


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents").select("text"))


def total_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.total_words(_docs(spark, data_dir))


def word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.word_frequency(_docs(spark, data_dir))


def char_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.char_frequency(_docs(spark, data_dir))


def sort_text_lines(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Sort all lines of all documents and save them as text files, in order.

    The numbered lines are written once as Parquet (the returned table) and the
    text copy is written from it, range-partitioned so the part files, read in
    name order, hold the lines in sorted order.
    """
    out_path = out_path or work_dir(spark, "sorted-lines")
    numbered = T.sorted_lines(_docs(spark, data_dir))
    files.write_parquet(numbered, f"{out_path}/numbered")
    stored = spark.read.parquet(f"{out_path}/numbered")
    files.write_text_lines(stored.repartitionByRange("position").sortWithinPartitions("position"), f"{out_path}/text", ["line"])
    return stored.select("position", "line")


WORDS_CTE = """
WITH w AS (
  SELECT UNNEST(list_filter(string_split(text, ' '), lambda x: x <> '')) AS word FROM documents WHERE text IS NOT NULL
)
"""
TOTAL_WORDS_SQL = WORDS_CTE + "SELECT COUNT(*)::BIGINT AS words FROM w"
WORD_FREQUENCY_SQL = WORDS_CTE + "SELECT LOWER(word) AS word, COUNT(*) AS count FROM w GROUP BY LOWER(word)"
