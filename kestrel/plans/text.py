"""Word, character and line statistics over document text.

Splitting and counting stay in built-in expressions; every count is a grouped
aggregate with a map-side partial, so a very common word or character costs one
partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.ranking import with_row_number


def words(text: Column) -> Column:
    """Pieces between U+0020 spaces, empty pieces removed (runs of spaces add none)."""
    return F.filter(F.split(text, " ", -1), lambda w: w != "")


def total_words(docs: DataFrame, col: str = "text") -> DataFrame:
    return docs.agg(F.coalesce(F.sum(F.size(words(F.col(col)))), F.lit(0)).cast("long").alias("words"))


def word_frequency(docs: DataFrame, col: str = "text") -> DataFrame:
    """Occurrences of each lower-cased word; punctuation stays part of the word."""
    return (
        docs.filter(F.col(col).isNotNull())
        .select(F.explode(words(F.col(col))).alias("word"))
        .select(F.lower("word").alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def char_frequency(docs: DataFrame, col: str = "text") -> DataFrame:
    """Occurrences of each lower-cased code point, the space excluded.

    ``(?s).`` matches one whole code point, line breaks included, so characters
    outside the basic plane are counted once, not as two halves.
    """
    # Each distinct word is taken apart once and its characters count as often as it occurs.
    chars = F.regexp_extract_all("word", F.lit("(?s)."), 0)
    return (
        word_frequency(docs, col)
        .select("count", F.explode(chars).alias("character"))
        .groupBy("character")
        .agg(F.sum("count").alias("count"))
    )


def text_lines(docs: DataFrame, col: str = "text") -> DataFrame:
    """Lines split at \\n, \\r\\n or \\r; an empty piece after a final break is not a line.

    ``text_hash`` and ``line_no`` tell equal lines apart.
    """
    pieces = F.split(F.col(col), r"\r\n|\r|\n", -1)
    ends_with_break = F.col(col).rlike(r"[\r\n]\z")
    kept = F.when(ends_with_break, F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    return docs.filter(F.col(col).isNotNull()).select(F.xxhash64(col).alias("text_hash"), F.posexplode(kept).alias("line_no", "line"))


def sorted_lines(docs: DataFrame, col: str = "text") -> DataFrame:
    """Every line with its 1-based position in code-point order.

    Spark orders strings by their UTF-8 bytes, which is code-point order. Equal lines
    are ordered by where they come from, so a frequent line is split over tasks.
    """
    return with_row_number(text_lines(docs, col), ["line", "text_hash", "line_no"], "position").select("position", "line")
