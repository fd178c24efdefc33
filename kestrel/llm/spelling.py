"""Spelling variants: frequent words and the rarer ones that differ from them by one letter.

Changing one letter changes the number of letters of two groups at most: one more here,
one fewer there. So the words stand in a trie by how many letters of each group they have.
A search goes down the trie depth first with one surplus and one deficit to spend, and
only the words at the leaves it reaches are compared letter by letter.

The word's length and its first three counts together also deal the trie out over the
cluster: each such branch is a group of its own, and a word visits the four that it can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import broadcast_if_small, work_dir

LETTERS = r"[A-Za-zÀ-ÿ]+"
# Levels of the trie; any other letter counts for the last one.
LEVELS = ("a", "e", "i", "n", "o", "r", "t", "s", "l", "dc", "um", "gbp")
_BRANCH = "aei"
_BRANCH_WORDS = 200_000
_COMPARED = 4 << 20
_KEYS = ["length", "lead", "piece", "part"]


def words_of(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for each run of Latin letters in the texts, with A-Z as a-z; null texts have none."""
    found = documents.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    # lower() would change accented letters as well.
    plain = F.octet_length("word") == F.length("word")
    return found.withColumn("word", F.when(plain, F.lower("word")).otherwise(F.translate("word", upper, lower)))


def _letters(words: pa.Array, length: int) -> np.ndarray:
    """One row of code points for each word of ``length``."""
    return np.array(words.to_pylist(), dtype=f"<U{length}").view(np.uint32).reshape(len(words), length)


def _group_counts(letters: np.ndarray) -> np.ndarray:
    counts = [np.isin(letters, [ord(c) for c in group]).sum(1) for group in LEVELS]
    return np.stack([*counts, letters.shape[1] - sum(counts)], axis=1).astype(np.int64)


class _Trie:
    """Words by their letter counts, level by level; nodes of a level are numbered in order."""

    def __init__(self, counts: np.ndarray):
        self.order = np.lexsort(counts.T[::-1])
        self.span = int(counts.max()) + 2
        self.edges = []
        node = np.zeros(len(counts), np.int64)
        for level in counts[self.order].T:
            edges, node = np.unique(node * self.span + level, return_inverse=True)
            self.edges.append(edges)
        self.leaves = np.searchsorted(node, np.arange(len(edges) + 1))

    def near(self, counts: np.ndarray, deficit: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """Pairs of a query and a word that has one letter more in one group, and ``deficit`` fewer in a later one.

        Pairs with equal counts come as well if ``deficit`` is 1, marked by True.
        """
        stack = [(0, 1, deficit, np.arange(len(counts)), np.zeros(len(counts), np.int64))]
        while stack:
            level, surplus, deficit, query, node = stack.pop()
            if level == len(self.edges):
                sizes = self.leaves[node + 1] - self.leaves[node]
                place = np.arange(sizes.sum()) + np.repeat(self.leaves[node] - np.cumsum(sizes) + sizes, sizes)
                yield np.repeat(query, sizes), self.order[place], bool(surplus)
                continue
            edges = self.edges[level]
            for change in (0, 1) if surplus else (0, -1) if deficit else (0,):
                key = node * self.span + np.minimum(counts[query, level] + change, self.span - 1)
                child = np.searchsorted(edges, key)
                there = np.flatnonzero(edges[np.minimum(child, len(edges) - 1)] == key)
                if len(there):
                    stack.append((level + 1, surplus - (change > 0), deficit - (change < 0), query[there], child[there]))


def _one_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which rows differ by exactly one replaced letter, or by one letter that only ``long`` has."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(1) == 1
    width = short.shape[1]
    same_until = np.where((differ := short != long[:, :width]).any(1), differ.argmax(1), width)
    shifted = (short != long[:, 1:])[:, ::-1]
    same_from = np.where(shifted.any(1), width - shifted.argmax(1), 0)
    return same_until >= same_from


def _near_words(stored: pa.Table, queries: pa.Table) -> pa.Table:
    """Pairs of near words between one branch of the trie and the words that visit it."""
    found = []
    if stored.num_rows:
        stored = stored.combine_chunks()
        length = stored.column("word_length")[0].as_py()
        letters = _letters(stored.column("word"), length)
        trie = _Trie(_group_counts(letters))
        for size in (length - 1, length):
            own = queries.filter(pc.equal(pc.utf8_length(queries.column("asked")), size)).combine_chunks()
            if not own.num_rows:
                continue
            asked = _letters(own.column("asked"), size)
            for query, word, equal in trie.near(_group_counts(asked), int(size == length)):
                step = max(1, _COMPARED // length)
                for start in range(0, len(query), step):
                    q, w = query[start : start + step], word[start : start + step]
                    near = np.flatnonzero(_one_apart(asked[q], letters[w]))
                    if len(near):
                        a, b = own.take(pa.array(q[near])), stored.take(pa.array(w[near]))
                        pairs = pa.table([a["asked"], a["asked_n"], b["word"], b["n"]], ["a", "n_a", "b", "n_b"])
                        # Words of equal counts find each other both ways.
                        found.append(pairs.filter(pc.less(pairs["a"], pairs["b"])) if equal else pairs)
    empty = pa.table({"a": pa.array([], pa.string()), "n_a": pa.array([], pa.int64()), "b": pa.array([], pa.string()), "n_b": pa.array([], pa.int64())})
    return pa.concat_tables([empty, *found])


def near_pairs(words: DataFrame, branch_words: int = _BRANCH_WORDS) -> DataFrame:
    """All pairs (a, b) of different ``word`` values that differ by one inserted, deleted or replaced letter.

    ``words`` has each word once, with its number ``n``; the pairs carry both as ``n_a`` and
    ``n_b``. Each pair comes once. A branch with more than ``branch_words`` words, or
    visited by more, is searched in pieces.
    """
    lead = F.length("word") - F.length(F.translate("word", _BRANCH, ""))
    placed = words.select("word", "n", F.length("word").alias("length"), lead.alias("lead"))
    # The surplus comes before the deficit, so no word has to visit a branch with a lower count.
    moves = [(0, 0), (0, 1), (1, 0), (1, 1)]
    reach = F.array(*[F.struct((F.col("length") + n).alias("length"), (F.col("lead") + c).alias("lead")) for n, c in moves])
    visits = placed.select("word", "n", F.explode(reach).alias("to")).select("word", "n", "to.*")
    branch = ["length", "lead"]

    def pieces(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*branch).agg(F.ceil(F.count(F.lit(1)) / branch_words).cast("int").alias(name))

    plan = broadcast_if_small(pieces(placed, "pieces").join(pieces(visits, "parts"), branch))

    def dealt(df: DataFrame, names: list[str], own: str, own_number: str, other: str, other_number: str) -> DataFrame:
        """Each row in one of its side's pieces, once for every piece of the other side."""
        row = df.join(plan, branch).withColumn(own, F.pmod(F.xxhash64("word"), F.col(own_number)).cast("int"))
        row = row.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other_number) - 1)))
        # Fresh names for every column, as both sides come from the same table.
        return row.select(*[F.col(c).alias(n) for c, n in zip(["word", "n", *_KEYS], [*names, *[f"{names[0]}_{k}" for k in _KEYS]])])

    stored = dealt(placed, ["word", "n"], "piece", "pieces", "part", "parts").groupBy(*[f"word_{k}" for k in _KEYS])
    queries = dealt(visits, ["asked", "asked_n"], "part", "parts", "piece", "pieces").groupBy(*[f"asked_{k}" for k in _KEYS])
    return stored.cogroup(queries).applyInArrow(_near_words, "a string, n_a long, b string, n_b long")


def _roots(links: DataFrame, folder: str) -> DataFrame:
    """For each ``word`` with a ``form``: the last one reached by going from form to form."""
    spark = links.sparkSession
    roots, step, open_ends = links.select("word", F.col("form").alias("root")), 0, 1
    while open_ends:
        # Each round doubles the number of steps that a word has gone.
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        went = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("open"))
        went.write.parquet(f"{folder}/{step}")
        roots = spark.read.parquet(f"{folder}/{step}")
        open_ends = roots.where("open").limit(1).count()
        roots, step = roots.drop("open"), step + 1
    return roots


def group_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """Trace each word of the column ``word``, one row per occurrence, to the more frequent word it is a variant of.

    Takes words of at least ``min_length`` letters that occur ``min_count`` times or more
    (``n``). Two are near if they differ by one inserted, deleted or replaced letter. A word's
    ``form`` is its most frequent near word (of equal ones the first in code point order) if that occurs
    at least ``times`` times as often, else null; ``form_n`` is how often. ``root`` is the last
    word on the way from form to form, or the word itself. ``n_near`` counts its near words.

    Null words are ignored; an empty table gives an empty result.
    """
    if times <= 1:
        raise ValueError("a form must be more frequent than its variants")
    spark = words.sparkSession
    folder = work_dir(spark, "spelling")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    counted = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = stored(counted.where(F.col("n") >= min_count), "words")
    pairs = stored(near_pairs(vocabulary), "pairs")
    near = pairs.select(F.col("a").alias("word"), F.col("b").alias("other"), F.col("n_b").alias("other_n")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("other"), F.col("n_a").alias("other_n"))
    )
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("minus"), "other")).alias("best"))
    often = -F.col("best.minus") >= times * F.col("n")
    forms = stored(
        vocabulary.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(often, F.col("best.other")).alias("form"), F.when(often, -F.col("best.minus")).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(forms.where("form IS NOT NULL"), f"{folder}/roots")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
