"""Ranked lexical search: the documents that share the most telling terms with each item.

Only terms of the items matter for a score, and many documents look alike through them.
Each document is reduced to its bag: how often it holds each item term, and its length
measure. Documents of one bag are a class. A class is scored once, whatever its size,
and the best classes are then expanded into their documents, smallest doc_id first.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.batches import by_text_bytes
from kestrel.session import broadcast_if_small, work_dir

_TERM = re.compile(rb"[0-9a-z\x80-\xff]+").findall
_BAG = ["m", "terms", "counts"]
_NO_ID = (1 << 63) - 1
_CLASSES = 1_024
_ITEMS = 256
RANKED = "item_id {id}, rank int, doc_id long, score long"


def terms_of(text: str | None) -> list[bytes]:
    """Runs of digits, letters and all characters beyond ASCII, with A-Z as a-z."""
    return _TERM((text or "").encode().lower())


def _bags(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """For each document with terms: their number, and which of ``vocabulary`` it holds how often."""
    known = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def reduce(batches):
        places = known.value
        for part in by_text_bytes(batches):
            ids, sizes, bounds, terms, counts = [], [], [0], [], []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text")):
                found = terms_of(text.as_py())
                if found:
                    held = sorted(Counter(places[t] for t in found if t in places).items())
                    ids.append(doc_id)
                    sizes.append(len(found))
                    terms.extend(t for t, _ in held)
                    counts.extend(c for _, c in held)
                    bounds.append(len(terms))
            cuts = pa.array(bounds, pa.int32())
            lists = [pa.ListArray.from_arrays(cuts, pa.array(v, pa.int32())) for v in (terms, counts)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), "text")
    return rows.mapInArrow(reduce, "doc_id long, n long, terms array<int>, counts array<int>")


def _item_tables(items: list[Counter], size: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of items: the first one's place, the terms of all, and a matrix of how often each item has each term."""
    tables = []
    for first in range(0, len(items), _ITEMS):
        block = items[first : first + _ITEMS]
        terms = sorted(set().union(*block))
        place = np.full(size, -1, np.int32)
        place[terms] = np.arange(len(terms))
        uses = np.zeros((len(terms), len(block)))
        for i, item in enumerate(block):
            uses[place[list(item)], i] = list(item.values())
        tables.append((first, place, uses))
    return tables


class _Best:
    """The ``k`` best classes of each item so far: highest score first, then smallest first document."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.scores = np.zeros((items, 0), np.int64)
        self.firsts = np.zeros((items, 0), np.int64)
        self.places = np.zeros((items, 0), np.int64)

    def add(self, scores: np.ndarray, firsts: np.ndarray, places: np.ndarray) -> None:
        wide = (len(scores), len(firsts))
        scores = np.hstack([self.scores, scores])
        firsts = np.hstack([self.firsts, np.broadcast_to(firsts, wide)])
        places = np.hstack([self.places, np.broadcast_to(places, wide)])
        order = np.lexsort((firsts, -scores), axis=1)[:, : self.k]
        self.scores, self.firsts, self.places = (np.take_along_axis(v, order, 1) for v in (scores, firsts, places))


def _best_classes(classes: DataFrame, items: list[Counter], weights: np.ndarray, k: int) -> DataFrame:
    """Each task's ``k`` best classes for each item, with their bags."""
    shared = classes.sparkSession.sparkContext.broadcast((items, weights))
    # Whole numbers up to 2**53 are exact in floating point, which multiplies matrices far faster.
    exact = float(max((sum(i.values()) for i in items), default=0)) * float(weights.max(initial=0)) * 1e6 < 2**53

    def search(batches):
        items, weights = shared.value
        tables = _item_tables(items, len(weights))
        best = [_Best(uses.shape[1], k) for _, _, uses in tables]
        kept: dict[int, tuple] = {}
        seen = 0
        for whole in batches:
            for start in range(0, whole.num_rows, _CLASSES):
                batch = whole.slice(start, _CLASSES)
                lists = batch.column("terms")
                rows = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
                terms = lists.flatten().to_numpy()
                tf = batch.column("counts").flatten().to_numpy().astype(np.int64)
                m, firsts = batch.column("m").to_numpy(), batch.column("first").to_numpy()
                values = weights[terms] * (1_000_000_000 * tf // (1_000 * tf + 12 * m[rows]))
                for top, (_, place, uses) in zip(best, tables):
                    at = place[terms]
                    own = at >= 0
                    shares = np.zeros((len(lists), len(uses)), np.float64 if exact else np.int64)
                    shares[rows[own], at[own]] = values[own]
                    scores = shares @ (uses if exact else uses.astype(np.int64))
                    top.add(scores.T.astype(np.int64), firsts, seen + np.arange(len(lists)))
                used = {int(p) for top in best for p in np.unique(top.places[top.scores > 0])}
                fresh = sorted(p - seen for p in used if p >= seen)
                kept = {p: bag for p, bag in kept.items() if p in used}
                bags = batch.select(_BAG).take(pa.array(fresh, pa.int64())).to_pylist()
                kept.update((seen + i, tuple(bag.values())) for i, bag in zip(fresh, bags))
                seen += len(lists)
        for top, (first, _, _) in zip(best, tables):
            item, column = np.nonzero(top.scores > 0)
            bags = [kept[p] for p in top.places[item, column].tolist()]
            parts = [pa.array([b[i] for b in bags], t) for i, t in enumerate((pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(item + first, pa.int32()), pa.array(top.scores[item, column]), pa.array(top.firsts[item, column]), *parts],
                ["item", "score", "first", *_BAG],
            )

    return classes.mapInArrow(search, "item int, score long, first long, m long, terms array<int>, counts array<int>")


def _rank_block(documents: DataFrame, items: list, k: int, id_type: str, folder: str) -> DataFrame:
    spark = documents.sparkSession
    found = [Counter(terms_of(i.text)) for i in items]
    vocabulary = {t: n for n, t in enumerate(sorted(set().union(*found)))}
    _bags(documents, vocabulary).write.parquet(f"{folder}/bags")
    bags = spark.read.parquet(f"{folder}/bags")
    n_docs, n_terms = bags.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not n_docs:
        return spark.createDataFrame([], RANKED.format(id=id_type))
    weights = np.zeros(len(vocabulary), np.int64)
    for term, df in bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1_000 * math.log((2 * n_docs + 2) / (2 * df + 1)))

    measure = F.expr(f"75 + (25 * n * {n_docs}L) div {n_terms}L")
    bags = bags.where(F.size("terms") > 0).select("doc_id", measure.alias("m"), "terms", "counts").withColumn("bag", F.xxhash64(*_BAG))
    classes = bags.groupBy("bag", *_BAG).agg(F.min("doc_id").alias("first"))
    coded = [Counter({vocabulary[t]: c for t, c in item.items()}) for item in found]
    nearest = Window.partitionBy("item").orderBy(F.desc("score"), "first")
    best = _best_classes(classes, coded, weights, k).withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k)
    best.withColumn("bag", F.xxhash64(*_BAG)).write.parquet(f"{folder}/classes")
    best = spark.read.parquet(f"{folder}/classes")

    # A class gives an item k documents at most, so its first k are enough.
    wanted = broadcast_if_small(best.select("bag").distinct())
    by_id = Window.partitionBy("bag", *_BAG).orderBy("doc_id")
    members = bags.join(wanted, "bag", "left_semi").withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k).drop("place")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = best.select("item", "score", "bag", *_BAG).join(members, ["bag", *_BAG]).withColumn("rank", F.row_number().over(order))
    names = spark.createDataFrame([(n, i.item_id) for n, i in enumerate(items)], f"item int, item_id {id_type}")
    return (
        ranked.where(F.col("rank") <= k)
        .join(broadcast_if_small(names), "item")
        .select("item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score")
    )


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 20, block_chars: int = 8 << 20) -> DataFrame:
    """The ``k`` documents of highest score for each item, of all ``documents``: item_id, rank, doc_id, score.

    A term weighs floor(1000 * ln((2N + 2) / (2df + 1))), with N documents that have terms,
    df of which hold it. With tf occurrences in a document of n terms it adds its weight times
    10**9 * tf div (1000 * tf + 12 * m), where m = 75 + 25 * n * N div (terms of all documents),
    once for each occurrence in the item. Only scores above 0 count.

    Equal scores go by doc_id, documents without one last. Rows that repeat a doc_id are
    documents of their own. Items that repeat both item_id and text are ranked once; the same
    item_id with another text is ranked apart. Null texts have no terms. Items are
    searched ``block_chars`` characters at a time, each block in one pass over the documents.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "ranked-search")
    own = items.select("item_id", "text").distinct()
    id_type = own.schema["item_id"].dataType.simpleString()
    blocks = 1 + (own.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    ranked = spark.createDataFrame([], RANKED.format(id=id_type))
    for block in range(blocks):
        chosen = own.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if chosen:
            ranked = ranked.unionByName(_rank_block(documents, chosen, k, id_type, f"{folder}/{block}"))
    return ranked
