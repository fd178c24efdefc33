"""Exact top-k search by inner product in three phases with one threshold for all blocks.

Vectors are spread over blocks, and queries meet them block by block. First each block
lists only its few best scores for a query. The k-th best of all lists is a safe
cut-off: nothing below it can be in the result. It goes back to all blocks, and only
those whose list ended above it score their rows again and send what else passes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import work_dir

HITS = "query_id long, vec_id long, score long"
_QUERIES_AT_ONCE = 256


def _whole_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """``vec_id`` and floor(``scale`` * component) of the vectors whose components are all finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    return vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("v"))


def _blocks(vectors: DataFrame, rows: int, name: str) -> tuple[DataFrame, int]:
    """Pack vectors into blocks of about ``rows``: number, ids in ascending order, and components."""
    count = max(1, -(-vectors.count() // rows))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        ids, values = table.column("vec_id").to_numpy(), table.column("v").combine_chunks().flatten().to_numpy()
        return pa.table({f"{name}_block": table.column("block")[:1], f"{name}_ids": [ids.tobytes()], name: [values.astype(np.int64).tobytes()]})

    block = F.pmod(F.xxhash64("vec_id", "v"), F.lit(count)).alias("block")
    packed = vectors.select(block, "vec_id", "v").groupBy("block").applyInArrow(pack, f"{name}_block long, {name}_ids binary, {name} binary")
    return packed, count


def _scores(row: dict, chosen: np.ndarray | None = None):
    """For a few queries at a time: their numbers, and keys of all rows of the block that order them by score, then id."""
    query_ids, ids = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["data_ids"], np.int64)
    queries = np.frombuffer(row["query"], np.int64).reshape(len(query_ids), -1).astype(np.float64)
    data = np.frombuffer(row["data"], np.int64).reshape(len(ids), -1).astype(np.float64)
    chosen = np.arange(len(query_ids)) if chosen is None else chosen
    for start in range(0, len(chosen), _QUERIES_AT_ONCE):
        part = chosen[start : start + _QUERIES_AT_ONCE]
        scores = (queries[part] @ data.T).astype(np.int64)
        keys = scores * len(ids) + np.arange(len(ids) - 1, -1, -1)
        keys[query_ids[part][:, None] == ids[None, :]] = np.iinfo(np.int64).min
        yield part, query_ids, ids, keys


def _best(keys: np.ndarray, n: int) -> np.ndarray:
    n = min(n, keys.shape[1])
    return np.argpartition(keys, keys.shape[1] - n, axis=1)[:, keys.shape[1] - n :]


def _hits(query_ids: np.ndarray, ids: np.ndarray, keys: np.ndarray) -> list[np.ndarray]:
    real = keys > np.iinfo(np.int64).min
    return [query_ids[real], ids[real], keys[real]]


def top_by_inner_product(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: float = 64.0, block_rows: int = 4_096) -> DataFrame:
    """The ``k`` vectors of highest integer inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``; a component x counts as floor(``scale`` * x). Equal
    scores go to the smaller vec_id. A query's own vec_id is no candidate. With fewer than ``k``
    candidates all are returned. Rows without an id, or whose vector is null, empty or
    holds null or non-finite components, take no part. Exactly repeated rows count once;
    vectors must all have the same length. Scores are exact up to 2**53, and up to 2**63 divided by the rows of a block.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "top-k")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    data, blocks = _blocks(_whole_vectors(vectors, scale).distinct(), block_rows, "data")
    asked, _ = _blocks(_whole_vectors(queries, scale).distinct(), block_rows, "query")
    data, asked = stored(data, "data"), stored(asked, "queries")
    to_all = asked.withColumn("data_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    listed = max(1, -(-2 * k // blocks))

    def batch_of(found: list[list[np.ndarray]], **more) -> pa.RecordBatch:
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.RecordBatch.from_arrays(
            [pa.array(c) for c in columns] + [pa.array(np.full(len(columns[0]), v)) for v in more.values()], ["query_id", "vec_id", "score", *more]
        )

    def list_best(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row, found = batch.slice(i, 1).to_pylist()[0], []
                for part, query_ids, ids, keys in _scores(row):
                    best = _best(keys, listed)
                    own = np.take_along_axis(keys, best, axis=1)
                    hits = _hits(np.repeat(query_ids[part], best.shape[1]), ids[best.ravel()], own.ravel())
                    found.append([hits[0], hits[1], hits[2] // len(ids)])
                yield batch_of(found, query_block=row["query_block"], data_block=row["data_block"])

    # Sizes estimated from compressed files, before the copies are made, call for a broadcast,
    # which would put every copy of the queries into the driver's memory.
    lists = stored(to_all.join(data.hint("merge"), "data_block").mapInArrow(list_best, HITS + ", query_block long, data_block long"), "lists")

    best_first = [F.col("score").desc(), F.col("vec_id")]
    ranked = lists.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*best_first)))
    cut = ranked.where(F.col("rank") == k).select("query_id", F.col("score").alias("cut_score"), F.col("vec_id").alias("cut_id"))
    # A full list whose last entry still beats the cut-off may hide more.
    ends = lists.groupBy("query_id", "query_block", "data_block").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("score", (-F.col("vec_id")).alias("id"))).alias("last")
    ).where(F.col("n") >= listed)
    hidden = ends.join(cut, "query_id", "left").where(
        F.col("cut_score").isNull() | (F.struct("last.score", "last.id") > F.struct("cut_score", -F.col("cut_id")))
    )
    open_blocks = hidden.groupBy("query_block", "data_block").agg(F.collect_list(F.struct("query_id", "cut_score", "cut_id")).alias("open"))

    def resolve(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row, found = batch.slice(i, 1).to_pylist()[0], []
                cuts = {o["query_id"]: (o["cut_score"], o["cut_id"]) for o in row["open"]}
                chosen = np.flatnonzero(np.isin(np.frombuffer(row["query_ids"], np.int64), list(cuts)))
                for part, query_ids, ids, keys in _scores(row, chosen):
                    best = _best(keys, k)
                    own = np.take_along_axis(keys, best, axis=1)
                    for q, places, values in zip(query_ids[part], best, own):
                        score, last = cuts[int(q)]
                        hits = _hits(np.full(len(places), q), ids[places], values)
                        scores = hits[2] // len(ids)
                        passes = np.full(len(scores), True) if score is None else (scores > score) | ((scores == score) & (hits[1] <= last))
                        found.append([hits[0][passes], hits[1][passes], scores[passes]])
                yield batch_of(found)

    more = open_blocks.join(asked.hint("merge"), "query_block").join(data.hint("merge"), "data_block").mapInArrow(resolve, HITS)
    everything = lists.select("query_id", "vec_id", "score").unionByName(more).distinct()
    ranks = everything.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*best_first)))
    return ranks.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
