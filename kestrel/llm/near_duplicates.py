"""Near-duplicate documents: MinHash bands find candidates, odd sketches thin them out.

Each document's set of word shingles is reduced to MinHash values. Their bands put
similar documents into common buckets. An odd sketch folds the same MinHash values
into a bitmap by flipping one bit for each, so the number of ones in the XOR of two
bitmaps tells how many values differ, most precisely for high similarities. Pairs whose sketches are
too far apart are dropped; the others are confirmed on their full shingle sets.

Large groups of copies never turn into all their pairs. Documents with equal sets
are one node. In each bucket the nodes are compared with a few centres only. Where that
leaves a bucket in several components, each of its nodes is told how many of its shingles no other
component has: its strangeness. The least strange node, the one most like what all others were
copied from, becomes the bucket's next centre. What is still apart then is compared across
components, except where strangeness alone rules a link out. An odd
sketch of the whole sets, whose XOR never has more ones than the sets have differences,
rules out nearly all other pairs just below the threshold, and no pair above it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.shingles import distinct_per_row, mix, shingle_hashes, word_hashes
from kestrel.session import work_dir

BANDS, ROWS = 32, 4
SKETCH_LONGS = 8
_BITS = 64 * SKETCH_LONGS
_HASHES = BANDS * ROWS
_SET_BITS = 1024
_SLOTS = 1 << 22
_SEEDS = mix(np.arange(1, 2 * _HASHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FACTORS = (_SEEDS[:_HASHES] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (_SEEDS[_HASHES:] >> np.uint64(32)).astype(np.uint32)
SKETCHES = "doc_id long, n_shingles long, set_high long, set_low long, bands array<long>, sketch array<long>, set_sketch array<long>"


def _min_hashes(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One column of ``_HASHES`` minima for each non-empty set, which begins at its start."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty((_HASHES, len(starts)), np.uint32)
    hashed = np.empty_like(values)
    for i in range(_HASHES):
        np.multiply(values, _FACTORS[i], out=hashed)
        np.add(hashed, _SHIFTS[i], out=hashed)
        np.minimum.reduceat(hashed, starts, out=out[i])
    return out


def _band_keys(minima: np.ndarray) -> np.ndarray:
    keys = np.repeat(_SEEDS[:BANDS, None], minima.shape[1], axis=1)
    for i in range(ROWS):
        keys = mix(keys ^ minima[i::ROWS][:BANDS].astype(np.uint64))
    return keys.T


def _odd_sketches(minima: np.ndarray) -> np.ndarray:
    """Each value of each hash function flips one of ``_BITS`` bits."""
    bits = mix(minima.astype(np.uint64) ^ _SEEDS[:_HASHES, None]) % np.uint64(_BITS)
    sets = minima.shape[1]
    flips = np.bincount((bits.astype(np.int64) + np.arange(sets) * _BITS).ravel(), minlength=sets * _BITS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64).reshape(sets, SKETCH_LONGS)


def _set_sketches(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each shingle of a non-empty set, which is sorted and begins at its start, flips one of ``_SET_BITS`` bits."""
    sets = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(shingles))))
    bits = sets * _SET_BITS + (shingles >> np.uint64(64 - _SET_BITS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(bits, prepend=-1))
    odd = bits[first[np.diff(np.append(first, len(bits))) % 2 == 1]]
    octets = np.bincount(odd >> 3, weights=1 << (odd & 7), minlength=len(starts) * _SET_BITS // 8)
    return octets.astype(np.uint8).view(np.int64).reshape(len(starts), _SET_BITS // 64)


def _lists(rows: np.ndarray, filled: np.ndarray) -> pa.Array:
    """One list for each row of the batch; rows that are not filled get an empty one."""
    sizes = np.where(filled, rows.shape[1], 0)
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(rows.ravel().view(np.int64)))


def sketch_documents(documents: DataFrame, width: int) -> DataFrame:
    """Each document's shingle count, the identity of its set, its bucket keys and its odd sketches."""

    def sketch(batches):
        for batch in batches:
            for first, end, words, bounds in word_hashes(batch.column("text")):
                shingles, cuts = distinct_per_row(*shingle_hashes(words, bounds, width))
                sizes = np.diff(cuts)
                filled = sizes > 0
                starts = cuts[:-1][filled]
                identity = np.zeros((2, len(sizes)), np.uint64)
                if len(starts):
                    identity[0][filled] = np.add.reduceat(shingles, starts)
                    identity[1][filled] = np.add.reduceat(mix(shingles ^ _SEEDS[0]), starts)
                    minima = _min_hashes(shingles, starts)
                else:
                    minima = np.zeros((_HASHES, 0), np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, end - first),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(identity[0].view(np.int64)),
                        pa.array(identity[1].view(np.int64)),
                        _lists(np.ascontiguousarray(_band_keys(minima)), filled),
                        _lists(_odd_sketches(minima), filled),
                        _lists(_set_sketches(shingles, starts), filled),
                    ],
                    ["doc_id", "n_shingles", "set_high", "set_low", "bands", "sketch", "set_sketch"],
                )

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(sketch, SKETCHES)


def max_sketch_distance(threshold: float, deviations: float = 5.0) -> int:
    """Ones in the XOR of two odd sketches that pairs at ``threshold`` hardly ever exceed."""
    apart = 2 * _HASHES * (1 - threshold)
    unlike = (1 - 2 / _BITS) ** apart
    ones = _BITS * (1 - unlike) / 2
    # The number of differing values varies, and so does the number of bits they share.
    spread = np.sqrt(4 * _HASHES * threshold * (1 - threshold) * unlike**2 + _BITS * (1 - unlike**2) / 4 - apart * unlike**2)
    return int(np.ceil(ones + deviations * spread))


def _ones_apart(a: str, b: str, longs: int) -> Column:
    ones = [F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(longs)]
    return sum(ones[1:], ones[0])


def _alike(threshold: float) -> Column:
    """Whether sizes (na, nb) and sketches (ka, kb) leave room for a similarity of ``threshold``."""
    sizes = F.least("na", "nb") >= threshold * F.greatest("na", "nb") - 1e-6
    return sizes & (_ones_apart("ka", "kb", SKETCH_LONGS) <= max_sketch_distance(threshold))


def _sets_alike(threshold: float, deviations: float = 6.0) -> Column:
    """Whether sizes (na, nb) and sketches of whole sets (wa, wb) leave room for a similarity of ``threshold``.

    Sets that similar have at most ``differences`` shingles in one of them only, and no
    more ones in the XOR. Large sets flip many bits twice and have fewer ones, by a
    number that hardly ever varies by more than ``deviations``.
    """
    differences = (F.col("na") + F.col("nb")) * ((1 - threshold) / (1 + threshold))
    unlike = F.exp(differences * float(np.log(1 - 2 / _SET_BITS)))
    variance = _SET_BITS * (1 - unlike * unlike) / 4 - differences * unlike * unlike
    expected = _SET_BITS * (1 - unlike) / 2 + deviations * F.sqrt(F.greatest(variance, F.lit(0.0))) + 1
    return _ones_apart("wa", "wb", _SET_BITS // 64) <= F.least(differences + 1e-6, expected)


def _slots_of(ids: DataFrame) -> np.ndarray:
    """One bit for each of ``_SLOTS`` hash values of ``node``, whatever the number of rows."""
    slot = F.pmod(F.xxhash64("node"), F.lit(_SLOTS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 32).cast("int"))
    words = ids.groupBy(F.floor(slot / 32).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits"))
    out = np.zeros(_SLOTS // 32, np.uint32)
    for word, bits in words.collect():
        out[word] = bits
    return np.unpackbits(out.view(np.uint8), bitorder="little").astype(bool)


def _full_sets(nodes: DataFrame, documents: DataFrame, width: int, path: str) -> DataFrame:
    """Columns ``node`` and ``shingles`` for at least the documents in ``nodes``, written to ``path``.

    A bitmap of fixed size keeps the texts of nearly all other documents from being
    hashed and shuffled.
    """
    spark = documents.sparkSession
    needed = spark.sparkContext.broadcast(_slots_of(nodes))

    def sets(batches):
        for batch in batches:
            batch = batch.filter(pa.array(needed.value[batch.column("slot").to_numpy()]))
            for first, end, words, bounds in word_hashes(batch.column("text")):
                shingles, cuts = distinct_per_row(*shingle_hashes(words, bounds, width))
                lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(shingles.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("node").slice(first, end - first), lists], ["node", "shingles"])

    node = F.col("doc_id").cast("long")
    texts = documents.where("doc_id IS NOT NULL").select(node.alias("node"), "text", F.pmod(F.xxhash64(node), F.lit(_SLOTS)).alias("slot"))
    texts.mapInArrow(sets, "node long, shingles array<long>").write.parquet(path)
    return spark.read.parquet(path)


def _confirmed(pairs: DataFrame, documents: DataFrame, width: int, percent: int, path: str) -> DataFrame:
    """The pairs (a, b) whose full shingle sets, written to ``path``, are ``percent`` per cent similar or more."""
    full = _full_sets(pairs.select(F.explode(F.array("a", "b")).alias("node")), documents, width, path)
    common = F.size(F.array_intersect("sa", "sb"))
    return (
        pairs.join(full.select(F.col("node").alias("a"), F.col("shingles").alias("sa")), "a")
        .join(full.select(F.col("node").alias("b"), F.col("shingles").alias("sb")), "b")
        .select("a", "b", common.alias("common"), (F.size("sa") + F.size("sb") - common).alias("union"))
        .where(100 * F.col("common") >= percent * F.col("union"))
        .select("a", "b")
        .distinct()
    )


def _strangeness(members: DataFrame, documents: DataFrame, width: int, path: str) -> DataFrame:
    """For each node of ``members`` (node, component): ``strange``, its shingles that no other component among them has."""
    own = members.select("node", "component").distinct()
    sets = _full_sets(own.select("node"), documents, width, path)
    held = own.join(sets.dropDuplicates(["node"]), "node").select("node", "component", F.explode("shingles").alias("shingle"))
    spread = held.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    lonely = held.join(spread.where("low = high").select("shingle"), "shingle").groupBy("node").agg(F.count(F.lit(1)).alias("strange"))
    return own.select("node").join(lonely, "node", "left").select("node", F.coalesce("strange", F.lit(0)).alias("strange"))


def _room_for_link(percent: int) -> Column:
    """Whether sets of sizes (na, nb) can be similar enough although sa and sb shingles of theirs are in no other component."""
    common = F.least(F.col("na") - F.col("sa"), F.col("nb") - F.col("sb"))
    return 100 * common >= percent * (F.col("na") + F.col("nb") - common)


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 80, centres: int = 4) -> DataFrame:
    """Group documents linked by shingle sets with 100 * intersection >= ``percent`` * union.

    Returns one row per row of ``documents``: ``doc_id``, ``n_shingles`` (the size of
    its set), ``component_id`` (the smallest doc_id it can reach over links, itself
    included) and ``kept`` (doc_id = component_id).

    A text of fewer than ``width`` words has its whole sequence as its one shingle;
    blank and null texts have an empty set and link with nothing. Rows that repeat a
    doc_id are one document, linked by the texts of any of them. A row without a
    doc_id gets the component of the documents with the same set, or null, and is
    kept only in the latter case.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = stored(sketch_documents(documents, width), "sketches")
    named = rows.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = named.groupBy("set_high", "set_low").agg(F.min("doc_id").alias("node"))
    nodes = named.join(classes.select("node"), F.col("doc_id") == F.col("node"), "left_semi").select(
        F.col("doc_id").alias("node"), "n_shingles", "bands", "sketch", "set_sketch"
    )
    entries = nodes.select("node", F.posexplode("bands").alias("band", "bucket"))

    # Each band takes its centre by one of a few orders, so a bucket's members meet
    # several centres over all bands, and the same ones again and again.
    order = F.xxhash64(F.col("band") % centres, "node")
    buckets = entries.groupBy("bucket").agg(
        F.min(F.struct(order.alias("o"), F.col("node").alias("centre"))).alias("first"), F.count(F.lit(1)).alias("n")
    )
    shared = stored(
        entries.join(buckets.where("n > 1").select("bucket", F.col("first.centre").alias("centre")), "bucket").select("node", "bucket", "centre"),
        "buckets",
    )
    sketches = nodes.select("node", "n_shingles", "sketch")

    def side(df: DataFrame, name: str, *others: str | Column) -> DataFrame:
        """The table's columns with ``name`` marking the side of a pair."""
        return df.select(*others, F.col("node").alias(name), F.col("n_shingles").alias("n" + name), F.col("sketch").alias("k" + name))

    to_centres = shared.where("node <> centre").select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()
    close = to_centres.join(side(sketches, "a"), "a").join(side(sketches, "b"), "b").where(_alike(percent / 100)).select("a", "b").distinct()
    pairs = stored(close, "pairs")
    links = stored(_confirmed(pairs, documents, width, percent, f"{folder}/sets"), "links")

    def still_apart(folder_name: str) -> DataFrame:
        """Members of buckets that hold several components: bucket, node, component."""
        joined = connected_components(links, f"{folder}/{folder_name}")
        member = shared.join(joined, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
        split = member.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("bucket")
        return member.join(split, "bucket", "left_semi")

    apart = stored(still_apart("joined"), "apart")
    strange = stored(_strangeness(apart, documents, width, f"{folder}/sets-apart"), "strange")
    whole = nodes.select("node", "n_shingles", "sketch", "set_sketch").join(strange, "node")

    def full_side(df: DataFrame, name: str, *others: str | Column) -> DataFrame:
        return side(df, name, *others, F.col("set_sketch").alias("w" + name), F.col("strange").alias("s" + name))

    similar = _alike(percent / 100) & _room_for_link(percent) & _sets_alike(percent / 100)
    least_strange = F.min(F.struct((F.col("strange") / F.col("n_shingles")).alias("share"), "node", "component"))
    centre = apart.join(whole.select("node", "n_shingles", "strange"), "node").groupBy("bucket").agg(least_strange.alias("c"))
    to_next = (
        apart.join(centre, "bucket")
        .where("component <> c.component")
        .select(F.col("node").alias("a"), F.col("c.node").alias("b"))
        .distinct()
        .join(full_side(whole, "a"), "a")
        .join(full_side(whole, "b"), "b")
        .where(similar)
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
        .join(pairs, ["a", "b"], "left_anti")
    )
    to_next = stored(to_next, "pairs-next")
    links = links.unionByName(stored(_confirmed(to_next, documents, width, percent, f"{folder}/sets-next"), "links-next"))

    open_members = stored(still_apart("joined-next").join(whole, "node"), "open")
    left = full_side(open_members, "a", "bucket", F.col("component").alias("ca"))
    right = full_side(open_members, "b", "bucket", F.col("component").alias("cb"))
    across = (
        left.join(right, "bucket")
        .where((F.col("ca") < F.col("cb")) & similar)
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
        .join(pairs.unionByName(to_next), ["a", "b"], "left_anti")
    )
    across = stored(across, "pairs-across")
    links = links.unionByName(stored(_confirmed(across, documents, width, percent, f"{folder}/sets-across"), "links-across"))

    same_set = named.join(classes, ["set_high", "set_low"]).where("doc_id <> node").select(F.col("node").alias("a"), F.col("doc_id").alias("b"))
    repeated = connected_components(links.unionByName(same_set), folder + "/components")
    own = repeated.select(F.col("node").alias("__node"), "component")
    by_set = classes.join(own, F.col("node") == F.col("__node"), "left").select(
        "set_high", "set_low", F.coalesce("component", "node").alias("component")
    )
    filled = rows.select("doc_id", "n_shingles", "set_high", "set_low").join(by_set, ["set_high", "set_low"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return filled.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def one_of_each_group(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, with all its columns: the one of the smallest doc_id.

    Rows are told apart by doc_id and text together. Different texts without a doc_id,
    or with the same one, are documents of their own, and those that have a doc_id are
    preferred. Of rows that agree in both, one stays.
    """
    keyed = documents.withColumn("__key", F.xxhash64("doc_id", "text"))
    groups = near_duplicate_groups(keyed.select(F.col("__key").alias("doc_id"), "text"), width, percent)
    component = groups.groupBy(F.col("doc_id").alias("__key")).agg(F.min("component_id").alias("component"))
    ids = keyed.groupBy("__key").agg(F.min("doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "__key"))
    kept = component.join(ids, "__key").groupBy("component").agg(first.alias("first")).select(F.col("first.__key").alias("__key"))
    return keyed.join(kept, "__key", "left_semi").dropDuplicates(["__key"]).select(*documents.columns)
