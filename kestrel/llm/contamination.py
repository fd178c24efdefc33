"""Finding short test items inside long training documents.

Comparing MinHash signatures of both sides cannot find a 30-word item in a
20,000-word document: their Jaccard similarity is near zero however well the item is
contained. So only the items are sketched. An item's sketch is the shingles at which
``k`` hash functions take their minima over the item; a document that contains a share
``c`` of the item holds each of them with probability ``c``. Items are partitioned by
size, and each partition has the sketch size and the number of hits that keep the
chance of missing a contained item below ``miss``. Candidates are then verified by
the exact share of the item's shingles that the document holds.

In scripts that put no spaces between words, each letter counts as a word on both
sides. An item too short for a single shingle is looked up as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.shingles import distinct_per_row, mix, shingle_hashes, word_hashes

MATCHES = "doc_id long, item_id long, item_shingles long, found long, containment double"
_TOP = np.uint64(42)
_SEED = np.uint64(0x9E3779B97F4A7C15)
# Letters of Thai, Lao, Burmese, Khmer, Japanese and Chinese, and the first bytes that they have in UTF-8.
_UNSPACED = r"([\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}])"
_UNSPACED_BYTES = np.isin(np.arange(256), [0xE0, 0xE1, *range(0xE3, 0xEA), 0xEF])


def required_hits(k: int, threshold: float, miss: float) -> int:
    """Largest number of hits out of ``k`` that a contained item reaches but for chance ``miss``."""
    below, hits = 0.0, 0
    while hits < k:
        below += comb(k, hits) * threshold**hits * (1 - threshold) ** (k - hits)
        if below > miss:
            break
        hits += 1
    return max(1, hits)


class _Items:
    """The sets and sketches of one slice of the items, laid out for lookups by hash."""

    def __init__(self, sets: list[np.ndarray], samples: int, threshold: float, miss: float):
        self.sets, self.threshold = sets, threshold
        functions = mix((np.arange(samples, dtype=np.uint64) + np.uint64(1)) * _SEED)
        sketches, hits = [], []
        for own in sets:
            # A partition holds the items of one power-of-two size class; an item no larger
            # than its class's sketch is its own sketch, and only exact counts decide.
            if 1 << int(len(own) - 1).bit_length() <= samples:
                sketches.append(own)
                hits.append(int(np.ceil(threshold * len(own) - 1e-9)))
            else:
                sketches.append(np.unique([own[np.argmin(mix(own ^ f))] for f in functions]))
                hits.append(required_hits(len(sketches[-1]), threshold, miss))
        self.hits = np.array(hits, dtype=np.int64)
        keys = np.concatenate(sketches) if sketches else np.zeros(0, np.uint64)
        owners = np.repeat(np.arange(len(sets)), [len(s) for s in sketches])
        order = np.argsort(keys, kind="stable")
        self.keys, self.owners = keys[order], owners[order]
        # One bit for each value of a hash's top 22 bits: most shingles end here.
        self.seen = np.zeros(1 << 22, dtype=bool)
        self.seen[(self.keys >> _TOP).astype(np.int64)] = True

    def matches(self, shingles: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Items whose shingles are in ``shingles`` to the threshold: item number, set size, number found."""
        near = shingles[self.seen[(shingles >> _TOP).astype(np.int64)]]
        if not len(near):
            return
        near = np.unique(near)
        left, right = np.searchsorted(self.keys, near), np.searchsorted(self.keys, near, side="right")
        held = right > left
        if not held.any():
            return
        owners = np.concatenate([self.owners[a:b] for a, b in zip(left[held], right[held])])
        items, counts = np.unique(owners, return_counts=True)
        candidates = items[counts >= self.hits[items]]
        if not len(candidates):
            return
        own = np.unique(shingles)
        for i in candidates:
            item = self.sets[i]
            place = np.minimum(np.searchsorted(own, item), len(own) - 1)
            found = int((own[place] == item).sum())
            if found >= self.threshold * len(item) - 1e-9:
                yield int(i), len(item), found


def _spaced_letters(texts: pa.Array) -> pa.Array:
    """The texts with spaces around every letter of a script that has none between words."""
    data = texts.buffers()[2]
    if not data or not _UNSPACED_BYTES[np.frombuffer(data, np.uint8)].any():
        return texts
    return pc.replace_substring_regex(texts.cast(pa.large_string()), _UNSPACED, r" \1 ")


def _item_sets(items: DataFrame, width: int, shortest: int) -> DataFrame:
    """One row per item of at least ``shortest`` words: its id, its distinct shingles, their number and their width."""

    def sets(batches):
        for batch in batches:
            for first, _, words, bounds in word_hashes(_spaced_letters(batch.column("text"))):
                sizes = np.diff(bounds)
                for own_width in range(min(shortest, width), width + 1):
                    hashes, cuts = distinct_per_row(*shingle_hashes(words, bounds, own_width))
                    for i in np.flatnonzero(sizes >= width if own_width == width else sizes == own_width):
                        own = hashes[cuts[i] : cuts[i + 1]]
                        yield pa.RecordBatch.from_arrays(
                            [batch.column("item_id").slice(first + i, 1), pa.array([own.tobytes()]), pa.array([len(own)]), pa.array([own_width])],
                            ["item_id", "shingles", "n", "width"],
                        )

    return items.select("item_id", "text").mapInArrow(sets, "item_id long, shingles binary, n long, width long")


def _slices(
    items: DataFrame, width: int, threshold: float, samples: int, miss: float, slice_shingles: int, shortest: int
) -> Iterator[Broadcast]:
    """Send the items to the tasks, slice by slice: for each shingle width, the lookup table and the items' own ids."""
    sets = _item_sets(items, width, shortest)
    total = sets.agg(F.sum("n")).first()[0] or 0
    slices = max(1, -(-2 * total // slice_shingles))
    for part in range(slices):
        rows = sets.where(F.pmod(F.xxhash64("shingles"), F.lit(slices)) == part).select("item_id", "shingles", "width").collect()
        tables = []
        for own_width in sorted({r.width for r in rows}):
            same = [r for r in rows if r.width == own_width]
            table = _Items([np.frombuffer(r.shingles, np.uint64) for r in same], samples, threshold, miss)
            tables.append((own_width, table, [r.item_id for r in same]))
        yield items.sparkSession.sparkContext.broadcast(tables)


def _search(texts: pa.Array, tables: list[tuple[int, _Items, list]]) -> Iterator[tuple[int, int | None, int, int]]:
    """Row number, item id, the item's shingles and how many of them the row's text holds."""
    for first, _, words, bounds in word_hashes(_spaced_letters(texts)):
        for width, table, ids in tables:
            hashes, cuts = shingle_hashes(words, bounds, width)
            hit = np.flatnonzero(table.seen[(hashes >> _TOP).astype(np.int64)])
            for i in np.unique(np.searchsorted(cuts, hit, side="right") - 1):
                for item, size, found in table.matches(hashes[cuts[i] : cuts[i + 1]]):
                    yield first + int(i), ids[item], size, found


def find_contained(
    documents: DataFrame,
    items: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    samples: int = 32,
    miss: float = 1e-6,
    slice_shingles: int = 4_000_000,
    shortest: int = 3,
) -> DataFrame:
    """Pairs of a document and an item of which it holds ``threshold`` of the distinct shingles or more.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    further columns are ignored. Every whole text is searched, in the tasks that read
    it and without a shuffle. Items are sent to the tasks in slices of about
    ``slice_shingles`` shingles at most, so memory stays bounded for any number of
    items; each slice costs one scan of the documents.

    Items of ``shortest`` to ``width - 1`` words match where all their words stand in a row.
    Shorter ones match nothing, as any text may hold them by chance; nor do blank and null
    ones. Blank and null documents hold nothing. Repeated rows on either side repeat their pairs, and
    null ids are returned as null.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = None
    for sent in _slices(items, width, threshold, samples, miss, slice_shingles, shortest):

        def pairs(batches, sent=sent):
            for batch in batches:
                if matches := list(_search(batch.column("text"), sent.value)):
                    rows, ids, *numbers = zip(*matches)
                    item_ids, (sizes, counts) = pa.array(ids, pa.int64()), map(np.array, numbers)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(rows)), item_ids, pa.array(sizes), pa.array(counts), pa.array(counts / sizes)],
                        ["doc_id", "item_id", "item_shingles", "found", "containment"],
                    )

        part = texts.mapInArrow(pairs, MATCHES)
        found = part if found is None else found.unionByName(part)
    return found


def without_contained(
    documents: DataFrame,
    items: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    samples: int = 32,
    miss: float = 1e-6,
    slice_shingles: int = 4_000_000,
    shortest: int = 3,
) -> DataFrame:
    """The rows of ``documents`` whose text holds none of the items, with all their columns.

    Arguments and odd cases are those of :func:`find_contained`. Rows are judged one by
    one where they are read, whatever their other columns hold.
    """
    for sent in _slices(items, width, threshold, samples, miss, slice_shingles, shortest):

        def clean(batches, sent=sent):
            for batch in batches:
                keep = np.ones(batch.num_rows, dtype=bool)
                keep[[row for row, *_ in _search(batch.column("text"), sent.value)]] = False
                yield batch.filter(pa.array(keep))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents
