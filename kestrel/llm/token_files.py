"""Token ids of a corpus as Parquet files that can be read in part.

The files hold one row per document, in ascending doc_id order over all files: the
document's id, its number of tokens and the list of its token ids. Token lists are
dictionary-encoded, ids and counts delta-encoded. Small row groups and pages with
their indexes let a reader fetch the tokens of a few documents, or only the counts.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.running import with_total_before
from kestrel.session import shared_root

TOKEN_ROWS = "doc_id long, n_tokens long, ids array<int>"
_BATCH_BYTES = 2 << 20
_KNOWN_PIECES = 400_000
# Where the byte-level pattern always starts a new word: before a space or a line break
# that stands alone between visible characters, after such a line break, and between a
# letter or digit and a full stop or comma. Matches share their ends, hence two passes for spaces.
_SEEN = r"[\pL\pN\pP\pS]"
_HIDDEN = r"[^\pL\pN\pP\pS]"
_SPACE_CUT = (rf"({_SEEN}) ({_SEEN})", "\\1\0 \\2")
_LONE_SPACES_ONLY = (rf"(^|{_HIDDEN}) ", rf" ({_HIDDEN}|$)")
_OTHER_CUTS = ((rf"({_SEEN})\n({_SEEN})", "\\1\0\n\0\\2"), (r"([A-Za-z0-9])([.,])", "\\1\0\\2"))


def _cut(texts: pa.Array) -> pa.Array:
    """Mark the places where a text can be cut with a zero character."""
    # Most texts have no other white space beside their spaces, and need no pattern for them.
    odd = pc.or_(*[pc.match_substring_regex(texts, p) for p in _LONE_SPACES_ONLY])
    plain = pc.replace_substring(pc.if_else(odd, "", texts), " ", "\0 ")
    rest = pc.if_else(odd, texts, "")
    for _ in range(2):
        rest = pc.replace_substring_regex(rest, *_SPACE_CUT)
    cut = pc.if_else(odd, rest, plain)
    for pattern, replacement in _OTHER_CUTS:
        cut = pc.replace_substring_regex(cut, pattern, replacement)
    return cut


class _Encoder:
    """Encodes texts by their words, each distinct one only once while it is remembered."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share the cores already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.line_break = self._ids(["\n"])[0]
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.odd = "|".join([r"\n", r"^ ?$", rf"^ {_HIDDEN}", r"^[^\pL\pN\pP\pS ]", rf"{_HIDDEN}$", *added])
        self.places: dict[str, int] = {}
        self.ids, self.bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)
        self.uses = np.zeros(0, np.int32)

    def _forget(self) -> None:
        """Forget the pieces that came in one batch only; older uses count half each time."""
        keep = np.flatnonzero(self.uses > 1)
        if len(keep) > 0.8 * _KNOWN_PIECES:
            keep = np.flatnonzero(self.uses > np.median(self.uses[keep]))
        names = list(self.places)
        sizes = np.diff(self.bounds)[keep]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        self.ids = self.ids[np.arange(bounds[-1]) + np.repeat(self.bounds[keep] - bounds[:-1], sizes)]
        self.places, self.bounds, self.uses = {names[k]: i for i, k in enumerate(keep)}, bounds, self.uses[keep] // 2

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces: plain words as lines of one text, the others (with line breaks, odd ends or added tokens) alone."""
        odd = pc.match_substring_regex(pa.array(pieces), self.odd).to_pylist()
        plain = [p for p, o in zip(pieces, odd) if not o]
        other = [p for p, o in zip(pieces, odd) if o]
        new = [np.zeros(0, np.int32)] if plain else []
        sizes = []
        for start in range(0, len(plain), 5_000):
            ids = self._ids(["\n".join(plain[start : start + 5_000])])[0]
            breaks = np.flatnonzero(ids == self.line_break[0])
            sizes.append(np.diff(np.concatenate([[-1], breaks, [len(ids)]])) - 1)
            new.append(np.delete(ids, breaks))
        alone = [ids for start in range(0, len(other), 5_000) for ids in self._ids(other[start : start + 5_000])]
        sizes.append(np.array([len(i) for i in alone], np.int64))
        self.places.update(zip([*plain, *other], range(len(self.places), len(self.places) + len(pieces))))
        self.ids = np.concatenate([self.ids, *new, *alone])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(np.concatenate(sizes))])
        self.uses = np.concatenate([self.uses, np.zeros(len(pieces), np.int32)])

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """Each text's token ids and the end id."""
        texts = texts.cast(pa.large_string()).fill_null("")
        marked = pc.match_substring(texts, "\0")
        # A text that holds the mark itself is encoded in one piece, below.
        pieces = pc.split_pattern(_cut(pc.if_else(marked, "", texts)), "\0")
        words = pc.dictionary_encode(pieces.flatten())
        distinct = words.dictionary.to_pylist()
        if len(self.places) > _KNOWN_PIECES:
            self._forget()
        if new := [p for p in distinct if p not in self.places]:
            self._learn(new)
        found = np.fromiter(map(self.places.__getitem__, distinct), np.int64, len(distinct))
        self.uses[found] += 1
        place = found[words.indices.to_numpy()]
        starts, sizes = self.bounds[place], self.bounds[place + 1] - self.bounds[place]
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(before[-1]) + np.repeat(starts - before[:-1], sizes)]
        rows = before[np.concatenate([[0], np.cumsum(pc.list_value_length(pieces).to_numpy())])]
        ids = np.insert(ids, rows[1:], end_id)
        bounds = rows + np.arange(len(rows))
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
        if pc.any(marked).as_py():
            whole = iter(self._ids(texts.filter(marked).to_pylist()))
            lists = pa.array([np.append(next(whole), end_id) if m else i for m, i in zip(marked.to_pylist(), lists.to_pylist())], pa.list_(pa.int32()))
        return lists


@lru_cache(maxsize=2)
def _encoder(definition: str) -> _Encoder:
    return _Encoder(definition)


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    row_group_bytes: int = 16 << 20,
    page_rows: int = 1_000,
    keep_encoder: bool = True,
) -> None:
    """Encode every whole text and write the token files to ``path``, which must not exist yet.

    ``tokenizer_path`` names a byte-level BPE definition of the tokenizers library; only the driver reads it.
    ``end_id`` is appended to each document. Null and empty texts have that id alone.
    Rows that repeat a doc_id are all written, ordered by text; null doc_ids come first.
    Workers remember encoded words from task to task; without ``keep_encoder`` they give that
    memory back after each task, for jobs that go on with other work.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches):
        encoder = _encoder(definition.value)
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch.column("text").fill_null("")).to_numpy())
            row = 0
            while row < batch.num_rows:
                read = sizes[row - 1] if row else 0
                end = max(row + 1, int(np.searchsorted(sizes, read + _BATCH_BYTES, side="right")))
                part = batch.slice(row, end - row)
                ids = encoder.encode(part.column("text"), end_id)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pc.list_value_length(ids).cast(pa.int64()), ids], ["doc_id", "n_tokens", "ids"])
                row = end
        if not keep_encoder:
            _encoder.cache_clear()

    order = [F.col("doc_id"), F.col("text")]
    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions(*order)
    (
        ordered.mapInArrow(encode, TOKEN_ROWS)
        .write.option("parquet.writer.version", "v2")
        .option("parquet.enable.dictionary", "true")
        .option("parquet.enable.dictionary#doc_id", "false")
        .option("parquet.enable.dictionary#n_tokens", "false")
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.page.row.count.limit", page_rows)
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of token files; select or filter columns to read only their pages."""
    return spark.read.schema(TOKEN_ROWS).parquet(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: where its tokens start in the whole sequence, and a checksum.

    Columns ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (unsigned CRC-32 of the ids as little-endian 32-bit integers). Documents
    follow each other as in the files, those that repeat a doc_id included.
    """

    def check(batches):
        for batch in batches:
            lists = batch.column("ids")
            bounds = lists.offsets.to_numpy()
            data = np.ascontiguousarray(lists.values.to_numpy(), dtype="<u4").tobytes()
            sums = [zlib.crc32(memoryview(data)[4 * a : 4 * b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds).astype(np.int64)), pa.array(sums, pa.int64()), batch.column("part"), batch.column("row")],
                ["doc_id", "n_tokens", "ids_crc32", "part", "row"],
            )

    shared_root(spark)
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")
    rows = read_token_files(spark, path).select("doc_id", "ids", part.alias("part"), F.col("_metadata.row_index").alias("row"))
    # Stored first, as ordering the rows reads them twice.
    checked = rows.mapInArrow(check, "doc_id long, n_tokens long, ids_crc32 long, part long, row long").checkpoint()
    return with_total_before(checked, "n_tokens", [F.col("part"), F.col("row")], "start").select("doc_id", "start", "n_tokens", "ids_crc32")
