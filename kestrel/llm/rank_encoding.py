"""Byte-level BPE by a table of ranks: texts to token ids in linear time, and back to bytes.

Merging the pair of lowest rank again and again takes ever longer on long words. The same
ids follow from looking at neighbours only: a sequence of tokens is what merging gives
exactly if each two neighbours, taken alone, would have stayed apart. So a word is covered
from its start with the longest token that fits its left neighbour; where none fits, the
last token is taken back and a shorter one tried. A place that led nowhere is never tried
again. Which tokens can be neighbours is remembered.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from kestrel.llm.batches import by_text_bytes

WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_NEVER = 1 << 62
_KNOWN_PAIRS = 1_000_000
_KNOWN_WORDS = 200_000
_LONG_WORD = 64


class RankEncoder(dict):
    """Token ids of words, found on first use and remembered while there is room.

    ``tokens`` lists the bytes of each id. Each single byte must be a token, and a token
    must rank behind those that it is merged from, as in every trained table.
    """

    def __init__(self, tokens: list[bytes]):
        super().__init__()
        self.tokens = tokens
        self.ranks = {token: i for i, token in enumerate(tokens)}
        if missing := [b for b in range(256) if bytes([b]) not in self.ranks]:
            raise ValueError(f"no token for {len(missing)} single bytes")
        self.parts: dict[int, tuple[int, int]] = {}
        self.neighbours: dict[int, bool] = {}
        self.before: dict[str, tuple[int, ...]] = {}
        # Tokens that merging never makes stand for a whole word only.
        merged = [i for i, token in enumerate(tokens) if len(token) == 1 or self._last_merge(i)]
        names = {tokens[i].decode("latin-1"): i for i in merged}
        self.starts = ahocorasick.Automaton()
        # The longest token in each text that some token starts with.
        self.longest: dict[str, int | None] = {"": None}
        for name, i in sorted(names.items(), key=lambda n: len(n[0])):
            self.starts.add_word(name, i)
            self.longest[name] = i
        for name in names:
            for size in range(1, len(name)):
                self.longest.setdefault(name[:size], self.longest[name[: size - 1]])
        self.width = max(map(len, names))
        self.sizes = [len(token) for token in tokens]
        self.shorter = {i: self.longest[name[:-1]] for name, i in names.items()}

    def _last_merge(self, token: int) -> bool:
        """Find the two tokens that ``token`` is merged from: those that no earlier merge breaks up."""
        text = self.tokens[token]
        for cut in range(1, len(text)):
            a, b = self.ranks.get(text[:cut]), self.ranks.get(text[cut:])
            if a is None or b is None or not all(len(self.tokens[t]) == 1 or t in self.parts for t in (a, b)):
                continue
            if self._stay_apart(a, b, token):
                self.parts[token] = a, b
                return True
        return False

    def _stay_apart(self, a: int, b: int, before: int = _NEVER) -> bool:
        """Whether no merge that ranks below ``before`` joins the end of ``a`` with the start of ``b``.

        Goes back in time, undoing the later one of the merges that made both sides. Of
        equal merges the left one comes first.
        """
        while True:
            if self.ranks.get(self.tokens[a] + self.tokens[b], _NEVER) < before:
                return False
            left, right = self.parts.get(a), self.parts.get(b)
            if left and (not right or a > b):
                before, a = a, left[1]
            elif right:
                before, b = b + 1, right[0]
            else:
                return True

    def _cover(self, word: bytes) -> list[int]:
        text = word.decode("latin-1")
        fit, count, sizes, width = self.neighbours, len(self.tokens), self.sizes, self.width
        longest, reach = self.longest, self.starts.longest_prefix
        open_ends = bytearray(b"\1") * (len(word) + 1)
        ids: list[int] = []
        at, last = 0, -1
        token = longest[text[: reach(text[:width])]]
        while True:
            end = at + sizes[token]
            if open_ends[end]:
                if last < 0:
                    fits = True
                elif (fits := fit.get(last * count + token)) is None:
                    fits = fit[last * count + token] = self._stay_apart(last, token)
                if fits:
                    ids.append(token)
                    if end == len(word):
                        return ids
                    at, last = end, token
                    token = longest[text[end : end + reach(text[end : end + width])]]
                    continue
            token = self.shorter[token]
            while token is None:
                open_ends[at] = 0
                token = ids.pop()
                at -= sizes[token]
                last = ids[-1] if ids else -1
                token = self.shorter[token]

    def __missing__(self, word: str) -> tuple[int, ...]:
        if (ids := self.before.get(word)) is not None:
            self[word] = ids
            return ids
        data = word.encode()
        whole = self.ranks.get(data)
        ids = tuple(self._cover(data)) if whole is None else (whole,)
        if len(word) <= _LONG_WORD:
            self[word] = ids
        return ids

    def forget(self) -> None:
        """Make room once too much is remembered; words used lately come back at little cost."""
        if len(self) > _KNOWN_WORDS:
            self.before = dict(self)
            self.clear()
        if len(self.neighbours) > _KNOWN_PAIRS:
            self.neighbours.clear()


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a file with lines of base64 and rank, by rank from 0 without gaps."""
    with open(path, "rb") as file:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(bytes.strip, file))}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


@lru_cache(maxsize=1)
def _encoder(tokens: tuple[bytes, ...]) -> RankEncoder:
    return RankEncoder(list(tokens))


def _shared(spark: SparkSession, ranks_path: str) -> Broadcast:
    return spark.sparkContext.broadcast(tuple(read_ranks(ranks_path)))


def _with(df: DataFrame, drop: str, field: StructField) -> StructType:
    return StructType([f for f in df.schema.fields if f.name not in (drop, field.name)] + [field])


def encode_texts(df: DataFrame, ranks_path: str, words: str = WORDS) -> DataFrame:
    """Replace the column ``text`` with ``ids``, the token ids of the whole text; other columns stay.

    ``ranks_path`` names the table of ranks, read on the driver only. Each match of the
    pattern ``words`` is encoded on its own; special tokens are ordinary text. Null and
    empty texts have no ids. A column that is called ``ids`` already is replaced.
    """
    tokens = _shared(df.sparkSession, ranks_path)
    schema = _with(df, "text", StructField("ids", ArrayType(IntegerType())))

    def encode(batches):
        split = regex.compile(words).findall
        encoder = _encoder(tokens.value)
        for part in by_text_bytes(batches):
            encoder.forget()
            ids, bounds = array("i"), [0]
            for text in part.column("text"):
                ids.extend(chain.from_iterable(map(encoder.__getitem__, split(text.as_py() or ""))))
                bounds.append(len(ids))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(ids, np.int32) if ids else [], pa.int32()))
            yield pa.RecordBatch.from_arrays([*(part.column(n) for n in schema.names[:-1]), lists], schema.names)

    return df.drop("ids").mapInArrow(encode, schema)


def decode_ids(df: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that the token ids in ``ids`` stand for; null and empty lists give none.

    An id outside the table, or null inside a list, is an error.
    """
    tokens = _shared(df.sparkSession, ranks_path)
    schema = _with(df, "decoded", StructField("decoded", BinaryType()))

    def decode(batches):
        table = tokens.value
        for batch in batches:
            texts = [b"".join(map(table.__getitem__, ids.values.to_pylist())) if ids.is_valid else b"" for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in schema.names[:-1]), pa.array(texts, pa.binary())], schema.names)

    return df.drop("decoded").mapInArrow(decode, schema)


def digests(encoded: DataFrame) -> DataFrame:
    """Number of tokens and SHA-256 of the ids (decimal, comma-joined) and of the decoded bytes."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
