"""Text quality from trusted positives, unlabelled text and a class prior.

There are good examples and plain web text, of which an estimated share is good too,
but no trusted bad examples. The classifier minimises the non-negative unbiased risk:
the loss of unlabelled texts as bad, less what the good ones among them contribute,
and never below zero. It sees how a text is written, not what it says: shares of kinds of
characters, repetition, and lengths of words and lines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.shingles import distinct_per_row, shingle_hashes, word_hashes

# Kinds of bytes whose shares are measured; bytes above 127 are letters here.
KINDS = (b"#$%&*@^~", b"|", b"!?", b"<>{}[]\\=_", b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b".,;:", b"\n")
_KIND = np.zeros(256, np.int64)
for _i, _bytes in enumerate(KINDS, 1):
    _KIND[list(_bytes)] = _i
# A share of this size counts half as much as the largest possible one.
_HALF = 0.02


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of numbers between 0 and 1 for each text; null and empty texts have zeros."""
    rows = []
    for first, end, words, bounds in word_hashes(texts):
        part = texts.slice(first, end - first).fill_null("").cast(pa.large_binary())
        offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(part.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        sizes = np.diff(offsets)
        owner = np.repeat(np.arange(len(part)), sizes)
        kinds = np.bincount(owner * (len(KINDS) + 1) + _KIND[data], minlength=len(part) * (len(KINDS) + 1)).reshape(len(part), -1)
        shares = kinds[:, 1:] / np.maximum(sizes, 1)[:, None]

        counts = np.diff(bounds)
        same = np.concatenate([[0], np.cumsum(np.append(words[1:] == words[:-1], False))])
        again = same[np.maximum(bounds[1:] - 1, bounds[:-1])] - same[bounds[:-1]]
        pairs, cuts = shingle_hashes(words, bounds, 2)
        new_words = np.diff(distinct_per_row(words, bounds)[1]) / np.maximum(counts, 1)
        new_pairs = np.diff(distinct_per_row(pairs, cuts)[1]) / np.maximum(np.diff(cuts), 1)
        some = counts > 0
        rows.append(
            np.column_stack(
                [
                    shares / (shares + _HALF),
                    again / (again + _HALF * np.maximum(counts, 1)),
                    np.where(some, 1 - new_words, 0),
                    np.where(some, 1 - new_pairs, 0),
                    np.minimum(sizes / np.maximum(counts, 1) / 30, 1),
                    np.minimum(np.log1p(counts) / 12, 1),
                ]
            )
        )
    return np.concatenate(rows) if rows else np.zeros((0, len(KINDS) + 5))


@dataclass
class QualityModel:
    """A logistic model over features and their squares."""

    weights: np.ndarray
    mean: np.ndarray
    scale: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Between 0 and 1; higher: more likely good."""
        inputs = (np.column_stack([features, features**2]) - self.mean) / self.scale
        return 1 / (1 + np.exp(-np.clip(inputs @ self.weights[:-1] + self.weights[-1], -30, 30)))


def fit_positive_unlabelled(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1_500, rate: float = 0.02, decay: float = 1e-4
) -> QualityModel:
    """Minimise the non-negative risk by gradient descent; ``prior`` is the share of good texts among the unlabelled."""
    both = np.concatenate([positive, unlabelled])
    both = np.column_stack([both, both**2])
    mean, scale = both.mean(axis=0), both.std(axis=0) + 1e-3
    inputs = np.column_stack([(both - mean) / scale, np.ones(len(both))])
    good, mixed = inputs[: len(positive)], inputs[len(positive) :]
    weights = np.zeros(inputs.shape[1])
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        p, u = (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) for x in (good, mixed))
        # Logistic losses of scores as good and as bad, and their gradients.
        bad_risk = -np.log(1 - u + 1e-12).mean() + prior * np.log(1 - p + 1e-12).mean()
        as_good = -prior * good.T @ (1 - p) / len(good)
        as_bad = mixed.T @ u / len(mixed) - prior * good.T @ p / len(good)
        gradient = as_good + as_bad if bad_risk >= 0 else -as_bad
        gradient = gradient + decay * np.append(weights[:-1], 0)
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        weights = weights - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(weights, mean, scale)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document's label is kept for testing: one in ``folds``, by checksum; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def fit_quality(documents: DataFrame, labels: DataFrame, max_examples: int = 20_000) -> QualityModel | None:
    """Fit the classifier to a bounded sample of ``documents``; None if no good text is known.

    ``labels`` has ``doc_id`` and ``quality``: 1 is good. The good texts, and the prior (their
    share among the labelled), come from labels that are not held out; the unlabelled
    texts are any that are not held out. At most ``max_examples`` of each are taken, by a hash of their ids.
    """
    ids = F.col("doc_id").cast("long").alias("doc_id")
    known = labels.where("quality IS NOT NULL").select(ids, "quality").where(~held_out(F.col("doc_id")))
    prior = known.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]

    def sample(rows: DataFrame, kind: str) -> DataFrame:
        some = rows.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
        return some.select(F.col("doc_id").alias("__id"), F.lit(kind).alias("kind"))

    present = documents.select(ids).where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    good = sample(known.where("quality = 1").join(present, "doc_id", "left_semi"), "good")
    chosen = good.unionByName(sample(present, "any"))

    def measure(batches):
        for batch in batches:
            found = text_features(batch.column("text"))
            bounds = pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("kind"), pa.ListArray.from_arrays(bounds, pa.array(found.ravel()))], ["kind", "features"])

    # The sample has at most 2 * max_examples short rows.
    texts = documents.select(ids, "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("__id")).select("kind", "text")
    rows = texts.mapInArrow(measure, "kind string, features array<double>").limit(4 * max_examples).toPandas()
    positive, unlabelled = (np.array(rows.features[rows.kind == kind].tolist()) for kind in ("good", "any"))
    return fit_positive_unlabelled(positive, unlabelled, prior) if len(positive) else None


def _scores(texts: pa.Array, model: QualityModel | None) -> np.ndarray:
    return np.full(len(texts), 0.5) if model is None else model.scores(text_features(texts))


def score_quality(documents: DataFrame, labels: DataFrame, max_examples: int = 20_000) -> DataFrame:
    """Each row's ``doc_id``, ``held_out`` and quality ``score`` between 0 and 1, over whole texts.

    Null and empty texts are scored like texts without any letter. Repeated rows are
    scored alike. Without any good example all scores are 0.5.
    """
    model = fit_quality(documents, labels, max_examples)

    def score(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_scores(batch.column("text"), model))], ["doc_id", "score"])

    scored = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score")


def good_documents(documents: DataFrame, labels: DataFrame, min_score: float, max_examples: int = 20_000) -> DataFrame:
    """The rows of ``documents`` that score ``min_score`` or more, with all their columns."""
    model = fit_quality(documents, labels, max_examples)

    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column("text"), model) >= min_score))

    return documents.mapInArrow(keep, documents.schema)
