"""Toxicity scores from character n-grams, scaled by naive Bayes log-count ratios.

A text is lower-cased and cut into runs of three to eight characters, long enough to tell toxic words
from clean ones in languages with long words. Each run that occurs in it is a feature, however often.
Its value is the naive Bayes log-count ratio: the log of how much more often it occurs in toxic texts
than in others. A logistic regression on these values gives the score, so runs that say nothing about
toxicity weigh nothing and a long text is not suspect for being long.

Training takes a bounded sample of labelled rows (TRAINING_ROWS, the rows with the smallest hash of
their id). Spark counts the features; the most telling ones (FEATURES, by chi-square) go to the
regression, whose input is thus bounded too. Scoring is one pass over whole texts with a weight
table of fixed size.

Defined results for odd rows: NULL and empty texts get the score of a text without any feature;
labels that are NULL or have no document are ignored; without labels of both kinds every score is
the share of toxic labels (0 with no labels at all). Only the text decides a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldprofile.llm.texts import code_points
from fieldprofile.session import materialize

TRAINING_ROWS = 20_000
FEATURES = 4096
#: Of the sets tried, the one with the least log loss in cross-validation.
LENGTHS = (3, 4, 5, 6, 7, 8)
#: Features are told apart by this many bits of their hash.
HASH_BITS = 22
#: Features that a task hands on at once.
BATCH_ROWS = 1 << 16


@dataclass(frozen=True)
class ToxicityModel:
    features: np.ndarray
    weights: np.ndarray
    bias: float


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> ToxicityModel:
    """Fit the classifier on documents whose id has a label (0 or 1)."""
    known = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .groupBy(F.col(id_col).cast("long").alias("doc_id"))
        .agg((F.max(label_col) > 0).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(TRAINING_ROWS)
    )
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    # At most TRAINING_ROWS short rows are broadcast.
    sample = materialize(
        texts.join(F.broadcast(known), "doc_id").select("text", "toxic")
    )
    rows, toxic = sample.agg(F.count("*"), F.coalesce(F.count_if("toxic"), F.lit(0))).first()
    if toxic in (0, rows):
        share = min(max(toxic / max(rows, 1), 1e-6), 1 - 1e-6)
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(share / (1 - share))))
    clean = rows - toxic
    a, b = F.col("in_toxic"), F.col("in_clean")
    telling = (a * clean - b * toxic) ** 2 * rows / ((a + b) * (rows - a - b + 1) * toxic * clean)
    best = (
        sample.mapInArrow(_count, "feature int, in_toxic long, in_clean long")
        .groupBy("feature")
        .agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean"))
        .orderBy(telling.desc(), "feature")
        .limit(FEATURES)
        .toPandas()
        .sort_values("feature")
    )
    ratio = np.log((best.in_toxic.to_numpy() + 1) / (toxic + 2))
    ratio -= np.log((best.in_clean.to_numpy() + 1) / (clean + 2))
    features = best.feature.to_numpy().astype(np.int64)

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.zeros(0, np.int64),) * 2, *_found(batch.column(0), features)]
            row, feature = map(np.concatenate, zip(*found, strict=True))
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            found = pa.ListArray.from_arrays(pa.array(ends), pa.array(feature.astype(np.int32)))
            yield pa.record_batch([found, batch.column(1)], names=["found", "toxic"])

    given = sample.mapInArrow(present, "found array<int>, toxic boolean").toPandas()
    size = given.found.map(len).to_numpy()
    column = np.concatenate([np.zeros(0, np.int64), *given.found]).astype(np.int64)
    weights, bias = logistic_regression(size, column, ratio[column], given.toxic.to_numpy(), len(ratio))
    return ToxicityModel(features, weights * ratio, bias)


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, score (0 to 1, higher: toxic likelier) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(scores(batch.column(1), model))
            yield pa.record_batch([batch.column(0), values], names=["doc_id", "score"])

    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string")
    ).mapInArrow(run, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", limit: float = 0.5) -> DataFrame:
    """The rows of docs, as they are, whose text scores below the limit."""
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(scores(batch.column(place), model) < limit))

    return docs.mapInArrow(run, docs.schema)


def scores(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    total = np.full(len(texts), model.bias)
    for row, feature in _found(texts, model.features):
        np.add.at(total, row, model.weights[feature])
    return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _grams(ends: np.ndarray, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and hash of every run of characters of some texts, a length at a time."""
    with np.errstate(over="ignore"):
        value = points.astype(np.uint64) + np.uint64(1)
        sums, width = value, 1
        row = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        left = ends[row] - np.arange(len(row))
        while width < max(LENGTHS):
            sums = sums[:-1] * np.uint64(0x9E3779B97F4A7C15) + value[width:]
            width += 1
            if width in LENGTHS:
                mixed = (sums ^ sums >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
                inside = np.flatnonzero(left[: len(mixed)] >= width)
                yield row[inside], (mixed >> np.uint64(64 - HASH_BITS))[inside].astype(np.int64)


def _found(texts: pa.Array, features: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and index of each of the given features in each text that holds it, once; some texts at a time."""
    if not len(features):
        return
    place = np.full(1 << HASH_BITS, -1, np.int32)
    place[features] = np.arange(len(features))
    for first, ends, points in code_points(texts, lower=True):
        hits = [np.zeros(0, np.int64)]
        for row, gram in _grams(ends, points):
            index = place[gram]
            hit = np.flatnonzero(index >= 0)
            hits.append(np.unique(row[hit].astype(np.int64) * len(features) + index[hit]))
        both = np.unique(np.concatenate(hits))
        yield first + both // len(features), both % len(features)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts each feature occurs."""
    counts = np.zeros((2, 1 << HASH_BITS), np.int32)
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        for i in range(batch.num_rows):
            for _, ends, points in code_points(batch.column(0).slice(i, 1), lower=True):
                grams = [gram for _, gram in _grams(ends, points)]
                if grams:
                    counts[0 if toxic[i] else 1][np.unique(np.concatenate(grams))] += 1
    for low in range(0, 1 << HASH_BITS, BATCH_ROWS):
        part = counts[:, low : low + BATCH_ROWS]
        feature = np.flatnonzero(part.any(axis=0))
        yield pa.record_batch(
            [pa.array((low + feature).astype(np.int32)), *(pa.array(n[feature].astype(np.int64)) for n in part)],
            names=["feature", "in_toxic", "in_clean"],
        )


def logistic_regression(
    size: np.ndarray, column: np.ndarray, value: np.ndarray, label: np.ndarray, width: int, penalty: float = 1.0
) -> tuple[np.ndarray, float]:
    """Weights and bias for sparse rows: size values each, end to end, at the given columns.

    Newton's method, which needs few passes over the rows; conjugate gradients solve each step.
    """
    row = np.repeat(np.arange(len(size)), size)
    label = label.astype(np.float64)
    # The last weight is the bias, which has no penalty.
    weights = np.append(np.zeros(width), np.log(label.mean() / (1 - label.mean())))
    penalties = np.append(np.full(width, penalty), 0.0)

    def by_row(x: np.ndarray) -> np.ndarray:
        return x[-1] + np.bincount(row, value * x[column], len(size))

    def by_column(x: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(column, value * x[row], width), x.sum())

    def loss(z: np.ndarray, x: np.ndarray) -> float:
        return np.logaddexp(0, z).sum() - label @ z + penalties @ x**2 / 2

    z = by_row(weights)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
        slope = by_column(chance - label) + penalties * weights
        curve = chance * (1 - chance)
        scale = np.append(np.bincount(column, value**2 * curve[row], width), curve.sum()) + penalties + 1e-12
        step, rest = np.zeros(width + 1), -slope
        ahead = rest / scale
        size_now = size_first = rest @ ahead
        for _ in range(200):
            if size_now <= 1e-4 * size_first or size_now < 1e-14:
                break
            bent = by_column(curve * by_row(ahead)) + penalties * ahead
            far = size_now / (ahead @ bent)
            step, rest = step + far * ahead, rest - far * bent
            size_now, size_before = rest @ (rest / scale), size_now
            ahead = rest / scale + size_now / size_before * ahead
        moved, now = by_row(step), loss(z, weights)
        while loss(z + moved, weights + step) > now and np.abs(step).max() > 1e-6:
            step, moved = step / 2, moved / 2
        weights, z = weights + step, z + moved
        if np.abs(step).max() < 1e-5:
            break
    return weights[:-1], float(weights[-1])
