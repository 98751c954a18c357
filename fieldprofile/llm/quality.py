"""Quality scores from document statistics: a kernel ridge fit with isotonic calibration.

Each text is described by a dozen statistics (STATISTICS): its length, how its words repeat, and
which kinds of characters it is made of. Random Fourier features turn them into a space where a
linear fit behaves like one with a Gaussian kernel. The normal equations of that fit are sums over
rows: every task adds up its own, Spark adds those, and the driver solves one small system whose
size does not depend on the data. Isotonic regression over a fixed grid of raw scores then turns
them into probabilities.

All labelled rows are used. The statistics of every document are computed once and kept in the
checkpoint folder; texts are never shuffled.

Defined results for odd rows: NULL and empty texts have all statistics 0 and are scored by them;
labels that are NULL or have no document are ignored; with no labels at all every score is 0.
Only the text decides a score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldprofile.session import materialize

STATISTICS = (
    "log_characters",
    "log_words",
    "word_length",
    "distinct_words",
    "commonest_word",
    "word_repeats_last",
    "capitals",
    "digits",
    "line_breaks",
    "sentence_marks",
    "other_marks",
    "bare_marks",
)
COMPONENTS = 256
RIDGE = 1e-3
BINS = 1000


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    levels: np.ndarray


def statistics(text: str) -> list[float]:
    """The values of STATISTICS for one text."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    size, count = len(text), len(words)
    seen = Counter(words)
    letters = sum(map(len, words))
    data = np.frombuffer(text.encode(), np.uint8)
    kinds = np.bincount(_KIND[data], minlength=6)
    return [
        float(np.log1p(size)),
        float(np.log1p(count)),
        letters / count,
        len(seen) / count,
        max(seen.values()) / count,
        sum(map(str.__eq__, words, words[1:])) / count,
        kinds[1] / letters,
        kinds[2] / letters,
        kinds[3] / count,
        kinds[4] / count,
        kinds[5] / count,
        sum(n for word, n in seen.items() if len(word) == 1 and not word.isalnum()) / count,
    ]


def _kinds() -> np.ndarray:
    """Per byte: 1 capital, 2 digit, 3 line break, 4 sentence mark, 5 other mark, 0 anything else."""
    kind = np.zeros(256, np.int64)
    for i in range(33, 127):
        c = chr(i)
        kind[i] = 1 if c.isupper() else 2 if c.isdigit() else 0 if c.isalpha() else 4 if c in ".,;:?'\"" else 5
    kind[10] = 3
    return kind


_KIND = _kinds()


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, stats (array of STATISTICS) of every document, computed once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [statistics(text.as_py() or "") for text in batch.column(1)]
            yield pa.record_batch(
                [batch.column(0), pa.array(stats, pa.list_(pa.float64()))], names=["doc_id", "stats"]
            )

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string"))
    return materialize(texts.mapInArrow(run, "doc_id long, stats array<double>"))


def train(stats: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality") -> QualityModel:
    """Fit on the measured documents whose id has a label (0 or 1)."""
    known = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .groupBy(F.col(id_col).cast("long").alias("doc_id"))
        .agg(F.max(label_col).cast("double").alias("label"))
    )
    rows = materialize(stats.join(known, "doc_id").select("stats", "label"))
    parts = [F.col("stats")[i] for i in range(len(STATISTICS))]
    moments = rows.agg(F.count("*"), *map(F.avg, parts), *map(F.stddev_pop, parts)).first()
    n = len(STATISTICS)
    if not moments[0]:
        return QualityModel(np.zeros(n), np.ones(n), np.zeros(COMPONENTS + 1), np.zeros(BINS + 1))
    mean = np.array(moments[1 : n + 1], float)
    scale = np.maximum(np.array(moments[n + 1 :], float), 1e-9)

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """This task's share of the normal equations, one row for each row of the matrix."""
        total = np.zeros((COMPONENTS + 1, COMPONENTS + 2))
        for batch in batches:
            z = _features(batch.column(0), mean, scale)
            total += z.T @ np.column_stack([z, batch.column(1).to_numpy()])
        yield pa.record_batch(
            [pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))],
            names=["line", "sums"],
        )

    def add(table: pa.Table) -> pa.Table:
        lines = table.column("sums").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        return pa.table({"line": table.column("line")[:1], "sums": [lines.sum(axis=0)]})

    schema = "line int, sums array<double>"
    summed = rows.mapInArrow(equations, schema).groupBy("line").applyInArrow(add, schema)
    lines = summed.toPandas().sort_values("line")
    matrix = np.stack(lines.sums.to_numpy())
    ridge = RIDGE * moments[0] * np.eye(COMPONENTS + 1)
    ridge[-1, -1] = 0
    weights = np.linalg.solve(matrix[:, :-1] + ridge, matrix[:, -1])
    model = QualityModel(mean, scale, weights, np.linspace(0, 1, BINS + 1))
    bins = (
        _raw(rows.select(F.lit(0).cast("long").alias("doc_id"), "stats", "label"), model, "label")
        .groupBy(F.round(F.col("score") * BINS).cast("int").alias("bin"))
        .agg(F.sum("label").alias("good"), F.count("*").alias("n"))
        .toPandas()
        .sort_values("bin")
    )
    fitted = isotonic((bins.good / bins.n).to_numpy(), bins.n.to_numpy(float))
    return QualityModel(mean, scale, weights, np.interp(np.arange(BINS + 1), bins.bin, fitted))


def score(stats: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, score (0 to 1, higher: good quality likelier) of measured documents."""
    return _raw(stats, model).select("doc_id", _level(model).alias("score"))


def _level(model: QualityModel) -> Column:
    levels = F.array(*(F.lit(float(x)) for x in model.levels))
    return F.element_at(levels, F.round(F.col("score") * BINS).cast("int") + 1)


def _raw(stats: DataFrame, model: QualityModel, *kept: str) -> DataFrame:
    """The ridge fit's value for every row, cut to 0 to 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = _features(batch.column(1), model.mean, model.scale) @ model.weights
            yield pa.record_batch(
                [batch.column(0), pa.array(np.clip(raw, 0, 1)), *batch.columns[2:]],
                names=["doc_id", "score", *kept],
            )

    schema = ", ".join(["doc_id long", "score double", *(f"{name} double" for name in kept)])
    return stats.select("doc_id", "stats", *kept).mapInArrow(run, schema)


def _features(stats: pa.Array, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Random Fourier features of standardised statistics, and a constant."""
    x = stats.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
    x = np.clip((x - mean) / scale, -8, 8)
    draw = np.random.default_rng(20)
    # Frequencies of a Gaussian kernel whose width is the typical distance of two rows.
    turn = draw.normal(0, 1 / np.sqrt(2 * len(STATISTICS)), (len(STATISTICS), COMPONENTS))
    waves = np.cos(x @ turn + draw.uniform(0, 2 * np.pi, COMPONENTS)) * np.sqrt(2 / COMPONENTS)
    return np.column_stack([waves, np.ones(len(x))])


def isotonic(value: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The closest non-decreasing values: neighbours in the wrong order are pooled."""
    pools: list[list[float]] = []
    for v, w in zip(value.tolist(), weight.tolist(), strict=True):
        pools.append([v * w, w, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return np.repeat([s / w for s, w, _ in pools], [int(n) for *_, n in pools])
