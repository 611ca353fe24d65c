"""Text quality by regularised quadratic discriminant analysis.

Documents are described by transformed statistics of their characters, words and
lines.  Each class has a mean and a covariance, shrunk towards the diagonal of
the pooled one.  A document's evidence is the difference of the two Gaussian log
densities, from Mahalanobis distances with Cholesky factors computed once.  A
logistic curve over that difference turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import small

SHRINKAGE = 0.1
_UPPER, _LOWER, _DIGIT = slice(65, 91), slice(97, 123), slice(48, 58)
_SYMBOLS = [b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:?'\"-()"]


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of one text; those of a null text are those of an empty one."""
    text = text or ""
    bytes_ = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
    words, lines = text.split(), text.split("\n")
    size, n = max(1, int(bytes_.sum())), max(1, len(words))
    letters = max(1, int(bytes_[_UPPER].sum() + bytes_[_LOWER].sum()))
    symbols = bytes_[_SYMBOLS]
    seen = bytes_[bytes_ > 0] / size
    return [
        np.log1p(len(text)),
        np.log(size / n),
        np.sqrt(bytes_[_UPPER].sum() / letters),
        np.sqrt(bytes_[_DIGIT].sum() / size),
        np.sqrt(symbols.sum() / size),
        np.sqrt(symbols.max() / size),
        np.sqrt(sum(map(eq, words, words[1:])) / n),
        np.sqrt(len(set(words)) / n) * np.log1p(n),
        np.sqrt((bytes_[46] + bytes_[44]) / n),
        np.log1p(size / len(lines)),
        np.sqrt(1 - len(set(lines)) / len(lines)),
        float(-(seen * np.log(seen)).sum()),
    ]


WIDTH = len(statistics(""))


@dataclass
class Discriminant:
    """The fitted model: per class a mean, an inverse Cholesky factor and a constant; then the curve."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(cls, sums: dict[int, np.ndarray]) -> "Discriminant | None":
        """From each class's count, sum and sum of outer products, in a row."""
        if set(sums) != {0, 1} or min(s[0] for s in sums.values()) < 2:
            return None
        means, scatters = [], []
        for label in (0, 1):
            n, total, outer = sums[label][0], sums[label][1:1 + WIDTH], sums[label][1 + WIDTH:].reshape(WIDTH, WIDTH)
            means.append(total / n)
            scatters.append(outer / n - np.outer(means[-1], means[-1]))
        pooled = np.diag(np.diag(scatters[0] + scatters[1]) / 2 + 1e-4)
        factors = [np.linalg.inv(np.linalg.cholesky((1 - SHRINKAGE) * s + SHRINKAGE * pooled)) for s in scatters]
        return cls(np.array(means), np.array(factors), np.array([np.log(np.diag(f)).sum() for f in factors]))

    def evidence(self, rows: np.ndarray) -> np.ndarray:
        """Log density of class 1 less that of class 0, with its far ends compressed."""
        density = [c - 0.5 * (((rows - m) @ f.T) ** 2).sum(axis=1)
                   for m, f, c in zip(self.means, self.factors, self.constants)]
        return np.arcsinh(density[1] - density[0])

    def calibrate(self, evidence: np.ndarray, ones: np.ndarray, zeros: np.ndarray) -> None:
        """Fit the logistic curve to counts of either label at each value of the evidence."""
        x, w = np.stack([evidence, np.ones_like(evidence)]), np.array([self.slope, self.intercept])
        for _ in range(50):
            p = 1 / (1 + np.exp(-(w @ x)))
            gradient = x @ (ones - (ones + zeros) * p) - 1e-3 * w
            w = w + np.linalg.solve((x * ((ones + zeros) * p * (1 - p))) @ x.T + 1e-3 * np.eye(2), gradient)
        self.slope, self.intercept = map(float, w)

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.evidence(rows) + self.intercept)))


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics(t.as_py()) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "statistics"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, statistics array<double>")


def fit(described: DataFrame, labels: DataFrame) -> Discriminant | None:
    """Learn from all rows of ``labels`` (``doc_id``, ``quality`` 0 or 1) with a described document.

    Other labels are ignored.  Only sums and a histogram reach the driver, of the
    same size for any input.  Returns None if a label has fewer than two documents.
    """
    rows = (described.join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
            .select(F.col("quality").cast("int").alias("quality"), "statistics"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            labels_, x = batch.column(0).to_numpy(), np.array(batch.column(1).to_pylist()).reshape(-1, WIDTH)
            for label in np.unique(labels_).tolist():
                part = x[labels_ == label]
                sums[label] = sums.get(label, 0) + np.concatenate([[len(part)], part.sum(axis=0), (part.T @ part).ravel()])
        if sums:
            yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array([s.tolist() for s in sums.values()])],
                                  ["quality", "sums"])

    parts = rows.mapInArrow(add, "quality int, sums array<double>").select("quality", F.posexplode("sums"))
    sums: dict[int, np.ndarray] = {}
    for label, at, value in parts.groupBy("quality", "pos").agg(F.sum("col")).collect():
        sums.setdefault(label, np.zeros(1 + WIDTH + WIDTH * WIDTH))[at] = value
    model = Discriminant.fit(sums)
    if model is None:
        return None

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column(1).to_pylist()).reshape(-1, WIDTH)
            yield pa.record_batch([batch.column(0), pa.array(np.round(model.evidence(x), 1))], ["quality", "evidence"])

    counts = np.array(rows.mapInArrow(evidence, "quality int, evidence double").groupBy("evidence")
                      .agg(F.sum("quality"), F.sum(1 - F.col("quality"))).collect(), float)
    model.calibrate(*counts.T)
    return model


def score(described: DataFrame, model: Discriminant | None) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1; 0.5 without a model."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column(1).to_pylist()).reshape(-1, WIDTH)
            yield pa.record_batch([batch.column(0), pa.array(model.score(x) if model else np.full(len(x), 0.5))],
                                  ["doc_id", "score"])

    return described.select("doc_id", "statistics").mapInArrow(run, "doc_id bigint, score double")


def keep_good(docs: DataFrame, model: Discriminant | None, threshold: float) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores ``threshold`` or more, in one pass."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            x = np.array([statistics(t.as_py()) for t in batch.column(at)]).reshape(-1, WIDTH)
            yield batch.filter(pa.array(model.score(x) >= threshold))

    return docs.mapInArrow(run, docs.schema) if model else docs
