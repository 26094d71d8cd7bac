"""Text quality on an ordered scale, by cumulative-link regression.

One weight for each hashed text feature gives a document a place on a line; ordered
thresholds cut that line into grades. From a document's distances to the thresholds follow
the probability of each grade, the expected grade and the probability of at least a given
grade, by which documents are selected.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.common import arrow_type, held_out, sampled, text_bytes, text_rows

TRAINING_ROWS = 20_000  # rated documents to learn from, at most about so many
BUCKETS = 1 << 14
_SHAPES = bytes(
    65 if 65 <= c <= 90 else 97 if 97 <= c <= 122 or c >= 128 else 48 if 48 <= c <= 57 else c for c in range(256))
_RUNS = re.compile(rb"(.)\1+", re.S)


def _bucket(name: bytes) -> int:
    return zlib.crc32(name) % BUCKETS


def features(text: bytes) -> dict[int, float]:
    """Hashed features: the shapes of words ("Word!!" is "Aa!"), frequent words and how often
    words and lines repeat, each with its share of the text."""
    words = text.split()
    n = max(len(words), 1)
    out: dict[int, float] = {}
    shapes = Counter(words)
    total = Counter()
    for w, k in shapes.items():
        total[b"s" + _RUNS.sub(rb"\1", w[:64].translate(_SHAPES))[:8]] += k
        if k > 1:
            total[b"w" + w.lower()] += k
    for name, k in total.items():
        at = _bucket(name)
        out[at] = out.get(at, 0.0) + (k / n) ** 0.5
    lines = text.split(b"\n")
    for name, value in ((b"distinct words", len(shapes) / n), (b"distinct lines", len(set(lines)) / len(lines)),
                        (b"length", min(len(words).bit_length(), 12) / 12)):
        at = _bucket(b"d" + name + b"%d" % int(value * 8))
        out[at] = out.get(at, 0.0) + 1.0
    return out


@dataclass
class GradeModel:
    """P(grade <= k) = sigmoid(thresholds[k] - weights * features)."""

    grades: list[int]
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, text: bytes) -> np.ndarray:
        """Probabilities of more than the first grade, more than the second, and so on."""
        found = features(text)
        place = self.weights[list(found)] @ np.fromiter(found.values(), float, len(found)) if found else 0.0
        return 1 / (1 + np.exp(np.clip(self.thresholds - place, -30, 30)))


def fit_grades(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray, rounds: int = 150,
               rate: float = 0.1, ridge: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of most likelihood, by Adam over all rows. The features are
    given as (row, column, value); grades are numbered from 0 without gaps."""
    n, top = len(grades), int(grades.max())
    weights = np.zeros(BUCKETS)
    counts = np.cumsum(np.bincount(grades, minlength=top + 1))[:-1] / n
    first = np.log(counts / (1 - counts))
    # Thresholds stay in order: the first one, then the logarithms of the steps.
    steps = np.append(first[:1], np.log(np.maximum(np.diff(first), 1e-3)))
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (weights, steps)]
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for turn in range(1, rounds + 1):
        cuts = np.cumsum(np.append(steps[:1], np.exp(steps[1:])))
        place = np.bincount(rows, weights[columns] * values, n)
        edge = np.concatenate(([-np.inf], cuts, [np.inf]))
        upper, lower = sigmoid(edge[grades + 1] - place), sigmoid(edge[grades] - place)
        upper[grades == top], lower[grades == 0] = 1, 0
        likely = np.maximum(upper - lower, 1e-9)
        up, low = upper * (1 - upper) / likely, lower * (1 - lower) / likely
        slope_w = np.bincount(columns, (low - up)[rows] * values, BUCKETS) / n - ridge * weights
        slope_c = (np.bincount(grades, up, top + 1)[:-1] - np.bincount(grades, low, top + 1)[1:]) / n
        tail = np.cumsum(slope_c[::-1])[::-1]
        slope_s = np.append(tail[:1], tail[1:] * np.exp(steps[1:]))
        for p, slope, m in ((weights, slope_w, moments[0]), (steps, slope_s, moments[1])):
            m[0] += 0.1 * (slope - m[0])
            m[1] += 0.001 * (slope ** 2 - m[1])
            p += rate * (m[0] / (1 - 0.9 ** turn)) / (np.sqrt(m[1] / (1 - 0.999 ** turn)) + 1e-8)
    return weights, np.cumsum(np.append(steps[:1], np.exp(steps[1:])))


def fit_quality(docs: DataFrame, ratings: DataFrame, grade: str = "quality", training_rows: int = TRAINING_ROWS) -> GradeModel:
    """Learn from the rated documents that are not held out; null grades and texts are left
    out. With fewer than two grades, every document has the only one (or grade 0)."""
    marks = ratings.where(F.col(grade).isNotNull()).select("doc_id", F.col(grade).cast("int").alias("grade")).where(~held_out())
    marks = sampled(marks, "doc_id", training_rows)  # a bounded number of ids, so they can be broadcast
    rows = docs.select("doc_id", text_bytes()).where(F.col("text").isNotNull()).join(F.broadcast(marks), "doc_id")

    def hashed(batches):
        for ys, texts in text_rows(batches):
            found = [features(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ys, pa.int32()), pa.array([list(f) for f in found], pa.list_(pa.int32())),
                 pa.array([list(f.values()) for f in found], pa.list_(pa.float32()))], ["grade", "at", "value"])

    got = rows.select("grade", "text").mapInArrow(hashed, "grade int, at array<int>, value array<float>").toArrow()
    grades, y = np.unique(np.array(got["grade"].to_pylist(), np.int64), return_inverse=True)
    if len(grades) < 2:
        return GradeModel(grades.tolist() or [0], np.zeros(BUCKETS), np.empty(0))
    at, value = (got[c].combine_chunks() for c in ("at", "value"))
    sizes = np.diff(np.asarray(at.offsets))
    weights, thresholds = fit_grades(np.repeat(np.arange(len(y)), sizes), np.asarray(at.flatten()), np.asarray(value.flatten(), np.float64), y)
    return GradeModel(grades.tolist(), weights, thresholds)


def grade_quality(docs: DataFrame, model: GradeModel, at_least: int | None = None, share: float = 0.5,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, expected_grade, tail_probability (of grade `at_least`, by default the second
    lowest, or better) and selected (that probability is at least `share`) of every row.
    Null texts count as empty."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), text_bytes(text))
    kind, name = arrow_type(rows, "doc_id")
    grades = np.array(model.grades, float)
    want = at_least if at_least is not None else model.grades[min(1, len(model.grades) - 1)]
    cut = int((grades < want).sum())  # grades below the wanted one

    def run(batches):
        for ids, texts in text_rows(batches):
            tails = [model.tails(t or b"") for t in texts]
            reach = [1.0 if cut == 0 else float(t[cut - 1]) if cut <= len(t) else 0.0 for t in tails]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, kind), pa.array([float(grades[0] + np.diff(grades) @ t) for t in tails], pa.float64()),
                 pa.array(reach, pa.float64()), pa.array([p >= share for p in reach], pa.bool_())],
                ["doc_id", "expected_grade", "tail_probability", "selected"])

    return rows.mapInArrow(run, f"doc_id {name}, expected_grade double, tail_probability double, selected boolean")


def predict_quality(docs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Expected grade and selection of every document, learned from its rated part."""
    graded = grade_quality(docs, fit_quality(docs, ratings))
    return graded.select("doc_id", held_out().alias("held_out"), "expected_grade", "tail_probability", "selected")
