"""Toxicity scores learned by weak supervision.

Many weak voters look at a text: word lists, patterns, and word beginnings that labelled
toxic documents use far more often than others. A generative label model estimates how
often each voter fires on toxic and on other texts, with the given labels as one more,
fallible voter, and how much voters repeat each other. Its posterior labels train a linear
classifier over the votes, which scores texts without any label.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.common import arrow_type, held_out, sampled, text_bytes, text_rows

TRAINING_ROWS = 20_000  # labelled documents to learn from, at most about so many
LEARNED_VOTERS = 400
STEMS = range(4, 9)  # lengths of word beginnings

# Common insults, by language; a word that begins like one of them is a hit.
LEXICONS = {
    "en insults": ["idiot", "moron", "stupid", "loser", "scum", "trash", "worthless", "pathetic", "disgusting",
                   "clown", "imbecile", "dumbass", "jerk", "bastard"],
    "fr insults": ["idiot", "imbécile", "crétin", "débile", "connard", "salaud", "ordure", "minable", "abruti"],
    "de insults": ["idiot", "dummkopf", "trottel", "arschloch", "abschaum", "versager", "widerlich", "schwachkopf"],
    "es insults": ["idiota", "imbécil", "estúpido", "basura", "escoria", "asqueroso", "payaso", "cabrón", "patético"],
}
PATTERNS = {
    "hostile phrase": r"\b(?:shut up|go to hell|hate you|drop dead|get lost|ta gueule|halt die klappe|vete al infierno)\b",
    "second person": r"\b(?:you are|you're|tu es|du bist|eres) (?:an? |so |such |un |une |ein |eine )?\w+",
    "outcry": r"[!?]{3,}",
}
_WORD = re.compile(r"[^\W\d_]+")


def stems(text: str) -> set[str]:
    """Beginnings of the words of a lower-case text."""
    return {w[:n] for w in set(_WORD.findall(text)) for n in STEMS if len(w) >= n}


class Voters:
    """The voters' names and who of them fires on a text."""

    def __init__(self, learned: list[str]):
        self.names = [*LEXICONS, *PATTERNS, *learned]
        self.patterns = [(len(LEXICONS) + k, re.compile(p)) for k, p in enumerate(PATTERNS.values())]
        table: dict[str, list[int]] = {s: [len(LEXICONS) + len(PATTERNS) + k] for k, s in enumerate(learned)}
        for k, words in enumerate(LEXICONS.values()):
            for w in words:
                table.setdefault(w, []).append(k)
        self.table = table
        self.lengths = sorted({len(s) for s in table})

    def fired(self, text: str) -> list[int]:
        text = text.lower()
        table, found = self.table, set()
        for w in set(_WORD.findall(text)):
            for n in self.lengths:
                if n > len(w):
                    break
                hit = table.get(w[:n])
                if hit:
                    found.update(hit)
        found.update(k for k, p in self.patterns if p.search(text))
        return sorted(found)


def _independence(votes: np.ndarray, share: np.ndarray, rate: np.ndarray) -> np.ndarray:
    """Covariance of the voters among texts of one class, weighted by `share`."""
    apart = votes - rate
    return (apart * share[:, None]).T @ apart / max(share.sum(), 1e-9)


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Posterior probability of being toxic of every text, by expectation maximisation.

    votes: texts x voters, 0 or 1. labels: 0 or 1 as given. Voters that fire together more
    often than their class explains share one vote among them."""
    posterior = np.where(labels == 1, 0.95, 0.05)
    weight = np.ones(votes.shape[1])
    for turn in range(rounds):
        rates = []
        for share in (posterior, 1 - posterior):
            n = share.sum() + 2
            rates.append(((share @ votes + 1) / n, (share @ labels + 1) / n))
        (hit, true), (slip, false) = rates
        if turn in (0, 5):
            both = _independence(votes, posterior, hit) + _independence(votes, 1 - posterior, slip)
            size = np.sqrt(np.maximum(np.diag(both), 1e-9))
            tied = np.clip(both / np.outer(size, size), 0, 1)
            weight = 1 / np.maximum(tied.sum(axis=1), 1)
        odds = np.log(posterior.mean() + 1e-9) - np.log(1 - posterior.mean() + 1e-9)
        odds = odds + votes @ (weight * np.log(hit / slip)) + (1 - votes) @ (weight * np.log((1 - hit) / (1 - slip)))
        odds += np.where(labels == 1, np.log(true / false), np.log((1 - true) / (1 - false)))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def fit_linear(votes: np.ndarray, target: np.ndarray, ridge: float = 0.1, rounds: int = 15) -> np.ndarray:
    """Logistic regression on soft labels by Newton's method; the last weight is the constant."""
    x = np.hstack((votes, np.ones((len(votes), 1))))
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-4
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (target - p) - penalty * w
        w += np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty), slope)
    return w


@dataclass
class ToxicityModel:
    voters: Voters
    weights: np.ndarray

    def score(self, text: str | None) -> float:
        at = self.weights[-1] + self.weights[self.voters.fired(text)].sum() if text else self.weights[-1]
        return float(1 / (1 + np.exp(-np.clip(at, -30, 30))))


def learn_stems(labelled: DataFrame, count: int = LEARNED_VOTERS) -> list[str]:
    """Word beginnings that mark toxic documents, by their likelihood ratio; only those that
    chance can't explain among so many candidates. labelled: toxic, text."""
    def tally(batches):
        found = (Counter(), Counter())
        for marks, texts in text_rows(batches):
            for y, t in zip(marks, texts):
                found[int(y)].update(stems((t or b"").decode("utf-8", "replace").lower()))
        names = list(found[0].keys() | found[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), *(pa.array([c[s] for s in names], pa.int64()) for c in found)],
            ["stem", "other", "toxic"])

    other, toxic = labelled.agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).first()
    if not other or not toxic:
        return []
    sums = labelled.mapInArrow(tally, "stem string, other long, toxic long").groupBy("stem").agg(
        F.sum("other").alias("other"), F.sum("toxic").alias("toxic")).where("toxic >= 3")
    share = toxic / (toxic + other)
    n = F.col("toxic") + F.col("other")
    ratio = 2 * (F.col("toxic") * F.log(F.col("toxic") / (n * share)) + F.when(
        F.col("other") > 0, F.col("other") * F.log(F.greatest(F.col("other"), F.lit(1)) / (n * (1 - share)))).otherwise(0.0))
    top = sums.where(F.col("toxic") > 2 * share * n).withColumn("ratio", ratio).where("ratio > 20").orderBy(
        F.desc("ratio"), "stem").limit(count)
    return [r["stem"] for r in top.collect()]


def fit_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from the labelled documents that are not held out. Labels other than 0 and 1 and
    null texts are left out. Without any toxic document, every score is low."""
    marks = labels.where(F.col("toxic").isin(0, 1)).select(F.col("doc_id"), F.col("toxic")).where(~held_out())
    marks = sampled(marks, "doc_id", training_rows)  # a bounded number of ids, so they can be broadcast
    rows = docs.select("doc_id", text_bytes()).where(F.col("text").isNotNull()).join(
        F.broadcast(marks), "doc_id").select("toxic", "text").persist()
    voters = Voters(learn_stems(rows))

    def vote(batches):
        for ys, texts in text_rows(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(ys, pa.int32()),
                 pa.array([voters.fired(t.decode("utf-8", "replace")) for t in texts], pa.list_(pa.int32()))], ["toxic", "fired"])

    found = rows.mapInArrow(vote, "toxic int, fired array<int>").toArrow()
    rows.unpersist()
    given = np.array(found["toxic"].to_pylist(), np.float64)
    votes = np.zeros((len(given), len(voters.names)))
    for k, hits in enumerate(found["fired"].to_pylist()):
        votes[k, hits] = 1
    if not given.any():
        return ToxicityModel(voters, np.append(np.zeros(votes.shape[1]), -5.0))
    return ToxicityModel(voters, fit_linear(votes, label_model(votes, given)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and score (0 to 1) of every row; null and empty texts get the score of a text on
    which no voter fires."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), text_bytes(text))
    kind, name = arrow_type(rows, "doc_id")

    def run(batches):
        for ids, texts in text_rows(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, kind), pa.array([model.score((t or b"").decode("utf-8", "replace")) for t in texts], pa.float64())],
                ["doc_id", "score"])

    return rows.mapInArrow(run, f"doc_id {name}, score double")


def predict_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.5) of every document."""
    scores = score_toxicity(docs, fit_toxicity(docs, labels))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5, text: str = "text") -> DataFrame:
    """The documents whose score is below `limit`, with all their columns."""
    model = fit_toxicity(docs, labels)

    def run(batches):
        for batch in batches:
            texts = batch.column(text).to_pylist()
            yield batch.filter(pa.array([model.score(t) < limit for t in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
