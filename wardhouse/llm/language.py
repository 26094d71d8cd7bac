"""Language identification by rank-order profiles of n-grams.

A profile is the list of a language's most frequent letter n-grams, most frequent first. A
document gets the language whose profile differs least from its own list, by the sum of the
distances between an n-gram's two places (Cavnar and Trenkle, 1994).
"""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.llm.common import arrow_type, held_out, sampled, text_bytes, text_rows

PLACES = 400  # length of a profile
TRAINING_ROWS = 20_000  # labelled documents that profiles are learned from, at most about so many
UNDETERMINED = "und"
_BITS = 21  # of a code point; three fit into a 64-bit n-gram


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three characters and their counts. Case is ignored, and
    every run of other characters than letters counts as one blank between words."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    letter = _is_letter()[codes]
    if not letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.concatenate(([32], np.where(letter, codes, 32), [32]))
    codes = codes[np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))]
    pairs = codes[:-1] << _BITS | codes[1:]
    triples = (codes[:-2] << 2 * _BITS | pairs[1:])[codes[1:-1] != 32]
    return np.unique(np.concatenate((codes[codes != 32], pairs, triples)), return_counts=True)


def places(grams: np.ndarray, counts: np.ndarray, length: int = PLACES) -> np.ndarray:
    """The most frequent n-grams in order; of equally frequent ones, the lower code first."""
    return grams[np.argsort(-counts, kind="stable")[:length]]


class Profiles:
    """Ranked n-grams of every language, and the comparison of documents with them."""

    def __init__(self, ranked: dict[str, list[int]], length: int = PLACES):
        self.languages = sorted(ranked)
        self.length = length
        self.grams = np.unique(np.array([g for x in ranked.values() for g in x], np.int64))
        self.rank = np.full((len(self.languages), len(self.grams)), -1, np.int64)
        for k, name in enumerate(self.languages):
            self.rank[k, np.searchsorted(self.grams, ranked[name])] = np.arange(len(ranked[name]))

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and a score from 0 to 1 (1: the same order of n-grams). Of equally near
        languages, the first by name wins. Text without letters is undetermined, score 0."""
        grams, counts = gram_counts(text or "")
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        own = places(grams, counts, self.length)
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        rank = np.where(self.grams[at] == own, self.rank[:, at], -1)
        apart = np.where(rank < 0, self.length, np.abs(rank - np.arange(len(own)))).sum(axis=1)
        best = int(apart.argmin())
        return self.languages[best], float(1 - apart[best] / (self.length * len(own)))


def fit_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", length: int = PLACES) -> Profiles:
    """Profiles of the languages in `labelled`. N-grams are counted by Spark; the driver gets
    `length` of them for each language."""
    def count(batches):
        total: dict[str, dict[int, int]] = defaultdict(lambda: defaultdict(int))
        for langs, texts in text_rows(batches):
            found = defaultdict(list)
            for name, raw in zip(langs, texts):
                found[name].append(gram_counts(raw.decode("utf-8", "replace")))
            for name, parts in found.items():
                grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
                sums = np.bincount(at, np.concatenate([c for _, c in parts]), len(grams)).astype(np.int64)
                own = total[name]
                for g, n in zip(grams.tolist(), sums.tolist()):
                    own[g] += n
        for name, own in total.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(own), pa.string()), pa.array(list(own), pa.int64()),
                 pa.array(list(own.values()), pa.int64())], ["lang", "gram", "n"])

    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang), text_bytes(text))
    sums = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = sums.withColumn("place", F.row_number().over(order)).where(F.col("place") <= length)
    ranked: dict[str, list[int]] = defaultdict(list)
    for r in sorted(top.collect(), key=lambda r: (r["lang"], r["place"])):
        ranked[r["lang"]].append(r["gram"])
    return Profiles(dict(ranked), length)


def identify(docs: DataFrame, profiles: Profiles, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) of every row, whatever its id; null text is undetermined."""
    def predict(batches):
        for ids, texts in text_rows(batches):
            found = [profiles.predict(raw and raw.decode("utf-8", "replace")) for raw in texts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, kind), pa.array([x for x, _ in found], pa.string()),
                 pa.array([x for _, x in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), text_bytes(text))
    kind, name = arrow_type(rows, "doc_id")
    return rows.mapInArrow(predict, f"doc_id {name}, lang_pred string, score double")


def predict_languages(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score. Profiles come from
    the labelled documents that are not held out; without any, all are undetermined."""
    labelled = docs.where(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull())
    profiles = fit_profiles(sampled(labelled, "doc_id", training_rows))
    return identify(docs, profiles).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
