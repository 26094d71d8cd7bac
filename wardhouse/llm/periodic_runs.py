"""Passages that repeat themselves at a steady distance, found and collapsed.

A run is a stretch of words with a smallest period q, at least two periods long, that can't be
extended. Every run of period q crosses two neighbouring points of the grid 0, q, 2q, ..., so
comparing these points for every q meets all runs; there are n log n of them. From a pair of
equal points the run is measured by its longest common extensions to both sides.

Extensions are answered from a suffix array of a few positions only: those whose remainder lies
in a difference cover. For any two positions there is a small shift that takes both onto the
cover, so a query compares the few words before it and looks the rest up as a range minimum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.common import arrow_type, text_bytes, text_rows

LEAST_WORDS = 12
SLICE_WORDS = 200_000  # words handled at once; a longer text is handled alone
MODULUS, COVER = 13, (0, 1, 3, 9)  # every remainder is the difference of two of these
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _cover_tables() -> tuple[np.ndarray, np.ndarray]:
    """Whether a remainder is in the cover; and for each difference, the remainder in the cover
    from which it leads into the cover again."""
    inside = np.isin(np.arange(MODULUS), COVER)
    start = np.array([next(c for c in COVER if inside[(c + d) % MODULUS]) for d in range(MODULUS)])
    return inside, start


_INSIDE, _FROM = _cover_tables()
_NEAR = np.arange(MODULUS)


class CommonExtensions:
    """Lengths of the longest common extensions of any two different positions in `words`, an
    array of positive or negative numbers."""

    def __init__(self, words: np.ndarray):
        n = len(words)
        self.words = np.concatenate([words, np.zeros(2 * MODULUS, words.dtype)])
        at = np.concatenate([np.arange(c, n + MODULUS, MODULUS) for c in COVER])
        at = at[at < n + MODULUS]
        # Blocks of MODULUS words get numbers in their order; a class ends in a block that reaches
        # past the end by an amount of its own, so no two classes run on alike.
        blocks = np.lib.stride_tricks.sliding_window_view(self.words, MODULUS)[np.minimum(at, n)]
        order = np.lexsort(blocks.T[::-1])
        new = np.ones(len(at), bool)
        new[1:] = (blocks[order[1:]] != blocks[order[:-1]]).any(axis=1)
        names = np.empty(len(at), np.int64)
        names[order] = np.cumsum(new)
        ranks, step = [names], 1
        while ranks[-1].max() < len(at) and step < len(at):
            following = np.zeros(len(at), np.int64)
            following[:-step] = ranks[-1][step:]
            ranks.append(np.unique(ranks[-1] * (len(at) + 1) + following, return_inverse=True)[1] + 1)
            step *= 2
        self.sample = np.zeros(n + 2 * MODULUS, np.int64)
        order = np.argsort(ranks[-1], kind="stable")
        self.sample[at[order]] = np.arange(len(at))
        self._minima(at, order, ranks)

    def _minima(self, at: np.ndarray, order: np.ndarray, ranks: list[np.ndarray]) -> None:
        """Sparse table of minima over the common lengths of neighbours in the suffix array."""
        left, right = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(left), np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            inside = (left < len(at)) & (right < len(at))
            same = np.zeros(len(left), bool)
            same[inside] = ranks[level][left[inside]] == ranks[level][right[inside]]
            for side in (left, right):
                side[same] += 1 << level
            common[same] += MODULUS << level
        a, b = at[order[:-1]] + common, at[order[1:]] + common
        self.table = [common + self._direct(a, b)]
        while 2 << (len(self.table) - 1) <= len(common):
            last, half = self.table[-1], 1 << (len(self.table) - 1)
            self.table.append(np.minimum(last[:-half], last[half:]))

    def _direct(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common words of a and b, up to MODULUS."""
        end = len(self.words) - 1
        differ = self.words[np.minimum(a[:, None] + _NEAR, end)] != self.words[np.minimum(b[:, None] + _NEAR, end)]
        return np.where(differ.any(axis=1), differ.argmax(axis=1), MODULUS)

    def lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        near = self._direct(a, b)
        shift = (_FROM[(b - a) % MODULUS] - a) % MODULUS
        far = near >= shift
        x, y = self.sample[(a + shift)[far]], self.sample[(b + shift)[far]]
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp((high - low).astype(float))[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level):
            here = level == k
            found[here] = np.minimum(self.table[k][low[here]], self.table[k][high[here] - (1 << int(k))])
        near[far] = shift[far] + found
        return near


def _grid_pairs(words: np.ndarray, ends: np.ndarray, lengths: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Neighbouring grid points with equal words, and their periods, for texts that lie one after
    another, longest first. Pairs without enough equal words around them can't lie in a run."""
    at, periods = [], []
    for q in range(1, int(lengths[0]) // 2 + 1):
        texts = np.searchsorted(-lengths, -max(2 * q, least), "right")
        if texts == 0:
            break
        part = words[:ends[texts - 1]]
        at.append(np.flatnonzero(part[:-q:q] == part[q::q]) * q)
        periods.append(np.full(len(at[-1]), q))
    if not at:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    a, q = np.concatenate(at), np.concatenate(periods)
    half = (least + 1) // 2  # equal pairs in the shortest run of any period, the one at `a` among them
    after, before = half // 2, half - half // 2
    top = len(words) - 1
    equal = lambda d: words[np.clip(a + d, 0, top)] == words[np.clip(a + q + d, 0, top)]
    right = np.logical_and.reduce([equal(d) for d in range(1, after + 1)]) if after else np.ones(len(a), bool)
    near = right | np.logical_and.reduce([equal(-d) for d in range(1, before + 1)])
    return a[near], q[near]


def find_runs(texts: list[np.ndarray], least: int = LEAST_WORDS) -> list[np.ndarray]:
    """For each text, given as positive word numbers, its runs of at least `least` words as rows
    of start, length and period, by start, then period."""
    none = np.empty((0, 3), np.int64)
    found = [none] * len(texts)
    order = sorted((k for k, t in enumerate(texts) if len(t) >= max(least, 2)), key=lambda k: -len(texts[k]))
    for only_near in (True, False):  # first find the texts that may have runs, then measure these
        if not order:
            return found
        lengths = np.array([len(texts[k]) for k in order])
        starts = np.concatenate([[0], np.cumsum(lengths + 1)])
        words = np.concatenate([part for n, k in enumerate(order) for part in (texts[k], [-n - 1])])
        a, q = _grid_pairs(words, starts[:-1] + lengths, lengths, least)
        if only_near:
            order = [order[n] for n in np.unique(np.searchsorted(starts, a, "right") - 1)]
    n = len(words)
    after = CommonExtensions(words).lengths(a, a + q)
    before = CommonExtensions(words[::-1]).lengths(n - a, n - a - q)
    start, length = a - before, q + before + after
    good = (before + after >= q) & (length >= least)
    runs = np.stack([start, length, q], axis=1)[good]
    runs = runs[np.lexsort(runs.T[[2, 1, 0]])]
    if len(runs):  # a stretch also has the multiples of its period
        runs = runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])]
    owner = np.searchsorted(starts, runs[:, 0], "right") - 1
    for part in np.split(np.arange(len(runs)), np.flatnonzero(np.diff(owner)) + 1):
        if len(part):
            mine = runs[part] - [starts[owner[part[0]]], 0, 0]
            found[order[owner[part[0]]]] = mine[np.lexsort((mine[:, 2], mine[:, 0]))]
    return found


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The text without the words of each run after its first period."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def _slices(texts: list[bytes]) -> Iterator[list[list[bytes]]]:
    part, size = [], 0
    for text in texts:
        words = (text or b"").split()
        if part and size + len(words) > SLICE_WORDS:
            yield part
            part, size = [], 0
        part.append(words)
        size += len(words)
    yield part


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of `docs`: doc_id, runs (start, length and period in words, by start,
    then period) and collapsed, the words left once each run is cut to its first period, with
    single spaces.

    Words are what white space separates. Null and empty texts have no runs and collapse to an
    empty text; rows that repeat an id are handled one by one."""
    id_type, id_name = arrow_type(docs, doc_id)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_rows(batches):
            done = 0
            for part in _slices(texts):
                numbers: dict[bytes, int] = {}
                coded = [np.array([numbers.setdefault(w, len(numbers) + 1) for w in words], np.int64) for words in part]
                runs = find_runs(coded, least)
                flat = np.concatenate(runs)
                offsets = np.concatenate([[0], np.cumsum([len(r) for r in runs])])
                listed = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], fields=list(_RUN)))
                left = pa.array([_collapsed(w, r) for w, r in zip(part, runs)], pa.binary()).cast(pa.string())
                yield pa.record_batch([pa.array(ids[done:done + len(part)], id_type), listed, left], ["doc_id", "runs", "collapsed"])
                done += len(part)

    return docs.select(doc_id, text_bytes(text)).mapInArrow(
        collapse, f"doc_id {id_name}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def summarize_runs(docs: DataFrame) -> DataFrame:
    """For each document: how many runs it has, its longest one (ties: the first, then the one of
    the smallest period), and digests of all runs and of the collapsed text."""
    longest = F.expr("""aggregate(runs, cast(null as struct<start:long,length:long,period:long>),
                        (best, r) -> if(best is null or r.length > best.length, r, best))""")
    lines = F.array_join(F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"])), "")
    return collapse_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
