"""Phrases whose words occur together more often than apart, for each language.

Words are counted first, then pairs, then longer phrases. A phrase can be frequent only if all
its words and pairs are, so each pass counts only such phrases. Which words and pairs are
frequent is told by a bit array of fixed size: it never denies a frequent one, and what it lets
through by mistake is counted and dropped. However large the corpus is, tasks receive no more
than this array.

Within a task, counts lie in a trie of word numbers whose containers are hash tables. A container
that grows too large bursts into one for each next word. When the trie is full, its largest
subtrees leave as sorted runs. Spark merges the runs by whole phrase, not by prefix: what follows
a very common word would make too large a partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.llm.common import staged, text_bytes, text_rows

UNKNOWN = "und"
FILTER_BITS = 1 << 26  # 8 MB; more let fewer infrequent phrases of very large corpora through
BURST = 4096  # phrases in a container before it bursts
TRIE_PHRASES = 1_000_000  # phrases that a task holds before subtrees leave
TRIE_BYTES = 64 << 20  # bytes of words that a task holds
GATHERED_BYTES = 4 << 20  # bytes of text that are counted at once
_BLOCK = 32768  # bits of one bitmap of Spark's
_BREAK = 0xFF  # between pieces; no byte of UTF-8
_PIECES = bytes(c + 32 if 65 <= c <= 90 else _BREAK if c in b".,;:!?\x0a\x0b\x0c\x0d" else c for c in range(256))


def _next_hash(phrase, word, bits: int):
    """Hash of a phrase from that of the phrase without its last word; for columns and arrays."""
    return (phrase * 1_000_003 + word) % bits


def words_and_breaks(text: bytes) -> list[bytes]:
    """The words, A-Z in lower case, with a break for each mark and line break."""
    return text.translate(_PIECES).replace(b"\xff", b" \xff ").split()


class _Node(dict):
    """An inner node of the trie: next word -> node or container."""


class PhraseTrie:
    """Counts of phrases of one length, each a tuple of word numbers. Plain dicts are containers,
    from a phrase to its count; those of long phrases burst into one for each next word."""

    def __init__(self, length: int, burst: int = BURST):
        self.length, self.burst, self.size = length, burst, 0
        self.root: dict = {} if length == 1 else _Node()

    def _container(self, phrase: tuple[int, ...]) -> tuple[dict, int, dict]:
        """The container of a phrase, how many words lead there, and its parent."""
        parent = below = self.root
        depth = 0
        while type(below) is _Node:
            parent, below = below, below.setdefault(phrase[depth], {})
            depth += 1
        return below, depth, parent

    def add(self, phrases: list[tuple[int, ...]], counts: list[int]) -> None:
        """Add phrases, in order, each once, with their counts."""
        path, below, depth, parent = (None,), {}, 1, {}
        for phrase, n in zip(phrases, counts):
            if phrase[:depth] != path:
                below, depth, parent = self._container(phrase)
                path = phrase[:depth]
            if phrase in below:
                below[phrase] += n
                continue
            below[phrase] = n
            self.size += 1
            if len(below) > self.burst and depth < self.length - 1:
                parent[phrase[depth - 1]] = node = _Node()
                for known, m in below.items():
                    node.setdefault(known[depth], {})[known] = m
                path = (None,)  # look the container of the next phrase up

    def _phrases(self, below: dict) -> Iterator[tuple[tuple[int, ...], int]]:
        return chain.from_iterable(map(self._phrases, below.values())) if type(below) is _Node else iter(below.items())

    def _held(self, below: dict) -> int:
        return sum(map(self._held, below.values())) if type(below) is _Node else len(below)

    def spill(self, keep: int = 0) -> Iterator[list[tuple[tuple[int, ...], int]]]:
        """Take whole subtrees out, the largest first, until at most `keep` phrases are left."""
        if self.length == 1:
            whole, self.root, self.size = self.root, {}, 0
            yield list(whole.items())
            return
        for word in sorted(self.root, key=lambda w: -self._held(self.root[w])) if keep else list(self.root):
            if self.size <= keep:
                return
            subtree = list(self._phrases(self.root.pop(word)))
            self.size -= len(subtree)
            yield subtree


class _Numbers(dict):
    """Word -> number, given when a word is first met; 0 is a break."""

    def __init__(self):
        super().__init__({bytes([_BREAK]): 0})
        self.words, self.hashes, self.bytes = [b""], [0], 0

    def __missing__(self, word: bytes) -> int:
        self.bytes += len(word) + 150
        n = self[word] = len(self.words)
        self.words.append(word)
        self.hashes.append(crc32(word))
        return n


class _Counter:
    """The tries and the numbered words of one language within a task, for phrases of `shortest` to
    `longest` words; `likely` tells which shorter ones are frequent."""

    def __init__(self, lang: str, shortest: int, longest: int, likely: np.ndarray | None):
        self.lang, self.shortest, self.longest, self.bits = lang, shortest, longest, likely
        self.tries = {size: PhraseTrie(size) for size in range(shortest, longest + 1)}
        self.numbers = _Numbers()

    @property
    def size(self) -> int:
        return sum(trie.size for trie in self.tries.values())

    def count(self, texts: list[bytes]) -> None:
        tokens = words_and_breaks(b"\xff".join(texts))
        coded = np.fromiter(map(self.numbers.__getitem__, tokens), np.int64, len(tokens))
        at = np.flatnonzero(coded)  # where phrases begin that may be frequent
        if self.shortest > 1:
            word_hash, phrase_hash = np.array(self.numbers.hashes)[coded], np.full(len(coded), crc32(self.lang.encode()))
        begins = np.zeros(len(coded) + 1, bool)
        for size in range(1, self.longest + 1):
            if size > 1:  # likely if it is so without its first and without its last word
                begins[:] = False
                begins[at] = True
                at = at[begins[at + 1]]
            if size >= self.shortest:
                self._add(coded, at, size)
                continue
            phrase_hash[at] = bit = _next_hash(phrase_hash[at], word_hash[at + size - 1], 8 * len(self.bits))
            at = at[self.bits[bit >> 3] >> (bit & 7) & 1 == 1]

    def _add(self, coded: np.ndarray, at: np.ndarray, size: int) -> None:
        top = len(self.numbers.words)
        name, phrases = coded[at], np.arange(top)[:, None]
        for k in range(1, size):
            named, name = np.unique(name * top + coded[at + k], return_inverse=True)
            phrases = np.column_stack([phrases[named // top], named % top])
        counts = np.bincount(name, minlength=len(phrases))
        met = np.flatnonzero(counts)
        self.tries[size].add(list(zip(*phrases[met].T.tolist())), counts[met].tolist())

    def runs(self, keep: int = 0) -> Iterator[pa.RecordBatch]:
        """What leaves the tries, in sorted runs of whole subtrees, until each has at most `keep` phrases."""
        words = pa.array(self.numbers.words, pa.binary()).cast(pa.string())
        for size, trie in self.tries.items():
            run = []
            for subtree in trie.spill(keep):
                run += subtree
                if len(run) > 100_000:
                    yield self._run(words, size, run)
                    run = []
            if run:
                yield self._run(words, size, run)

    def _run(self, words: pa.Array, size: int, run: list[tuple[tuple[int, ...], int]]) -> pa.RecordBatch:
        phrases, counts = zip(*run)
        numbers = np.fromiter(chain.from_iterable(phrases), np.int64, len(run) * size).reshape(-1, size)
        phrase = pc.binary_join_element_wise(*(words.take(pa.array(column)) for column in numbers.T), " ")
        columns = [pa.repeat(self.lang, len(run)), phrase, pa.repeat(pa.scalar(size, pa.int32()), len(run)), pa.array(counts, pa.int64())]
        return pa.record_batch(columns, ["lang", "phrase", "size", "n"]).take(pc.sort_indices(phrase))


def _gathered(slices: Iterator[tuple[list[str], list[bytes]]], size: int) -> Iterator[dict[str, list[bytes]]]:
    """The texts of each language, as soon as they have `size` bytes in all. The more are counted at
    once, the fewer phrases reach the tries one by one."""
    gathered, held = {}, 0
    for langs, texts in slices:
        for lang, text in zip(langs, texts):
            if text:
                gathered.setdefault(lang, []).append(text)
                held += len(text)
        if held >= size:
            yield gathered
            gathered, held = {}, 0
    yield gathered


def count_phrases(docs: DataFrame, shortest: int, longest: int, likely=None, phrases: int = TRIE_PHRASES,
                  text_size: int = TRIE_BYTES) -> DataFrame:
    """lang, phrase, size (in words) and n: how often each phrase of `shortest` to `longest` words
    occurs. `likely`, a broadcast bit array of all shorter phrases that are frequent, lets those out
    that can't be frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[str, _Counter] = {}
        bits = np.frombuffer(likely.value, np.uint8) if likely is not None else None
        for gathered in _gathered(text_rows(batches), min(text_size, GATHERED_BYTES)):
            for lang, texts in gathered.items():
                if lang not in counters:
                    counters[lang] = _Counter(lang, shortest, longest, bits)
                counters[lang].count(texts)
            if sum(c.size for c in counters.values()) > phrases:
                for c in counters.values():
                    yield from c.runs(c.size // (2 * len(c.tries)))
            if sum(c.numbers.bytes for c in counters.values()) > text_size:
                for c in counters.values():
                    yield from c.runs()
                counters = {}
        for c in counters.values():
            yield from c.runs()

    rows = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), text_bytes())
    runs = rows.mapInArrow(count, "lang string, phrase string, size int, n long")
    return runs.repartition("lang", "phrase").groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def _bit_array(frequent: DataFrame, bits: int) -> np.ndarray:
    """One bit for the hash of each phrase: what a task may look up in place of the table."""
    at = F.aggregate(F.split("phrase", " "), F.crc32("lang"), lambda h, word: _next_hash(h, F.crc32(word), bits))
    blocks = frequent.select(F.floor(at / _BLOCK).alias("block"), (at % _BLOCK).alias("bit")).repartition("block").groupBy(
        "block").agg(F.bitmap_construct_agg("bit").alias("bits"))
    array = np.zeros((bits // _BLOCK, _BLOCK // 8), np.uint8)
    for r in blocks.collect():  # at most bits / 8 bytes
        array[r.block] = np.frombuffer(r.bits, np.uint8)
    return array


def _spaced(words: Column | str, start, length) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def frequent_phrases(docs: DataFrame, longest: int = 4, least: int = 30, bits: int = FILTER_BITS) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to `longest` words that occur at least `least` times in their language
    (lang, phrase, size, n), and the number of words of each language (lang, words)."""
    words = staged(count_phrases(docs, 1, 1), "words")
    levels = [words.where(F.col("n") >= least)]
    likely = 0
    # Few phrases of three words or more are left once their pairs are known: one pass for all.
    for shortest, last in [(2, 2), (3, longest)]:
        if shortest <= min(last, longest):
            likely = likely | _bit_array(levels[-1], bits)
            told = docs.sparkSession.sparkContext.broadcast(likely.tobytes())
            levels.append(staged(count_phrases(docs, shortest, last, told).where(F.col("n") >= least), f"phrases-{shortest}"))
    return reduce(DataFrame.unionByName, levels), words.groupBy("lang").agg(F.sum("n").alias("words"))


def _exact(value: str) -> Column:
    return F.col(value).cast("decimal(20,0)")


def mine_phrases(docs: DataFrame, longest: int = 4, least: int = 30, covered: int = 80, top: int = 2000, bits: int = FILTER_BITS) -> DataFrame:
    """The `top` phrases of each language (column lang; null counts as `und`) by how rarely their
    parts occur apart: lang, rank, phrase, a, l, r, n and score.

    Words end at spaces and tabs, phrases don't cross the marks .,;:!? or line breaks. A phrase of
    2 to `longest` words counts from `least` occurrences (a) on. It is cut in two where that gives
    the lowest score, 2,000,000 a / (l + r) for the occurrences l and r of its parts; n is the number
    of words of the language. A phrase goes if a longer one that contains it occurs at least
    `covered` percent as often. Ties: the more frequent phrase, then the first in byte order.
    Null and empty texts have no words; rows that repeat an id all count."""
    known, totals = frequent_phrases(docs, longest, least, bits)
    phrases = known.where("size > 1").withColumns({"a": F.col("n"), "w": F.split("phrase", " ")}).drop("n")
    cuts = phrases.select("lang", "phrase", "a", "w", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    parts = cuts.select("lang", "phrase", "a", "k", F.inline(F.array(
        F.struct(F.lit(True).alias("first"), _spaced("w", F.lit(1), F.col("k")).alias("part")),
        F.struct(F.lit(False).alias("first"), _spaced("w", F.col("k") + 1, F.col("size") - F.col("k")).alias("part")))))
    # Parts are at least as frequent as the phrase, so all of them are known.
    sized = parts.join(known.select("lang", F.col("phrase").alias("part"), "n"), ["lang", "part"]).groupBy("lang", "phrase", "a", "k").agg(
        F.max(F.when(F.col("first"), F.col("n"))).alias("l"), F.max(F.when(~F.col("first"), F.col("n"))).alias("r"))
    score = F.expr("cast(cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r) as long)")
    scored = sized.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = phrases.where("size > 2").select("lang", "a", "w", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("m")).select(
        "lang", "a", "w", "m", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("m") + 1)).alias("at"))
    longer = inner.groupBy("lang", _spaced("w", F.col("at"), F.col("m")).alias("phrase")).agg(F.max("a").alias("longer"))
    alone = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (_exact("longer") * 100 < _exact("a") * covered))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = alone.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", F.col("words").alias("n"), "score")
