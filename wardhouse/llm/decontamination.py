"""Benchmark decontamination with a suffix automaton of the normalised test items.

The automaton accepts every run of words that occurs in an item. Documents are streamed
through it word by word; at each word it knows the longest run ending there that some item
contains too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.common import arrow_type, staged, text_bytes, text_rows
from wardhouse.session import scratch_root

WINDOW = 10
BLOCK_WORDS = 200_000  # words of items in one automaton; more items are handled in further passes
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")  # on lower-cased bytes: letters, digits, all beyond ASCII
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_PLAIN).split()


class ItemAutomaton:
    """Generalised suffix automaton over the words of (item_id, words) pairs.

    A window is `window` consecutive words of an item, or a whole shorter item."""

    def __init__(self, items: Sequence[tuple[object, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(item, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]) for item, words in items if words]
        for _, words in coded:
            state = 0
            for w in words:
                state = self._extend(state, w)
        self.shortest = min((min(len(words), window) for _, words in coded), default=window)
        # Word pairs that follow one another in an item: only runs of them can hold a window.
        size = len(self.vocabulary)
        self.pairs = np.unique(np.array([a * size + b for _, words in coded for a, b in zip(words, words[1:])], np.int64))
        # whole[s]: (length, item) of the shorter items that end a run of state s
        self.items: dict[int, set] = {}
        self.whole: dict[int, list[tuple[int, object]]] = {}
        for item, words in coded:
            if len(words) < window:
                state = 0
                for w in words:
                    state = self.next[state][w]
                self.whole.setdefault(state, []).append((len(words), item))
            else:
                for _, state in self._long_runs(words):
                    self.items.setdefault(state, set()).add(item)

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return new

    def _state(self, length: int, follows: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.next.append(follows)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, last: int, word: int, known: int) -> int:
        """A state of its own for the shorter runs of `known` that `last` leads to."""
        part = self._state(self.length[last] + 1, dict(self.next[known]), self.link[known])
        self.link[known] = part
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = part
            last = self.link[last]
        return part

    def longest(self, words: Sequence[int]) -> Iterator[tuple[int, int]]:
        """(state, length) of the longest known run that ends at each word."""
        state = length = 0
        follows, link, lengths = self.next, self.link, self.length
        for w in words:
            while state and w not in follows[state]:
                state = link[state]
                length = lengths[state]
            if w in follows[state]:
                state = follows[state][w]
                length += 1
            yield state, length

    def _long_runs(self, words: Sequence[int]) -> Iterator[tuple[int, int]]:
        """(place, state) of every full window ending there; a window has just one state."""
        for at, (state, length) in enumerate(self.longest(words)):
            if length >= self.window:
                while self.length[self.link[state]] >= self.window:
                    state = self.link[state]
                yield at, state

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Word ranges [start, end) of the windows in a document, joined where they overlap or
        touch, and the items that these windows are from."""
        size = len(self.vocabulary)
        if not size or len(words) < self.shortest:
            return [], set()
        codes = np.fromiter((self.vocabulary.get(w, -1) for w in words), np.int64, len(words))
        if self.shortest > 1:
            pair = np.where((codes[:-1] >= 0) & (codes[1:] >= 0), codes[:-1] * size + codes[1:], -1)
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            joined = np.concatenate(([False], self.pairs[at] == pair, [False]))
        else:
            known = codes >= 0
            joined = np.concatenate(([False], known[:-1] & known[1:], [False]))
        # Runs of words of which each pair is known; a word alone is a run of one.
        starts, ends = np.flatnonzero(~joined[:-1]), np.flatnonzero(~joined[1:]) + 1
        long = ends - starts >= self.shortest
        spans: list[list[int]] = []
        items: set = set()
        for start, end in zip(starts[long].tolist(), ends[long].tolist()):
            for at, (state, length) in enumerate(self.longest(codes[start:end].tolist()), start + 1):
                hit = 0
                while state > 0:
                    if self.whole:
                        for n, item in self.whole.get(state, ()):
                            if n <= length:
                                items.add(item)
                                hit = max(hit, n)
                    if state in self.items and length >= self.window:
                        items |= self.items[state]
                        hit = self.window
                    if not self.whole and self.length[self.link[state]] < self.window:
                        break
                    state = self.link[state]
                    length = min(length, self.length[state])
                if hit:
                    first = at - hit
                    while spans and spans[-1][0] >= first:
                        spans.pop()
                    if spans and spans[-1][1] >= first:
                        spans[-1][1] = at
                    else:
                        spans.append([first, at])
        return [(a, b) for a, b in spans], items


@lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[object, bytes], ...], window: int) -> ItemAutomaton:
    """Built by the tasks, once in each worker process."""
    return ItemAutomaton([(item, words_of(text)) for item, text in items], window)


def item_blocks(items: DataFrame, item_id: str = "item_id", text: str = "text", block_words: int = BLOCK_WORDS) -> list[DataFrame]:
    """The items (id and text), dealt by hash into blocks of about `block_words` words, so that
    an automaton has a bounded size. Null texts have no windows."""
    spark = items.sparkSession
    rows = items.where(F.col(text).isNotNull()).select(F.col(item_id).alias("item"), F.col(text).alias("text")).distinct()
    words = rows.agg(F.sum(F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")))).first()[0] or 0
    n = -(-words // block_words)
    if n <= 1:
        return [rows]
    path = scratch_root(spark, "benchmark-blocks")
    numbered = rows.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(n)).cast("int"))
    numbered.repartition("block").write.partitionBy("block").parquet(path)
    dealt = spark.read.schema(numbered.schema).parquet(path)
    return [dealt.where(F.col("block") == k).select("item", "text") for k in range(n)]


def _content(block: DataFrame) -> tuple[tuple[object, bytes], ...]:
    return tuple((r["item"], bytes(r["text"])) for r in block.select("item", text_bytes()).collect())


SPANS = "array<struct<start:int,end:int>>"


def _joined(spans: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted ranges, joined where they overlap or touch."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and out[-1][1] >= a:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _numbered(docs: DataFrame) -> DataFrame:
    """The rows of docs as `doc`, each with a number `row`, in a table of its own so that the
    numbers last."""
    return staged(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "decontamination-rows")


def _search(rows: DataFrame, blocks: Sequence[DataFrame], window: int) -> DataFrame:
    """The first column of `rows`, n_words, spans and items (see find_items). The second column is
    the text as bytes. Several blocks take a pass each, merged by the first column, which must
    then be unique. Each pass is written before the next block is read: Spark's driver holds the
    items of one block at a time."""
    key = rows.columns[0]
    kind, name = arrow_type(rows, key)
    schema = f"{key} {name}, n_words long, spans {SPANS}, items array<string>"
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def frame(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([x[0] for x in found], kind), pa.array([x[1] for x in found], pa.int64()),
             pa.array([[{"start": a, "end": b} for a, b in x[2]] for x in found], span_type),
             pa.array([sorted(x[3]) for x in found], pa.list_(pa.string()))], [key, "n_words", "spans", "items"])

    def search(items: tuple[tuple[object, bytes], ...]):
        def run(batches):
            automaton = _automaton(items, window)
            for ids, texts in text_rows(batches):
                split = [words_of(t or b"") for t in texts]
                yield frame([(i, len(w), a, map(str, b)) for i, w, (a, b) in zip(ids, split, map(automaton.search, split))])
        return run

    def merge(batches):
        for batch in batches:
            yield frame([(r[key], r["n_words"], _joined((x["start"], x["end"]) for part in r["spans"] for x in part),
                          {x for part in r["items"] for x in part}) for r in batch.to_pylist()])

    if len(blocks) == 1:
        return rows.mapInArrow(search(_content(blocks[0])), schema)
    path = scratch_root(rows.sparkSession, "decontamination-hits")
    for k, block in enumerate(blocks):
        hits = rows.mapInArrow(search(_content(block)), schema)
        (hits.where(F.size("items") > 0) if k else hits).write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(schema).parquet(path).groupBy(key).agg(
        F.first("n_words").alias("n_words"), F.collect_list("spans").alias("spans"),
        F.collect_list("items").alias("items")).mapInArrow(merge, schema)


def find_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW,
               block_words: int = BLOCK_WORDS) -> DataFrame:
    """doc_id, n_words, spans (word ranges inside any occurrence of a window) and items (their
    ids as strings) of every row of `docs`.

    Null and empty texts have no words. Items that don't fit into one automaton take further
    passes over the documents, whose results are merged row by row."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), text_bytes(text))
    blocks = item_blocks(items, block_words=block_words)
    if len(blocks) == 1:
        return _search(rows, blocks, window)
    rows = _numbered(rows)
    return rows.select("row", "doc.doc_id").join(_search(rows.select("row", "doc.text"), blocks, window), "row").drop("row")


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: n_words, n_hit (words inside a window), n_items, items_sha256 (of the
    items' ids, sorted as strings and joined by commas) and contaminated (any hit)."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return find_items(docs, items, window=window).select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the given ranges of words."""
    raw = text.encode("utf-8")
    at = [m.span() for m in _WORD.finditer(raw.lower())]
    kept, last = [], 0
    for a, b in spans:
        kept.append(raw[last:at[a][0]])
        last = at[b - 1][1]
    return b"".join([*kept, raw[last:]]).decode("utf-8")


def remove_items(docs: DataFrame, items: DataFrame, window: int = WINDOW, max_coverage: float = 0.5,
                 text: str = "text", n_chars: str = "n_chars", block_words: int = BLOCK_WORDS) -> DataFrame:
    """`docs` with every passage cut out that a test item contains too, `window` words or more
    or a whole shorter item. Documents of which such passages make up more than
    `max_coverage` of the words go. n_chars, where present, follows the text.

    The passages of all items are found in the original text before anything is cut."""
    schema = docs.schema

    def cleaned(batch: pa.RecordBatch, found: list[tuple[int, list[tuple[int, int]]]]) -> pa.RecordBatch:
        keep = [sum(b - a for a, b in spans) <= max_coverage * n for n, spans in found]
        texts = [cut_words(t, spans) if spans and stays else t
                 for t, stays, (_, spans) in zip(batch.column(text).to_pylist(), keep, found)]
        at = batch.schema.get_field_index(text)
        batch = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
        return batch.filter(pa.array(keep, pa.bool_()))

    def search(known: tuple[tuple[object, bytes], ...]):
        def run(batches):
            automaton = _automaton(known, window)
            for batch in batches:
                split = [words_of((t or "").encode("utf-8")) for t in batch.column(text).to_pylist()]
                yield cleaned(batch, [(len(w), automaton.search(w)[0]) for w in split])
        return run

    def cut(batches):
        for batch in batches:
            spans = [[(x["start"], x["end"]) for x in row] for row in batch.column("spans").to_pylist()]
            yield cleaned(pa.RecordBatch.from_struct_array(batch.column("doc")), list(zip(batch.column("n_words").to_pylist(), spans)))

    blocks = item_blocks(items, block_words=block_words)
    if len(blocks) == 1:
        docs = docs.mapInArrow(search(_content(blocks[0])), schema)
    else:
        rows = _numbered(docs)
        found = _search(rows.select("row", F.col("doc")[text].cast("binary").alias("text")), blocks, window)
        docs = rows.join(found.select("row", "n_words", "spans"), "row").mapInArrow(cut, schema)
    if n_chars in docs.columns:
        docs = docs.withColumn(n_chars, F.char_length(text).cast(schema[n_chars].dataType))
    return docs
