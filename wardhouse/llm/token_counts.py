"""Token counts of a byte-level BPE vocabulary, by merging many words at once.

The distinct words of a batch lie one after another in one array of symbols. In every
round each word applies its own pair of lowest rank, everywhere in the word, until no word
has a known pair left. What remains are the tokens; only their number is kept.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.common import arrow_type, text_bytes, text_rows, tokenizer_path

# How the vocabulary's authors split text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NEVER = np.iinfo(np.int64).max
_REMEMBERED = 500_000  # words whose counts a worker keeps


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = iter(range(256, 512))
    return [chr(b if b in plain else next(other)) for b in range(256)]


class PairMerger:
    """Merge rules of a tokenizer file, and the counts they give."""

    def __init__(self, definition: dict):
        model = definition["model"]
        vocab = model["vocab"]
        self.size = max(vocab.values()) + 1
        self.of_byte = np.array([vocab[c] for c in _byte_symbols()], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.special = [x["content"] for x in definition.get("added_tokens", [])]
        self.split = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        self.words = regex.compile(WORDS)
        self.known: dict[str, int] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], _NEVER)

    def count_words(self, words: list[bytes]) -> np.ndarray:
        """Number of tokens of each (not empty) word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        counts = lengths.copy()
        symbols = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), lengths)
        # rank[i]: of the pair of symbols i and i + 1, if both are of one word
        rank = np.full(len(symbols), _NEVER)
        inside = np.flatnonzero(owner[:-1] == owner[1:])
        rank[inside] = self._rank(symbols[inside], symbols[inside + 1])
        while len(symbols):
            starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            lowest = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.append(starts, len(symbols)))
            counts[owner[starts]] = sizes
            live = np.repeat(lowest < _NEVER, sizes)
            if not live.all():  # finished words leave
                symbols, owner, rank, lowest, sizes = symbols[live], owner[live], rank[live], lowest[lowest < _NEVER], sizes[lowest < _NEVER]
                if not len(symbols):
                    break
            chosen = np.flatnonzero(rank == np.repeat(lowest, sizes))
            # In a run like "aaa" pairs overlap: from the left, every second one is merged.
            run = np.flatnonzero(np.concatenate(([True], np.diff(chosen) != 1)))
            place = np.arange(len(chosen)) - np.repeat(run, np.diff(np.append(run, len(chosen))))
            chosen = chosen[place % 2 == 0]
            symbols[chosen] = self.merged[rank[chosen]]
            keep = np.ones(len(symbols), bool)
            keep[chosen + 1] = False
            new = chosen - np.arange(len(chosen))
            symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
            for at in (new, new[new > 0] - 1):
                rank[at] = _NEVER
                at = at[at + 1 < len(symbols)]
                at = at[owner[at] == owner[at + 1]]
                rank[at] = self._rank(symbols[at], symbols[at + 1])
        return counts

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; special strings in a text count as one token."""
        split, extra = [], []
        for text in texts:
            parts = self.split.split(text) if self.split else [text]
            extra.append(len(parts) - 1)
            split.append([w for p in parts for w in self.words.findall(p)])
        if len(self.known) > _REMEMBERED:
            self.known = {}
        new = list({w for words in split for w in words if w not in self.known})
        if new:
            self.known.update(zip(new, self.count_words([w.encode("utf-8") for w in new]).tolist()))
        return [n + sum(map(self.known.__getitem__, words)) for n, words in zip(extra, split)]


@lru_cache(maxsize=2)
def load_merger(path: str) -> PairMerger:
    with open(path, encoding="utf-8") as f:
        return PairMerger(json.load(f))


def count_tokens(docs: DataFrame, tokenizer: str = "byte_bpe_50k.json", folder: str | None = None, limit: int = 512,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more tokens than `limit`) of every row.

    Null text counts as empty, with 0 tokens. `tokenizer` names a byte-level BPE file in
    `folder`, which every worker must have; by default the folder that TOKENIZER_DIR names."""
    def count(batches):
        merger = load_merger(tokenizer_path(tokenizer, folder))
        for ids, texts in text_rows(batches):
            counts = merger.count([(t or b"").decode("utf-8", "replace") for t in texts])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, kind), pa.array([len(t or b"") for t in texts], pa.int64()),
                 pa.array(counts, pa.int64()), pa.array([n > limit for n in counts], pa.bool_())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), text_bytes(text))
    kind, name = arrow_type(rows, "doc_id")
    return rows.mapInArrow(count, f"doc_id {name}, n_bytes long, n_tokens long, over_limit boolean")
