"""Packing of documents into fixed-length training sequences, in their order.

The tokens of a task's documents form one stream. A dynamic programme chooses where to cut it
into windows: best at the end of a document, next at the end of a sentence, else inside one.
Each cut has a penalty in tokens, each window costs the padding it needs, and the cheapest
way to reach a cut from the windows before it is kept in a monotone queue.
"""

from __future__ import annotations

import base64
import zlib
from collections import deque
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardhouse.llm.common import arrow_type, text_bytes, text_rows, tokenizer_path
from wardhouse.llm.token_counts import WORDS

LENGTH = 1024
END = 0  # id after each document
STEP = 32  # inside a sentence, a cut may fall after every so many tokens
SENTENCE_PENALTY, INSIDE_PENALTY = 2, 32  # in tokens of padding
SEGMENT = 1 << 19  # tokens that are packed at a time
_SEQUENCES_BITS = 40  # a sequence id is the task's number, then the sequence's


def padding(length: int, full: int = LENGTH) -> int:
    """Sequences of a power of two are used as they are; others are padded to the full length."""
    return 0 if length & (length - 1) == 0 else full - length


def choose_cuts(places: np.ndarray, penalties: np.ndarray, full: int = LENGTH) -> list[int]:
    """Cheapest cuts of a stream. `places` are the positions where it may be cut, ascending,
    from above 0 to its end, never more than `full` apart; `penalties` are their costs."""
    spots, costs = [0, *places.tolist()], [0, *penalties.tolist()]
    index = {p: k for k, p in enumerate(spots)}
    powers = [1 << k for k in range(full.bit_length()) if 1 << k < full]
    total, before = [0] * len(spots), [0] * len(spots)
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (cost + position, index), the least first
    for k in range(1, len(spots)):
        end = spots[k]
        while spots[queue[0][1]] < end - full:
            queue.popleft()
        best, start = queue[0]
        best += full - end
        if costs[k] == 0:  # a window of a power of two needs no padding; looked up at document ends
            for p in powers:
                at = index.get(end - p)
                if at is not None and total[at] < best:
                    best, start = total[at], at
        total[k], before[k] = cost, _ = best + costs[k], start
        key = cost + end
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, k))
    cuts, k = [], len(spots) - 1
    while k:
        cuts.append(spots[k])
        k = before[k]
    return cuts[::-1]


class Encoder:
    """Token ids of a byte-level BPE tokenizer: `name`.json for the tokenizers library, and
    `name`.tiktoken, the same vocabulary as ranks, which gives the same ids much faster."""

    def __init__(self, name: str, folder: str | None):
        self.slow = Tokenizer.from_file(tokenizer_path(f"{name}.json", folder))
        special = {t.content: i for i, t in self.slow.get_added_tokens_decoder().items()}
        with open(tokenizer_path(f"{name}.tiktoken", folder), "rb") as f:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        self.fast = tiktoken.Encoding(name, pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
        stops = [".", "!", "?", "\n"]
        self.ends_sentence = np.zeros(self.slow.get_vocab_size() + 1, bool)
        self.ends_sentence[[i for b, i in ranks.items() if b.decode("utf-8", "replace").endswith(tuple(stops))]] = True

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all").astype(np.uint32)
        except ValueError:  # its pattern can't take very long runs of white space
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=2)
def load_encoder(name: str, folder: str | None) -> Encoder:
    return Encoder(name, folder)


def pack_stream(ids: np.ndarray, doc_ends: np.ndarray, sentence_ends: np.ndarray, full: int = LENGTH) -> list[int]:
    """Cuts of one stream of tokens: its ends, and what remains after the last full window in
    powers of two."""
    inside = np.arange(STEP, len(ids) + 1, STEP)
    penalty = np.full(len(ids) + 1, -1, np.int32)
    penalty[inside] = INSIDE_PENALTY
    penalty[sentence_ends] = SENTENCE_PENALTY
    penalty[doc_ends] = 0
    places = np.flatnonzero(penalty >= 0)
    cuts, start = [], 0
    for end in choose_cuts(places, penalty[places], full):
        if padding(end - start, full) and end == len(ids):
            while end - start > 0:
                start += 1 << ((end - start).bit_length() - 1)
                cuts.append(start)
        else:
            cuts.append(end)
        start = end
    return cuts


def pack(docs: DataFrame, tokenizer: str = "byte_bpe_50k", folder: str | None = None, length: int = LENGTH,
         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of all documents in sequences of at most `length` tokens: doc_id, start, length,
    ids_crc32, doc_tokens, sequence_id, offset.

    A document's tokens end with id 0; a null or empty text is that id alone. Each task packs
    its own documents in their order, so nothing is shuffled; a sequence id holds the task's
    number. `ids_crc32` is of the ids as little-endian 32-bit numbers."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), text_bytes(text))
    kind, name = arrow_type(rows, "doc_id")

    def pieces(names: list, parts: list[np.ndarray], encoder: Encoder, first: int):
        ids = np.concatenate(parts)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        ends = np.cumsum(sizes)
        cuts = np.array(pack_stream(ids, ends, np.flatnonzero(encoder.ends_sentence[ids]) + 1, length), np.int64)
        # A piece ends where its sequence or its document does.
        stops = np.union1d(cuts, ends)
        begins = np.concatenate(([0], stops[:-1]))
        doc, seq = np.searchsorted(ends, begins, "right"), np.searchsorted(cuts, begins, "right")
        raw = memoryview(ids.astype("<u4").tobytes())
        crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(begins.tolist(), stops.tolist())]
        yield pa.RecordBatch.from_arrays(
            [pa.array([names[k] for k in doc.tolist()], kind), pa.array(begins - (ends - sizes)[doc]), pa.array(stops - begins),
             pa.array(crc, pa.int64()), pa.array(sizes[doc]), pa.array(first + seq),
             pa.array(begins - np.concatenate(([0], cuts))[seq])],
            ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    def run(batches):
        from pyspark import TaskContext
        encoder = load_encoder(tokenizer, folder)
        first = TaskContext.get().partitionId() << _SEQUENCES_BITS
        names, parts, n = [], [], 0
        for ids, texts in text_rows(batches, 64):
            for i, t in zip(ids, texts):
                names.append(i)
                parts.append(np.append(encoder.encode((t or b"").decode("utf-8", "replace")), np.uint32(END)))
                n += len(parts[-1])
            if n >= SEGMENT:
                yield from pieces(names, parts, encoder, first)
                first += n
                names, parts, n = [], [], 0
        if n:
            yield from pieces(names, parts, encoder, first)

    return rows.mapInArrow(run, f"doc_id {name}, start long, length long, ids_crc32 long, doc_tokens long, "
                                "sequence_id long, offset long")
