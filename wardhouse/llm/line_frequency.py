"""Quality rules, and the lines that a host repeats in many of its documents.

Menus, notices and footers are lines that recur in many documents of one host. Every normalised
line is hashed and counted once for each different text of its host, so copies of one text don't
make its lines common. Lines above the limits go; a document that loses too much this way is
depleted and rejected.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.common import arrow_type, text_bytes, text_rows

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_NUMBER = re.compile(rb"[0-9]+")
_SYMBOLS = b"#*$%&|<>"
_RULES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class Limits:
    """A line is common if more than `documents` different texts of its host hold it, and more
    than `share` of them. A document is depleted if common lines hold more than `loss` of its words.
    Whatever the lines, documents of fewer than `words` words fail, and those in which more than
    `repeats` of the words lie in repeated runs of three."""
    documents: int = 10
    share: float = 0.01
    loss: float = 0.5
    words: int = 50
    repeats: float = 0.5


def line_key(words: list[bytes]) -> int:
    """Hash of a line, the same whatever its white space, capitals (A-Z) and numbers are."""
    line = _NUMBER.sub(b"0", b" ".join(words).translate(_LOWER))
    return int.from_bytes(blake2b(line, digest_size=8).digest(), "little", signed=True)


def measure(text: bytes) -> tuple[int, int, int, int, int]:
    """The counts of _RULES for one text."""
    words = text.split()
    seen, repeated = set(), 0
    for line in text.split(b"\n"):
        if line in seen:
            repeated += 1
        elif line and not line.isspace():
            seen.add(line)
    windows = list(zip(words, words[1:], words[2:]))
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = end = 0
    if often:
        for k, window in enumerate(windows):
            if window in often:
                covered += k + 3 - max(k, end)
                end = k + 3
    chars = len(b"".join(words).decode("utf-8", "replace"))
    return len(words), chars, len(text) - len(text.translate(None, _SYMBOLS)), repeated, covered


def _keyed(docs: DataFrame, host: str, text: str) -> DataFrame:
    """docs with _host and _text, hashes that tell hosts and the texts of a host apart."""
    return docs.withColumns({"_host": F.xxhash64(F.col(host)), "_text": F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")))})


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for keys, texts in text_rows(batches):
        rows = []
        for key, text in zip(keys, texts):
            found = Counter()
            for line in (text or b"").split(b"\n"):
                if words := line.split():
                    found[line_key(words)] += len(words)
            rows += [(key["host"], key["text"], line, n) for line, n in found.items()]
        columns = zip(*rows) if rows else [[]] * 4
        types = [pa.int64(), pa.binary(), pa.int64(), pa.int64()]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["host", "text", "line", "words"])


def common_lines(docs: DataFrame, limits: Limits = Limits(), host: str = "source", text: str = "text") -> DataFrame:
    """For every different text of a host that has common lines: host and text (hashes), the
    hashes of these lines, and how many of its words they hold."""
    keyed = docs.select(F.col(host).alias("h"), F.col(text).alias("t")).transform(_keyed, "h", "t")
    rows = keyed.select(F.struct(F.col("_host").alias("host"), F.col("_text").alias("text")).alias("key"), text_bytes("t"))
    found = rows.mapInArrow(_lines, "host long, text binary, line long, words long")
    # One row for each line of a text: copies of a text are combined before the shuffle.
    lines = found.groupBy("host", "text", "line").agg(F.max("words").alias("words"))
    sizes = keyed.groupBy("_host", "_text").agg(F.lit(1)).groupBy(F.col("_host").alias("host")).agg(F.count(F.lit(1)).alias("texts"))
    common = lines.groupBy("host", "line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > limits.documents).join(
        sizes, "host").where(F.col("n") > limits.share * F.col("texts")).select("host", "line")
    return lines.join(common, ["host", "line"]).groupBy("host", "text").agg(
        F.collect_list("line").alias("lines"), F.sum("words").alias("lost_words"))


def judge(docs: DataFrame, limits: Limits = Limits(), host: str = "source", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of `docs`: doc_id, the counts of its text (n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words), base_failed, lost_words (words in common lines) and kept.

    Null counts as an empty text, which has no words and fails. Rows without a host form one host.
    Rows that repeat an id are judged one by one."""
    id_type, id_name = arrow_type(docs, doc_id)
    rows = docs.select(F.col(doc_id).alias("i"), F.col(host).alias("h"), F.col(text).alias("t")).transform(_keyed, "h", "t").select(
        F.struct(F.col("i"), F.col("_host").alias("h"), F.col("_text").alias("t")).alias("key"), text_bytes("t"))
    names = ["doc_id", "host", "text", *(c.split()[0] for c in _RULES.split(", "))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_rows(batches):
            counts = zip(*(measure(t or b"") for t in texts))
            yield pa.record_batch([pa.array([k["i"] for k in keys], id_type), pa.array([k["h"] for k in keys], pa.int64()),
                                   pa.array([k["t"] for k in keys], pa.binary()), *(pa.array(c, pa.int64()) for c in counts)], names)

    counted = rows.mapInArrow(count, f"doc_id {id_name}, host long, text binary, {_RULES}")
    losses = common_lines(docs, limits, host, text).select("host", "text", "lost_words")
    judged = counted.join(losses, ["host", "text"], "left").withColumns({
        "lost_words": F.coalesce("lost_words", F.lit(0)).cast("long"),
        "base_failed": (F.col("n_words") < limits.words) | (F.col("n_repeat_words") > limits.repeats * F.col("n_words"))})
    kept = ~F.col("base_failed") & (F.col("lost_words") <= limits.loss * F.col("n_words"))
    return judged.select("doc_id", *names[3:], "base_failed", kept.alias("kept"), "lost_words")


def drop_common_lines(docs: DataFrame, limits: Limits = Limits(), host: str = "source", text: str = "text") -> DataFrame:
    """`docs` without the lines that are common on their host, and without depleted documents.

    All columns and other lines stay as they are; texts without common lines, null and empty ones
    included, don't change. The rules on single texts are left to `judge`."""
    lines = common_lines(docs, limits, host, text).select(F.col("host").alias("_host"), F.col("text").alias("_text"), F.col("lines").alias("_lines"))
    joined = docs.transform(_keyed, host, text).join(lines, ["_host", "_text"], "left")

    @F.pandas_udf("string")
    def without(texts, found):
        def cut(text, common):
            if common is None:
                return text
            common, kept, left, all_words = set(common), [], 0, 0
            for line in text.split("\n"):
                words = line.encode().split()
                all_words += len(words)
                if not words or line_key(words) not in common:
                    kept.append(line)
                    left += len(words)
            return "\n".join(kept) if all_words - left <= limits.loss * all_words else None
        return texts.combine(found, cut)

    untouched = F.col("_lines").isNull()
    cleaned = joined.withColumn("_clean", without(F.col(text), F.col("_lines")))
    return cleaned.where(untouched | F.col("_clean").isNotNull()).withColumn(
        text, F.when(untouched, F.col(text)).otherwise(F.col("_clean"))).select(docs.columns)
