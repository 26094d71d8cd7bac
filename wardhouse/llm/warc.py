"""WARC archives in Zstandard, one frame for each record, with a shared dictionary.

An archive starts with a skippable frame that holds the dictionary. Then each record is a
frame of its own. Spark's text writer writes the frames as lines, so archives reach any
file system the cluster knows and the output of failed tasks never shows; the line
separator is an empty skippable frame, which every reader passes over.
"""

from __future__ import annotations

import datetime
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm.common import sampled

DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
SEPARATOR = "P*M\x18\0\0\0\0"  # a skippable frame without content
DICTIONARY_BYTES, DICTIONARY_SAMPLES, SAMPLE_BYTES = 64_000, 500, 16_000
ARCHIVE_BYTES = 64_000_000  # compressed; an archive is read back as one value
REVISIT_FROM = 1000  # bytes of payload from which a repeated payload is not stored again
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for texts like the samples; of few samples, simply their content."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:DICTIONARY_BYTES]


def dictionary_frame(dictionary: bytes) -> bytes:
    packed = zstandard.ZstdCompressor().compress(dictionary)
    return DICTIONARY_MAGIC + len(packed).to_bytes(4, "little") + packed


def record(page_id: str | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: str | None, date: str) -> bytes:
    """A response with its payload, or a revisit that names the record which has it. The HTTP
    header gives the payload's full size in both."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id or ''}>",
             f"WARC-Date: {date}", "WARC-Target-URI: " + " ".join((url or "").split())]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write one record for each page to the new folder `path`, in archives of at most
    `archive_bytes`, unless a single record is larger.

    The payload is the page in UTF-8; null counts as empty. Of equal payloads of at least
    REVISIT_FROM bytes only that of the largest id is stored, the other records refer to it;
    rows that repeat this id, and any without an id where all lack one, are stored too."""
    samples = sampled(pages.where(F.length(html) > 0).select(page_id, html), page_id, DICTIONARY_SAMPLES).select(
        F.substring(html, 1, SAMPLE_BYTES)).limit(2 * DICTIONARY_SAMPLES).collect()
    dictionary = train_dictionary([r[0].encode("utf-8") for r in samples])
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"))
    # Short payloads get a key of their own each: no other page needs to know of them.
    key = F.when(F.octet_length("payload") >= REVISIT_FROM, F.sha2("payload", 256)).otherwise(
        F.concat(F.lit("page "), F.coalesce(F.col("page_id").cast("string"), F.lit(""))))
    stored = rows.where(F.octet_length("payload") >= REVISIT_FROM).groupBy(F.sha2("payload", 256).alias("key")).agg(
        F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1 and first is not null").select("key", "first")
    planned = rows.withColumn("key", key).join(stored, "key", "left").select(
        F.col("page_id").cast("string"), "url", "payload",
        F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first").cast("string")).alias("refers_to"))

    def frames(batches):
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(dict_data=known, write_checksum=True, write_content_size=True)
        first = dictionary_frame(dictionary)
        archive, place, size = -1, 0, archive_bytes
        for batch in batches:
            out: list[tuple[bytes, int, int]] = []
            for name, address, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                digest = hashlib.sha1(payload).hexdigest()
                frame = compressor.compress(record(name, address, payload, len(payload), digest, refers_to, date))
                if size + len(SEPARATOR) + len(frame) > archive_bytes:
                    archive, place, size = archive + 1, 0, len(first)
                    out.append((first, archive, place))
                place, size = place + 1, size + len(SEPARATOR) + len(frame)
                out.append((frame, archive, place))
            yield pa.RecordBatch.from_pylist([dict(zip(("frame", "archive", "place"), x)) for x in out], pa.schema(
                [("frame", pa.binary()), ("archive", pa.int32()), ("place", pa.int32())]))

    # Sorted, so that each archive is written in one go and begins with its dictionary.
    planned.mapInArrow(frames, "frame binary, archive int, place int").select(
        F.col("frame").cast("string").alias("frame"), "archive", "place").sortWithinPartitions("archive", "place").select(
        "frame", "archive").write.partitionBy("archive").option("lineSep", SEPARATOR).text(path)


def frame_end(data: memoryview, at: int) -> int:
    """Where the frame that begins at `at` ends."""
    if data[at + 1:at + 4] == b"\x2a\x4d\x18" and 0x50 <= data[at] <= 0x5F:  # skippable
        return at + 8 + int.from_bytes(data[at + 4:at + 8], "little")
    head = bytes(data[at:at + 18])
    end, last = at + zstandard.frame_header_size(head), 0
    while not last:
        block = int.from_bytes(data[end:end + 3], "little")
        last, kind, size = block & 1, block >> 1 & 3, block >> 3
        end += 3 + (1 if kind == 1 else size)
    return end + 4 * zstandard.get_frame_parameters(head).has_checksum


def read_records(archive: bytes) -> Iterator[bytes]:
    """The records of an archive, decoded one frame at a time."""
    data, at, known = memoryview(archive), 0, None
    if data[:4] == DICTIONARY_MAGIC:
        at = frame_end(data, 0)
        content = zstandard.ZstdDecompressor().decompress(bytes(data[8:at]))
        known = zstandard.ZstdCompressionDict(content) if content else None
    decoder = zstandard.ZstdDecompressor(dict_data=known)
    while at < len(data):
        end = frame_end(data, at)
        if end > len(data):
            raise ValueError("the archive ends inside a frame")
        if data[at + 1:at + 4] != b"\x2a\x4d\x18":
            yield decoder.decompress(bytes(data[at:end]))
        at = end


def parse_record(raw: bytes) -> dict:
    """A record's type, ids, payload and digest. `problem` says what is wrong with its headers
    or lengths; it is null for a sound record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    ident = lambda name: (fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")) or None
    out = {"page_id": ident("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": fields.get("warc-type"),
           "refers_to": ident("warc-refers-to"), "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:"),
           "payload_bytes": None, "payload": None, "problem": None}
    missing = [f for f in _REQUIRED if not fields.get(f)]
    if not version.startswith("WARC/") or missing:
        return out | {"problem": f"missing {', '.join(missing)}" if missing else "no WARC version"}
    block = rest[:-4]
    if fields["content-length"] != str(len(block)) or rest[-4:] != b"\r\n\r\n":
        return out | {"problem": "content length"}
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = [x.split(b":", 1)[1].strip() for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
    if not all(re.fullmatch(rb"[0-9]{1,18}", x) for x in stated):
        return out | {"problem": "HTTP content length"}
    sizes = [int(x) for x in stated]
    out |= {"payload_bytes": sizes[0] if sizes else len(payload)}
    if out["record_type"] == "revisit":
        return out | {"problem": None if out["refers_to"] else "revisit of nothing"}
    if sizes and sizes[0] != len(payload):
        return out | {"problem": "payload length"}
    if hashlib.sha1(payload).hexdigest() != out["payload_digest"]:
        return out | {"problem": "payload digest"}
    return out | {"payload": payload}


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives in `path`: page_id, url, record_type, refers_to,
    payload_digest, payload_bytes, payload (null for revisits) and problem."""
    fields = [("page_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
              ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("problem", pa.string())]

    def parse(batches):
        for batch in batches:
            for content in batch.column(0):
                found: list[dict] = []
                size = 0
                for raw in read_records(content.as_py()):
                    found.append(parse_record(raw) | ({} if with_payload else {"payload": None}))
                    size += len(found[-1]["payload"] or b"") + 500
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(found, pa.schema(fields))
                        found, size = [], 0
                yield pa.RecordBatch.from_pylist(found, pa.schema(fields))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(parse, "page_id string, url string, record_type string, refers_to string, payload_digest string, "
                                   "payload_bytes long, payload binary, problem string")
