"""Similarity join of documents on their word n-grams, exact at any threshold.

1. Two similar sets have an element in common among the first few of each, in any fixed order
   of all elements. Here elements of a single document come first. They match nothing, so a
   document that has enough of them is like no other, whatever passages it quotes. Of the
   others, those that share a first element form families.
2. A family grows with the number of documents, though most of its members share little. So its
   elements are counted once more, now all of them, which leaves small groups. A signature tree
   finds the links inside each. Very large families are cut into tiles first.
3. Links are joined to components.
Documents with equal sets are represented by one of them throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.llm.common import passing, staged, text_bytes, text_rows
from wardhouse.llm.signature_tree import SignatureTree
from wardhouse.operators.components import linked_components

SLOTS = 1 << 18  # counters for how common elements are
TILE = 1_000_000  # elements of the documents that are compared in one task, about
PILOTS = 16  # documents of a large family that each of its tiles holds, about
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h


@lru_cache(maxsize=1)
def _word_hashes() -> _WordHashes:
    return _WordHashes()


def shingles(text: bytes, words: int) -> np.ndarray:
    """Hashes of the distinct runs of `words` words, ascending. A-Z count as a-z. A shorter
    text is one run; a text without words has none."""
    found = text.lower().split()
    n = min(words, len(found))
    if not n:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(_word_hashes().__getitem__, found), np.uint64, len(found))
    out = np.full(len(codes) - n + 1, n, np.uint64)
    for k in range(n):
        out = (out ^ (out >> np.uint64(29))) * _MIX + codes[k:k + len(out)]
    out = (out ^ (out >> np.uint64(32))) * _MIX
    return np.unique(out ^ (out >> np.uint64(29)))


def counted_below(percent: int) -> np.uint64:
    """Elements below this value, a fixed share of all, are counted. The share is half as much
    again as the part of a set that has to be looked at."""
    return np.uint64((1 << 64) * min(1.0, 1.5 * (100 - percent) / 100) - 1025)


def first_length(size: int, percent: int) -> int:
    """So many elements of a set, the first in any order, hold one of every similar set's."""
    return size - -(-percent * size // 100) + 1 if size else 0


def first_elements(elements: np.ndarray, percent: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The counted elements that aren't known to be common, and what is needed besides if all of
    them are shared: elements that aren't counted, then common ones."""
    low = elements < counted_below(percent)
    usual = low & common[(elements % np.uint64(SLOTS)).astype(np.int64)]
    rare = elements[low & ~usual]
    more = max(first_length(len(elements), percent) - len(rare), 0)
    return rare, np.concatenate((elements[~low], elements[usual]))[:more]


def common_slots(docs: DataFrame, words: int, percent: int) -> np.ndarray:
    """For each slot, whether elements in it are far more frequent than elements are on average.
    Counted over all documents; the result has a fixed size."""
    limit = counted_below(percent)

    def count(batches):
        total = np.zeros(SLOTS, np.int64)
        for _, texts in text_rows(batches):
            parts = [s[s < limit] for s in (shingles(t or b"", words) for t in texts)]
            total += np.bincount((np.concatenate(parts) % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        slots = np.flatnonzero(total)
        for at in range(0, len(slots), 1 << 17):
            part = slots[at:at + (1 << 17)]
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(total[part])], ["slot", "n"])

    found = docs.select("doc_id", "text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(SLOTS, np.int64)
    total[found["slot"].to_numpy()] = found["n"].to_numpy()
    mean = total.mean()
    return total > mean + 6 * mean ** 0.5 + 50


def _keyed(docs: DataFrame, words: int, percent: int, common: np.ndarray) -> DataFrame:
    """doc_id, n (of distinct elements), a and b (hash of the whole set), rare and more (see
    first_elements)."""
    def lists(parts: list[np.ndarray]) -> pa.ListArray:
        ends = np.cumsum([0, *map(len, parts)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts).view(np.int64)))

    def run(batches):
        for ids, texts in text_rows(batches):
            sets = [shingles(t or b"", words) for t in texts]
            # A document without elements has a set of its own.
            marks = [xxhash.xxh3_128_digest(s.tobytes() if len(s) else b"none %d" % (i or 0)) for i, s in zip(ids, sets)]
            both = np.frombuffer(b"".join(marks), np.int64).reshape(-1, 2)
            first = [first_elements(s, percent, common) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array(both[:, 0].copy()),
                 pa.array(both[:, 1].copy()), lists([x for x, _ in first]), lists([x for _, x in first])],
                ["doc_id", "n", "a", "b", "rare", "more"])

    return docs.mapInArrow(run, "doc_id long, n long, a long, b long, rare array<long>, more array<long>")


def _shared_elements(unique: DataFrame, percent: int) -> DataFrame:
    """(doc_id, element, sizes): the first elements of every document that others have too, or may
    have, the rarest first. Documents that begin with enough elements of their own have none.

    Similar sets are of similar size, so each element is given for two neighbouring ranges of
    sizes; similar sets have one of them in common."""
    rare = unique.select("doc_id", F.explode("rare").alias("element"))
    # Common elements were left out, so only a bounded number of documents shares each of these.
    twice = rare.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("element"))).where("n > 1")
    shared = twice.groupBy("doc_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("n", "element"))), lambda x: x["element"]).alias("shared"))
    need = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - (F.size("rare") - F.size("shared"))
    return unique.join(shared, "doc_id", "left").withColumn("shared", F.coalesce("shared", F.array().cast("array<long>"))).where(
        (F.col("n") > 0) & (need > 0)).select(
        "doc_id", F.floor(F.log("n") / max(1.01 * math.log(100 / percent), 0.01)).alias("size"),
        F.explode(F.slice(F.concat("shared", "more"), 1, need.cast("int"))).alias("element")).select(
        "doc_id", "element", F.explode(F.array("size", F.col("size") + 1)).alias("sizes"))


def related(sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """Numbers of the sets that may be similar to others, in groups; sets of different groups are
    not similar. No set may be empty."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    need = sizes + -percent * sizes // 100 + 1  # as first_length
    elements = np.unique(np.concatenate(sets), return_inverse=True)[1]
    owner = np.repeat(np.arange(len(sets)), sizes)
    while True:
        times = np.bincount(elements)
        alone = np.bincount(owner[times[elements] == 1], minlength=len(sets))
        stays = (alone < need)[owner]
        if stays.all():
            break
        # The others match nothing, and so their elements need not be counted either.
        elements, owner = elements[stays], owner[stays]
    order = np.lexsort((elements, times[elements], owner))
    elements, owner = elements[order], owner[order]
    first = np.arange(len(owner)) - np.searchsorted(owner, owner) < need[owner]
    elements, owner = elements[first & (times[elements] > 1)], owner[first & (times[elements] > 1)]
    if not len(owner):
        return []
    order = np.argsort(elements, kind="stable")
    owner = owner[order]
    _, starts, counts = np.unique(elements[order], return_index=True, return_counts=True)
    group = np.arange(len(sets))
    while True:
        lower = group.copy()
        np.minimum.at(lower, owner, np.repeat(np.minimum.reduceat(group[owner], starts), counts))
        lower = lower[lower]
        if (lower == group).all():
            break
        group = lower
    members = np.unique(owner)
    members = members[np.argsort(group[members], kind="stable")]
    parts = np.split(members, np.flatnonzero(np.diff(group[members])) + 1)
    return [p for p in parts if len(p) > 1]


def _tile_links(docs: DataFrame, tiles: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (src, dst) inside each tile. tiles: family, tile, doc_id and label."""
    def link(rows: list[tuple]) -> list[tuple[int, int]]:
        rows = list({r[0]: r for r in rows}.values())
        sets, found = [shingles(t, words) for _, _, t in rows], []
        for part in related(sets, percent):
            tree = SignatureTree([sets[k] for k in part], percent)
            found += [(rows[part[a]][0], rows[part[b]][0]) for a, b in tree.links([rows[k][1] for k in part])]
        return found

    def run(batches: Iterator[pa.RecordBatch]):
        at, rows = None, []
        for batch in batches:
            found: list[tuple[int, int]] = []
            for family, tile, doc_id, label, text in zip(*(c.to_pylist() for c in batch.columns)):
                if (family, tile) != at:
                    found += link(rows) if len(rows) > 1 else []
                    at, rows = (family, tile), []
                rows.append((doc_id, label, text))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["src", "dst"])
        if len(rows) > 1:
            found = link(rows)
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["src", "dst"])

    rows = docs.join(tiles, "doc_id").select("family", "tile", "doc_id", "label", "text")
    return rows.repartition("family", "tile").sortWithinPartitions("family", "tile").mapInArrow(run, "src long, dst long")


def _leftover_tiles(members: DataFrame, links: DataFrame, tile: int) -> DataFrame:
    """Tiles for what the first tiles of large families can't have compared.

    members: family, doc_id, n, block, blocks. Most of a family is usually connected by now.
    Every document outside its largest component meets all of the family; pairs inside
    that component need no comparison."""
    found = linked_components(links, "src", "dst").select(F.col("node").alias("doc_id"), F.col("component").alias("label"))
    labelled = members.join(found, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id")).checkpoint()
    largest = labelled.groupBy("family", "label").agg(F.sum("n").alias("n")).groupBy("family").agg(
        F.max(F.struct("n", "label"))["label"].alias("main"), F.sum("n").alias("all"), F.max("n").alias("most"))
    parts = largest.where(F.col("all") > F.col("most")).select(
        "family", "main", F.ceil((F.col("all") - F.col("most")) / tile).cast("int").alias("parts"))
    rows = labelled.join(parts, "family")
    blocks = rows.select("family", "doc_id", "label", "block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    left = rows.where("label <> main").select(
        "family", "doc_id", "label", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.pmod(F.xxhash64(F.lit("part"), "doc_id"), "parts").cast("int").alias("part"))
    return blocks.union(left).distinct().select("family", F.concat_ws(" ", "block", "part").alias("tile"), "doc_id", "label")


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text",
                   tile: int = TILE) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Documents are linked if their sets of `words`-word runs have a Jaccard similarity of at
    least `percent` / 100; a component's id is its smallest document id. Null and empty
    texts have no runs and are linked with nothing. Ids are integers and unique; rows with
    a null id are linked with nothing and have a null component."""
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), text_bytes(text))
    keyed = staged(_keyed(docs, words, percent, common_slots(docs, words, percent)), "jaccard-sets")
    equal = keyed.where("doc_id is not null").groupBy("a", "b").agg(F.min("doc_id").alias("same"))
    with passing(keyed.join(equal.select(F.col("same").alias("doc_id")), "doc_id", "left_semi"), "jaccard-unique") as unique:
        shared = _shared_elements(unique, percent).checkpoint()
        lowest = shared.groupBy("element", "sizes").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
        pairs = shared.join(lowest.drop("high"), ["element", "sizes"]).where("doc_id <> low").select("doc_id", "low").distinct()
        families = linked_components(pairs, "doc_id", "low").select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
        members = families.join(unique.select("doc_id", "n"), "doc_id").checkpoint()

    large = members.groupBy("family").agg(F.sum("n").alias("all"), F.count(F.lit(1)).alias("docs")).where(F.col("all") > tile).select(
        "family", "docs", F.ceil(F.col("all") / tile).cast("int").alias("blocks"))
    members = members.join(large, "family", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")).checkpoint()
    pilot = F.pmod(F.xxhash64(F.lit("pilot"), "doc_id"), "docs") < PILOTS
    place = F.when(pilot, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    first = members.select("family", F.explode(place.cast("array<string>")).alias("tile"), "doc_id", F.col("doc_id").alias("label"))
    links = staged(_tile_links(docs, first, words, percent), "jaccard-links")
    cut = members.where("blocks > 1").select("family", "doc_id", "n", "block", "blocks")
    if not cut.isEmpty():
        links = links.union(staged(_tile_links(docs, _leftover_tiles(cut, links, tile), words, percent), "jaccard-links"))

    found = linked_components(links, "src", "dst")
    return keyed.join(equal, ["a", "b"], "left").join(found, F.col("same") == F.col("node"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "same")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id") -> DataFrame:
    """The document with the smallest id of every component, with all its columns. Documents
    without an id are compared with nothing and all stay."""
    groups = similar_groups(docs, words, percent, doc_id)
    stays = groups.where("doc_id = component_id").select("doc_id")
    rows = docs.select(F.struct("*").alias("doc"), F.col(doc_id).cast("long").alias("doc_id"))
    return rows.join(stays, "doc_id", "left_semi").select("doc.*").union(docs.where(F.col(doc_id).isNull()))
