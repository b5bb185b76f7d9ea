"""Documents linked by the Jaccard similarity of their word shingles.

Texts with equal shingle sets collapse into one representative first.  The
rest takes two steps.

Grouping.  Large sets are grouped by combinations of min-hashes, as many as keep
the chance of missing a pair at the threshold below ``MISSED``; more similar
pairs are missed far more rarely still.  Sets of up to ``SMALL`` shingles are
grouped without loss: they are cut into more parts than two linked sets can
differ in, so both agree in at least one part.

Search.  Inside a group, a T-occurrence search counts how many shingles of a
document each other document shares.  The short inverted lists of its shingles
are merged and counted; documents that could still reach the required overlap
are then looked up in the few long lists by binary search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dxlens.llm.links import Forest, components, rows_by_key
from dxlens.llm.tables import filtered_scans, stored
from dxlens.llm.words import WordHashes, mixed, shingles

# Documents that one search task indexes at a time.
BLOCK = 512
# Documents of a large group that are compared with all its blocks at first.
HUBS = 4
MISSED = 1e-5
SMALL = 100
# Size classes of small sets grow by this factor.
_CLASS_RATIO = 1.25
# Min-hashes taken from one ordering of a set: the successors of these points.
_POINTS = np.arange(23, dtype=np.uint64) * np.uint64(2 ** 64 // 23)
# Weight of the cost of counting against that of binary search.
_MERGE_COST = 0.05


def size_class(size: int, threshold: Fraction) -> int:
    ratio = max(_CLASS_RATIO, float(1 / threshold))
    return int(math.log(size + 0.5) / math.log(ratio))


def differing(level: int, threshold: Fraction) -> int:
    """Most shingles in which two linked sets differ, the larger in this class."""
    ratio = max(_CLASS_RATIO, float(1 / threshold))
    largest = math.ceil(ratio ** (level + 1))
    return int((1 - threshold) / (1 + threshold) * 2 * largest)


def bands(threshold: Fraction) -> tuple[int, int]:
    """Min-hashes per key, and how many times ``len(_POINTS)`` keys are needed."""
    hashes = min(8, math.ceil(math.log(0.3) / math.log(threshold)))
    chance = math.log(1 - float(threshold) ** hashes) * len(_POINTS)
    return hashes, math.ceil(math.log(MISSED) / chance)


def _min_hash_keys(sets: np.ndarray, threshold: Fraction) -> np.ndarray:
    hashes, groups = bands(threshold)
    seeds = mixed(np.arange(1, hashes * groups + 1, dtype=np.uint64))
    ordered = np.sort(mixed(sets[None, :] + seeds[:, None]), axis=1)
    keys = np.zeros((groups, len(_POINTS)), np.uint64)
    for i, row in enumerate(ordered):
        successors = row[np.searchsorted(row, _POINTS) % len(row)]
        keys[i // hashes] = mixed(keys[i // hashes] + successors)
    return mixed(keys + np.arange(keys.size, dtype=np.uint64).reshape(keys.shape)).ravel()


def signatures(sets: np.ndarray, threshold: Fraction) -> np.ndarray:
    """64-bit keys of which two linked sets share at least one.

    A pair is found in the size class of its larger set.  For small sets,
    ``spare`` parts more than needed allow leaving out parts with under
    ``light`` shingles, which unrelated sets often share.  A set with more
    light parts than spare ones keeps them all.
    """
    own = size_class(len(sets), threshold)
    largest = size_class(int(len(sets) / threshold), threshold)
    last = size_class(SMALL, threshold)
    keys = [_min_hash_keys(sets, threshold)] if largest > last else []
    for level in range(own, min(largest, last) + 1):
        differ = differing(level, threshold)
        if not differ:
            continue
        spare = 2 + differ // 8
        parts = differ + 1 + spare
        part = (mixed(sets + np.uint64(level)) % np.uint64(parts)).astype(np.int64)
        counts = np.bincount(part, minlength=parts)
        content = np.zeros(parts, np.uint64)
        np.add.at(content, part, mixed(sets))
        light = counts < 1
        for least in (3, 2):
            if (counts < least).sum() <= spare:
                light = counts < least
                break
        else:
            if light.sum() > spare:
                light = np.zeros(parts, bool)
        number = np.arange(parts, dtype=np.uint64) + np.uint64(level << 32)
        keys.append(mixed(content + mixed(number))[~light])
    return np.unique(np.concatenate(keys)) if keys else np.zeros(0, np.uint64)


def _describe(width: int, threshold: Fraction):
    schema = "n_shingles long, digest binary, signatures array<long>"

    @F.arrow_udf(schema)
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for texts in batches:
            sizes, digests, keys = [], [], []
            for text in texts:
                found = shingles(hashes.of((text.as_py() or b"").lower().split()), width)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                keys.append(signatures(found, threshold).view(np.int64) if len(found) else [])
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], ["n_shingles", "digest", "signatures"])
    return describe


class Index:
    """Inverted lists of the shingles of one block of documents."""

    def __init__(self, ids: list[int], sets: list[np.ndarray], threshold: Fraction):
        self.ids, self.threshold = ids, threshold
        self.sizes = np.array([len(s) for s in sets], np.int64)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        values = np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        self.members = owner[order]
        self.shingles, self.starts, self.lengths = np.unique(
            values[order], return_index=True, return_counts=True)

    def search(self, query: np.ndarray) -> np.ndarray:
        """Positions of the documents linked with ``query``."""
        at = np.minimum(np.searchsorted(self.shingles, query), len(self.shingles) - 1)
        at = at[self.shingles[at] == query]
        least = math.ceil(self.threshold * len(query))
        if len(at) < least:
            return at[:0]
        at = at[np.argsort(self.lengths[at], kind="stable")]
        n_long = min(least - 1, int(least / (_MERGE_COST * math.log2(self.lengths[at[-1]] + 1) + 1)))
        short, long = at[:len(at) - n_long], at[len(at) - n_long:]
        # All members of the short lists, one list after the other.
        lengths = self.lengths[short]
        steps = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        merged = self.members[np.repeat(self.starts[short], lengths) + steps]
        overlap = np.bincount(merged, minlength=len(self.ids))
        found = np.flatnonzero(overlap >= max(1, least - n_long))
        for i in long:
            if not len(found):
                break
            listed = self.members[self.starts[i]:self.starts[i] + self.lengths[i]]
            place = np.minimum(np.searchsorted(listed, found), len(listed) - 1)
            overlap[found] += listed[place] == found
        top, bottom = self.threshold.numerator, self.threshold.denominator
        union = self.sizes[found] + len(query) - overlap[found]
        return found[bottom * overlap[found] >= top * union]


def _search(width: int, threshold: Fraction):
    """Links inside blocks: rows with ``query`` false are indexed and compared
    with each other, the others are compared with the index one by one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()

        def found(row: dict) -> np.ndarray:
            return shingles(hashes.of(row["text"].lower().split()), width)

        for _, rows in rows_by_key(batches, "block"):
            forest, ids, sets, index = Forest(), [], [], None
            for row in rows:
                if not row["query"]:
                    ids.append(row["id"])
                    sets.append(found(row))
                    continue
                if index is None:
                    index = _linked(forest, ids, sets, threshold)
                for k in index.search(found(row)) if index else ():
                    forest.join(row["id"], ids[k])
            if index is None:
                _linked(forest, ids, sets, threshold)
            if edges := list(forest.edges()):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in zip(*edges)], ["a", "b"])
    return run


def _linked(forest: Forest, ids: list[int], sets: list[np.ndarray],
            threshold: Fraction) -> Index | None:
    """Index a block and link its own documents."""
    if not ids:
        return None
    index = Index(ids, sets, threshold)
    for i, query in enumerate(sets):
        for k in index.search(query):
            if k != i:
                forest.join(ids[i], ids[k])
    return index


def _search_blocks(rows: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """``rows`` has ``block, query, id, text``; the result has edges ``a, b``."""
    return stored(rows.repartition("block").sortWithinPartitions("block", "query").mapInArrow(
        _search(width, threshold), "a long, b long"), "shingle-links")


def _groups(described: DataFrame) -> DataFrame:
    """``id, grp, blocks`` for documents that share a signature with another."""
    keys = described.select("id", F.explode("signatures").alias("key"))
    first = keys.groupBy("key").agg(F.min("id").alias("a"), F.count("*").alias("n")).where("n > 1")
    edges = keys.join(first, "key").where("id != a").select("a", F.col("id").alias("b"))
    grouped = stored(components(edges).withColumnRenamed("component", "grp"), "shingle-groups")
    blocks = grouped.groupBy("grp").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    return grouped.join(blocks, "grp")


def linked_documents(docs: DataFrame, width: int = 5, threshold: Fraction = Fraction(4, 5)
                     ) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for unique integer ``doc_id``.

    ``component_id`` is the smallest id reachable over links, the document
    itself included.  Null texts and texts without words link with nothing.
    """
    texts = docs.select(F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("text"))
    described = stored(texts.select("id", _describe(width, threshold)("text").alias("d")).select(
        "id", "d.*"), "shingle-signatures")
    copies = described.where("digest is not null").groupBy("digest").agg(F.min("id").alias("first"))
    copies = stored(copies, "shingle-copies")
    distinct = described.join(copies.select(F.col("first").alias("id")), "id", "left_semi")

    members = stored(_groups(distinct), "shingle-members").withColumn(
        "own", F.pmod(F.xxhash64("id"), F.col("blocks")))
    block = F.xxhash64("grp", "own").alias("block")
    with filtered_scans(docs.sparkSession):
        members_text = stored(members.where("blocks >= 1").join(texts, "id"), "shingle-texts")
    # First every block by itself and with a few documents of its group ...
    hubs = members.where("blocks > 1").groupBy("grp").agg(F.slice(F.sort_array(
        F.collect_set(F.when(F.pmod(F.xxhash64("id", F.lit(1)), F.col("blocks")) == 0,
                             F.col("id")))), 1, HUBS).alias("hubs"))
    queries = hubs.select(F.explode("hubs").alias("id")).join(members_text, "id")
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("own")
    edges = _search_blocks(members_text.select(block, F.lit(False).alias("query"), "id", "text").union(
        queries.select("grp", "id", "text", everywhere).select(block, F.lit(True), "id", "text")),
        width, threshold)
    # ... then what this left outside a large group's main component with all its blocks.
    large = members.where("blocks > 1")
    if large.take(1):
        joined = large.join(components(edges), "id", "left").withColumn(
            "component", F.coalesce("component", "id"))
        main = joined.groupBy("grp", "component").count().groupBy("grp").agg(
            F.max_by("component", F.struct("count", "component")).alias("main"))
        rest = joined.join(main, "grp").where("component != main").select("id")
        rest = stored(rest, "shingle-rest")
        if rest.take(1):
            wide = members_text.join(rest, "id", "left_semi")
            open_groups = members.join(rest, "id", "left_semi").select("grp").distinct()
            narrow = members_text.where("blocks > 1").join(open_groups, "grp", "left_semi")
            edges = edges.union(_search_blocks(narrow.select(
                block, F.lit(False).alias("query"), "id", "text").union(
                wide.select("grp", "id", "text", everywhere).select(
                    block, F.lit(True), "id", "text")), width, threshold))
    found = components(edges)
    classes = copies.join(found, F.col("first") == F.col("id"), "left").select(
        "digest", F.coalesce("component", "first").alias("component"))
    return described.select("id", "n_shingles", "digest").join(classes, "digest", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, width: int = 5, threshold: Fraction = Fraction(4, 5)
                     ) -> DataFrame:
    """``docs`` without documents that link to one with a smaller id."""
    linked = linked_documents(docs.select("doc_id", "text"), width, threshold)
    gone = stored(linked.where("doc_id != component_id").select("doc_id"), "shingle-repeats")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
