"""The prefix trie of conversations: which openings they share, and what a cache
of openings would save.

A node is a distinct sequence of first turns.  Subtree totals are computed from
the leaves up by sending each node's totals forward in time to its parent: nodes
are sorted by falling depth, and a priority queue hands every node what its
children have sent.  Subtrees of at most the square root of all conversations
are shards, handled side by side.  What their roots send is added up, and the few
nodes above them are handled in the same way.
"""

from __future__ import annotations

import hashlib
import heapq
import math
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from itertools import chain, count, islice

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dxlens.llm.tables import stored

_ROOT = b""
_PATHS = "conv_id long, depth long, node binary, parent binary, chars long, ends boolean"
_TOTALS = "node binary, n_children long, n_leaves long, saved_tokens long"
_TYPES = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string()}


def _batches(rows: Iterable[tuple], schema: str, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    fields = [f.split() for f in schema.split(", ")]

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, _TYPES[t]) for c, (_, t) in zip(zip(*held), fields)],
                                          [name for name, _ in fields])
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield batch()
            held = []
    if held:
        yield batch()


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


class SpillingQueue:
    """A priority queue that keeps ``limit`` items in memory.

    Further items go to sorted temporary files, as in Spark's own sorts: they
    belong to one task and vanish with it.
    """

    def __init__(self, limit: int = 200_000, files: int = 64):
        self.limit, self.files = limit, files
        self._items: list[tuple] = []
        # The next item of each file, a number that differs, and the rest of the file.
        self._spilled: list[tuple[tuple, int, Iterator[tuple]]] = []
        self._numbers = count()

    def push(self, item: tuple) -> None:
        heapq.heappush(self._items, item)
        if len(self._items) > self.limit:
            self._read_on(self._file(iter(sorted(self._items))))
            self._items = []
        if len(self._spilled) > self.files:
            rests = [chain([item], rest) for item, _, rest in self._spilled]
            self._spilled = []
            self._read_on(self._file(heapq.merge(*rests)))

    @staticmethod
    def _file(items: Iterator[tuple]) -> Iterator[tuple]:
        with tempfile.TemporaryFile() as file:
            while chunk := list(islice(items, 1000)):
                pickle.dump(chunk, file)
            pickle.dump([], file)
            file.seek(0)
            while chunk := pickle.load(file):
                yield from chunk

    def _read_on(self, rest: Iterator[tuple]) -> None:
        if (item := next(rest, None)) is not None:
            heapq.heappush(self._spilled, (item, next(self._numbers), rest))

    def pop_equal(self, key: tuple) -> Iterator[tuple]:
        """Take out the items that start with ``key``, which must be the least ones."""
        while self._items and self._items[0][:len(key)] == key:
            yield heapq.heappop(self._items)
        while self._spilled and self._spilled[0][0][:len(key)] == key:
            item, _, rest = heapq.heappop(self._spilled)
            yield item
            self._read_on(rest)


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each turn with the hashes of the turns up to it and up to the one before."""
    def found():
        last = None
        for conv_id, turn, chars in _rows(batches):
            if last and last[0] != conv_id:
                yield (*last, True)
                last = None
            elif last:
                yield (*last, False)
            parent, depth = (last[2], last[1] + 1) if last else (_ROOT, 1)
            last = conv_id, depth, xxhash.xxh3_128_digest(parent + turn), parent, chars
        if last:
            yield (*last, True)
    yield from _batches(found(), _PATHS)


def _totals(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Subtree totals of nodes sorted by shard, falling depth and node."""
    def found():
        current, queue = None, SpillingQueue(limit)
        for shard, level, node, parent, n_convs, chars, children, leaves, saved in _rows(batches):
            if shard != current:
                current, queue = shard, SpillingQueue(limit)
            for _, _, more_leaves, more_saved in queue.pop_equal((level, node)):
                children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
            leaves, saved = leaves or 1, saved + (n_convs - 1) * chars
            yield node, children, leaves, saved
            if node != shard:
                queue.push((level + 1, parent, leaves, saved))
    yield from _batches(found(), _TOTALS)


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def found():
        current, digest = None, None
        for node, conv_id in _rows(batches):
            if node != current:
                if digest:
                    yield current, digest.hexdigest()
                current, digest = node, hashlib.sha256(str(conv_id).encode())
            else:
                digest.update(f",{conv_id}".encode())
        if digest:
            yield current, digest.hexdigest()
    yield from _batches(found(), "node binary, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      queue_limit: int = 200_000) -> DataFrame:
    """One row per node of the trie over ``turns`` (``conv_id, turn, role, text``).

    Turns are ordered by ``turn``, nulls first; turns with equal numbers take the
    order of their hashes.  Null roles and texts count as empty, rows without
    ``conv_id`` are left out, other columns are ignored.  ``conversations`` names
    conversations that may lack turns; they end at the root.  Without any
    conversation the trie has no row.

    A node is named by its smallest conversation and its ``depth``.  ``n_convs``
    counts the conversations that start with it, ``n_leaves`` the childless nodes
    below (itself, if it is one), ``saved_tokens`` the code points that these nodes'
    last texts hold beyond their first use.  ``ends_sha256`` covers the ids of the
    conversations that end there, rising and joined by commas.

    The turns of one conversation, and the ids that end at one node, pass through
    one task as a stream, since each hash needs the one before it.
    """
    turns = turns.where("conv_id is not null")
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.select("conv_id", "turn", F.unhex(F.md5(F.concat_ws(
        ":", F.char_length(role).cast("string"), role, text).cast("binary"))).alias("said"),
        F.char_length(text).cast("long").alias("chars"))
    steps = stored(said.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "said").select(
        "conv_id", "said", "chars").mapInArrow(_paths, _PATHS), "trie-paths")

    ids = steps.where("depth = 1").select("conv_id", F.lit(False).alias("ends"))
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select("conv_id").distinct().join(
            ids, "conv_id", "left_anti")
        ids = ids.union(silent.select("conv_id", F.lit(True)))
    starts = ids.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(_ROOT).alias("node"),
                        F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("chars"), "ends")
    paths = steps.union(starts)
    nodes = stored(paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *[F.max(c).alias(c) for c in ("depth", "parent", "chars")]), "trie-nodes")
    root = nodes.where("depth = 0").select("n_convs").first()
    shard_size = math.isqrt(root[0] if root else 0)

    # Every path leaves the large nodes at one node at most, the root of its shard.
    large = (F.col("n_convs") > shard_size) | (F.col("depth") == 0)
    top, rest = nodes.where(large), nodes.where(~large)
    names = top.select("node")
    shards = steps.join(names.withColumnRenamed("node", "parent"), "parent", "left_semi").join(
        names, "node", "left_anti").select("conv_id", F.col("node").alias("shard"))

    def totals(frame: DataFrame) -> DataFrame:
        return frame.select("shard", (-F.col("depth")).alias("level"), "node", "parent", "n_convs", "chars",
                            *[F.coalesce(c, F.lit(0).cast("long")) for c in ("n_children", "n_leaves", "saved_tokens")]
                            ).sortWithinPartitions("shard", "level", "node").mapInArrow(
            lambda batches: _totals(batches, queue_limit), _TOTALS)

    none = {c: F.lit(None).cast("long") for c in ("n_children", "n_leaves", "saved_tokens")}
    low = stored(totals(rest.join(shards, "conv_id").withColumns(none).repartition("shard")).join(
        rest.select("node", "conv_id", "depth", "parent", "n_convs"), "node"), "trie-shards")
    sent = low.join(names.withColumnRenamed("node", "parent"), "parent", "left_semi").groupBy("parent").agg(
        F.count("*").alias("n_children"), *[F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens")])
    high = totals(top.withColumn("shard", F.lit(_ROOT)).join(
        sent.withColumnRenamed("parent", "node"), "node", "left").repartition(1)).join(
        top.select("node", "conv_id", "depth", "parent", "n_convs"), "node")

    # Only large nodes can have many children; they are few, and joined apart.
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), large.alias("top"))
    both = low.unionByName(high)
    named = both.join(parents.where("top"), "parent", "left")
    inner = named.where("top is null and depth > 0").drop("parent_conv_id", "top").join(
        parents.where("not top"), "parent")
    outer = named.where("top or depth = 0")
    ends = paths.where("ends").select("node", "conv_id").repartition("node").sortWithinPartitions(
        "node", "conv_id").mapInArrow(_ends, "node binary, ends_sha256 string")
    return outer.unionByName(inner).join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
