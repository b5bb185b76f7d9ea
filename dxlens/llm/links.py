"""Groups of linked rows: connected components, and search inside groups.

Candidate searches only have to put linked rows into the same group.  Groups
are then searched exactly, in blocks of bounded size, so that a group of any
size is spread over many tasks and no list of all its pairs exists anywhere.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dxlens.llm.tables import stored


class Forest:
    """Union-find over integers; the smallest member represents a set."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def root(self, x: int) -> int:
        parent = self.parent
        top = x
        while (above := parent.get(top, top)) != top:
            top = above
        while x != top:
            parent[x], x = top, parent.get(x, x)
        return top

    def join(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)

    def edges(self) -> Iterator[tuple[int, int]]:
        """One edge to its representative for every other member."""
        for x in list(self.parent):
            if (top := self.root(x)) != x:
                yield top, x


def components(edges: DataFrame) -> DataFrame:
    """``id, component``: the smallest id reachable over ``edges`` (``a, b``),
    for every id that has an edge.

    Each round ties all neighbours of an id to the smallest among them, first
    the larger neighbours, then the others, until only stars are left.  The
    number of rounds grows with the logarithm of the longest chain.
    """
    edges = stored(edges.where("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(
            F.col("m").alias("a"), "b").where("a != b").distinct()
        up = stored(large, "links")
        # ``b`` is the larger end; its smaller neighbours and itself move to the least.
        low = up.groupBy("b").agg(F.min("a").alias("m"), F.count("*").alias("n"))
        small = up.join(low, "b").select(
            F.explode(F.when(F.col("a") == F.col("m"), F.array(F.struct(F.col("m").alias("a"), "b")))
                      .otherwise(F.array(F.struct(F.col("m").alias("a"), F.col("a").alias("b"))))
                      ).alias("e")).select("e.*").distinct()
        edges = stored(small, "links")
        # Stars only: nobody has two centres, and no centre has one itself.
        if not edges.groupBy("b").count().where("count > 1").take(1) and not edges.select(
                F.col("a").alias("b")).join(edges.select("b"), "b", "left_semi").take(1):
            break
    return edges.select(F.col("b").alias("id"), F.col("a").alias("component")).union(
        edges.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct())


def rows_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple]:
    """``key, rows`` for each run of equal keys in sorted record batches; the
    rows of a run are read one at a time."""
    def rows():
        for batch in batches:
            names = batch.schema.names
            yield from (dict(zip(names, row)) for row in zip(*(c.to_pylist() for c in batch.columns)))
    yield from groupby(rows(), lambda row: row[key])
