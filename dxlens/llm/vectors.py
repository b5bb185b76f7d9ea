"""Near-duplicate embeddings by collision counting on sorted projections.

Every list of the search cuts the sphere into cells by the signs of random
projections and sorts each cell by one more projection.  Vectors that stand
close together there collide.  Similar vectors collide in several lists, others
in hardly any, so pairs are counted over the lists and only those that reach a
count are compared.  The number of lists and the count follow from the number
of vectors and the recall asked for, at the lowest similarity that links.

Dense groups would collide in all pairs.  A vector therefore looks at a few
neighbours in each list; where more are in reach, its next neighbour is compared
whatever its count, which connects near copies.  Cells with more vectors than
that are then searched whole, block against block, for links between groups that
are not connected yet.  Links inside a connected group are counted exactly in
the same way.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from dxlens.llm.links import Forest, components, rows_by_key
from dxlens.llm.tables import stored

MIN_COSINE = 0.9
RECALL = 0.95
# Neighbours of a vector that one list counts.
REACH = 6
MIN_COUNT = 2
# Window around a vector, in standard deviations of the difference between two
# projections of vectors at the lowest cosine.
WINDOW = 2.0
BLOCK = 4096
_SEED = 20


def plan_lists(rows: int, cosine: float = MIN_COSINE, recall: float = RECALL) -> tuple[int, int]:
    """``bits, lists``: cells for about one chance neighbour, and as many lists
    as let a pair at ``cosine`` reach ``MIN_COUNT`` collisions with ``recall``."""
    bits = max(4, math.ceil(math.log2(max(rows, 2))))
    hit = (1 - math.acos(cosine) / math.pi) ** bits * math.erf(WINDOW / math.sqrt(2))
    lists = MIN_COUNT
    while sum(math.comb(lists, k) * hit ** k * (1 - hit) ** (lists - k)
              for k in range(MIN_COUNT)) > 1 - recall:
        lists += 1
    return bits, lists


def _unit_vectors(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(len(column), -1)


@F.arrow_udf(BinaryType())
def _normalised(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Unit vectors in double precision as bytes; null where there is none."""
    for column in batches:
        out = []
        for values in column.to_pylist():
            unit = None
            if values and None not in values:
                v = np.array(values, float)
                if np.isfinite(v).all() and (largest := np.abs(v).max()) > 0:
                    v = v / largest
                    unit = (v / np.linalg.norm(v)).astype("<f8").tobytes()
            out.append(unit)
        yield pa.array(out, pa.binary())


def _places(bits: int, lists: int):
    """Each vector's cell and place in every list."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            for part in (batch.slice(i, 2000) for i in range(0, len(batch), 2000)):
                lengths = np.array([len(x) for x in part["unit"].to_pylist()])
                for length in np.unique(lengths):
                    chosen = part.filter(pa.array(lengths == length))
                    units = _unit_vectors(chosen["unit"])
                    ids = np.array(chosen["id"].to_pylist(), np.int64)
                    size = units.shape[1]
                    if size not in planes:
                        planes[size] = np.random.default_rng(_SEED).standard_normal(
                            (size, lists * (bits + 1)))
                    flat = (units @ planes[size]).reshape(len(units), lists, bits + 1)
                    signs = np.packbits(flat[:, :, :bits] > 0, axis=2)
                    for i in range(lists):
                        cells = [xxhash.xxh3_64_intdigest(s.tobytes(), i + 1000 * size)
                                 for s in signs[:, i]]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.array(cells, np.uint64).view(np.int64)),
                             pa.array(flat[:, i, bits]), pa.array(ids)], ["cell", "place", "id"])
    return run


def _collisions(cosine: float):
    """Pairs of neighbours in the sorted cells of one task."""
    width = WINDOW * math.sqrt(2 - 2 * cosine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None
        for batch in batches:
            cells, places, ids = (batch[c].to_numpy(zero_copy_only=False)
                                  for c in ("cell", "place", "id"))
            fresh = 0
            if tail is not None:
                fresh = len(tail[0])
                cells, places, ids = (np.concatenate(x) for x in zip(tail, (cells, places, ids)))
            near = [(cells[k:] == cells[:-k]) & (places[k:] - places[:-k] <= width)
                    for k in range(1, REACH + 1) if k < len(ids)]
            # With more in reach than are counted, the next one is compared anyway.
            full = np.zeros(len(ids), bool)
            if len(near) == REACH:
                full[:len(near[-1])] = near[-1]
            for k, close in enumerate(near, 1):
                right = np.arange(len(close)) + k
                at = np.flatnonzero(close & (right >= fresh))
                a, b = ids[at], ids[at + k]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)),
                     pa.array(full[at] & (k == 1))], ["a", "b", "crowded"])
            tail = cells[-REACH:], places[-REACH:], ids[-REACH:]
    return run


@F.arrow_udf(DoubleType())
def _cosine(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array([float(np.frombuffer(a, "<f8") @ np.frombuffer(b, "<f8"))
                     for a, b in zip(left.to_pylist(), right.to_pylist())], pa.float64())


def _count_links(cosine: float):
    """Links of each query with the indexed vectors of its block, weighted by
    how many equal vectors each of them stands for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in rows_by_key(batches, "block"):
            units, weights, index = [], [], None
            waiting: list[dict] = []

            def answer():
                near = np.stack([np.frombuffer(r["unit"], "<f8") for r in waiting]) @ index.T
                return pa.RecordBatch.from_arrays(
                    [pa.array([r["id"] for r in waiting], pa.int64()),
                     pa.array((near >= cosine) @ np.array(weights, np.int64))], ["id", "links"])

            for row in rows:
                if not row["query"]:
                    units.append(np.frombuffer(row["unit"], "<f8"))
                    weights.append(row["weight"])
                    continue
                if index is None:
                    if not units:
                        break
                    index = np.stack(units)
                waiting.append(row)
                if len(waiting) == 256:
                    yield answer()
                    waiting = []
            if waiting and index is not None:
                yield answer()
    return run


def _join_groups(cosine: float):
    """Edges that connect the groups with a link between a query and an indexed
    vector of its block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in rows_by_key(batches, "block"):
            forest = Forest()
            units, groups, index = [], [], None
            waiting: list[dict] = []

            def compare():
                near = np.stack([np.frombuffer(r["unit"], "<f8") for r in waiting]) @ index.T >= cosine
                own = np.array([r["component"] for r in waiting], np.int64)
                q, i = np.nonzero(near & (own[:, None] != groups))
                for a, b in set(zip(own[q].tolist(), groups[i].tolist())):
                    forest.join(a, b)

            for row in rows:
                if not row["query"]:
                    units.append(np.frombuffer(row["unit"], "<f8"))
                    groups.append(row["component"])
                    continue
                if index is None:
                    if not units:
                        break
                    index, groups = np.stack(units), np.array(groups, np.int64)
                waiting.append(row)
                if len(waiting) == 256:
                    compare()
                    waiting = []
            if waiting and index is not None:
                compare()
            if edges := list(forest.edges()):
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*edges)], ["a", "b"])
    return run


def _links_in_crowded_cells(places: DataFrame, grouped: DataFrame, distinct: DataFrame, cosine: float) -> DataFrame:
    """Edges ``a, b`` between groups that have a link inside a cell with more
    vectors than a list counts.

    Every pair of two groups has a member outside the cell's largest group, so
    only those are indexed: a cell full of near copies costs little.
    """
    crowded = places.groupBy("cell").count().where(F.col("count") > REACH + 1).select("cell")
    inside = stored(places.select("cell", "id").join(crowded, "cell").join(grouped, "id", "left").select(
        "cell", "id", F.coalesce("component", "id").alias("component")), "vector-cells")
    shape = inside.groupBy("cell", "component").agg(F.count("*").alias("n")).groupBy("cell").agg(
        F.sum("n").alias("all"), F.max(F.struct("n", "component")).alias("main")).where("all > main.n").select(
        "cell", F.col("main.component").alias("main"), F.ceil(F.col("all") / BLOCK).alias("rows"),
        F.ceil((F.col("all") - F.col("main.n")) / BLOCK).alias("columns"))
    members = inside.join(shape, "cell").join(distinct.select("id", "unit"), "id")

    def one(count: str):
        return F.pmod(F.xxhash64("id"), F.col(count))

    def each(count: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    indexed = members.where("component != main").withColumn("column", one("columns")).withColumn("row", each("rows"))
    queries = members.withColumn("row", one("rows")).withColumn("column", each("columns"))
    block = F.xxhash64("cell", F.length("unit"), "row", "column").alias("block")
    searched = indexed.select(block, F.lit(False).alias("query"), "component", "unit").union(
        queries.select(block, F.lit(True), "component", "unit"))
    return searched.repartition("block").sortWithinPartitions("block", "query").mapInArrow(
        _join_groups(cosine), "a long, b long")


def linked_vectors(vectors: DataFrame, cosine: float = MIN_COSINE, recall: float = RECALL
                   ) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for unique integer ``vec_id``.

    Vectors that are null, zero, or hold null or non-finite components link with
    nothing; vectors of different lengths don't link either.
    """
    units = stored(vectors.select(F.col("vec_id").alias("id"), _normalised("embedding").alias("unit")),
                   "vector-units")
    # Equal vectors count as one with a weight.
    classes = stored(units.where("unit is not null").groupBy(F.sha2("unit", 256).alias("digest")).agg(
        F.min("id").alias("first"), F.count("*").alias("weight")), "vector-copies")
    distinct = stored(units.join(classes.select(F.col("first").alias("id"), "weight"), "id"),
                      "vector-distinct")
    bits, lists = plan_lists(distinct.count(), cosine, recall)
    places = stored(distinct.select("id", "unit").mapInArrow(
        _places(bits, lists), "cell long, place double, id long"), "vector-places")
    pairs = places.repartitionByRange("cell", "place", "id").sortWithinPartitions(
        "cell", "place", "id").mapInArrow(_collisions(cosine), "a long, b long, crowded boolean")
    passing = pairs.groupBy("a", "b").agg(F.count("*").alias("n"), F.max("crowded").alias("crowded")
                                          ).where((F.col("n") >= MIN_COUNT) | F.col("crowded"))
    u = distinct.select("id", "unit")
    compared = passing.select("a", "b").join(u.toDF("a", "left"), "a").join(u.toDF("b", "right"), "b")
    links = compared.where(F.length("left") == F.length("right")).where(
        _cosine("left", "right") >= cosine).select("a", "b")
    grouped = components(links)
    joined = stored(_links_in_crowded_cells(places, grouped, distinct, cosine), "vector-joins")
    if joined.take(1):
        grouped = components(grouped.select(F.col("component").alias("a"), F.col("id").alias("b")).union(joined))

    sizes = grouped.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = stored(grouped.join(sizes, "component").join(distinct, "id"), "vector-groups")
    block = F.xxhash64("component", "own").alias("block")
    own = members.withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
    everywhere = members.withColumn("own", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("blocks") - 1)))
    searched = own.select(block, F.lit(False).alias("query"), "id", "unit", "weight").union(
        everywhere.select(block, F.lit(True), "id", "unit", "weight"))
    counted = searched.repartition("block").sortWithinPartitions("block", "query").mapInArrow(
        _count_links(cosine), "id long, links long").groupBy("id").agg(
        F.sum("links").alias("links"))
    found = classes.join(counted.join(grouped, "id"), F.col("first") == F.col("id"), "left").select(
        "digest", F.coalesce("component", "first").alias("component"),
        (F.coalesce("links", "weight") - 1).alias("links"))
    return units.select("id", F.sha2("unit", 256).alias("digest")).join(found, "digest", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        (F.col("id") == F.coalesce("component", "id")).alias("kept"))
