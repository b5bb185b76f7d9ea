"""Mixing sources to target weights by entropy balancing.

Every source gets a target number of words.  Document rates are chosen as
close to 1 as the targets allow, in relative entropy per document; the best rates are
exponentially tilted, ``min(2, exp(tilt * size))`` with one tilt per source.
The tilts solve a convex dual problem: Newton steps over a histogram of sizes,
kept inside brackets that always hold the solution.  Rates then become whole
copies: a document's fractional part competes with its hash, and copies are
handed out in that order until the source's target is reached.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dxlens.llm.tables import stored
from dxlens.llm.words import WORD_PATTERN

WEIGHTS = (5, 2, 1)
TOTAL_PERCENT = 150
MAX_COPIES = 2
NEWTON_STEPS = 40
TOLERANCE = 1e-6
# Documents moved one by one at the end, to come closer to the target.
CORRECTIONS = 4


def sized(docs: DataFrame) -> DataFrame:
    """Add ``size``, the number of words of ``text`` (null: 0)."""
    return docs.withColumn("size", F.coalesce(
        F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, target``: one row per source.

    Sources in code-point order, null last, weigh ``WEIGHTS`` in turn.  A
    target stops at ``MAX_COPIES`` times the source's size; what it gives up is
    shared again by weight until none is above.  Solved by ratio of size to
    weight: sources fill up in that order, the rest share what is left.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)),
                          (F.row_number().over(order) - 1) % len(WEIGHTS) + 1)
    most = F.col("source_size") * MAX_COPIES
    fill = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding,
                                                 Window.unboundedFollowing)
    budget = F.sum("source_size").over(whole) * TOTAL_PERCENT / 100
    w = (totals.withColumn("weight", weight)
         .withColumn("left", budget - F.coalesce(F.sum(most).over(before), F.lit(0)))
         .withColumn("weights", F.sum("weight").over(
             fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
         .withColumn("level", F.col("left") / F.col("weights")))
    # The first source that doesn't fill up sets the level of all later ones.
    open_ = F.when(F.col("level") * F.col("weight") <= most, F.col("level"))
    level = F.first(open_, ignorenulls=True).over(
        fill.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return w.select("source", "source_size", F.coalesce(
        level * F.col("weight"), most).cast("double").alias("target"))


def _same_source(a: str, b: str):
    return F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))


def solve_tilts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each source's ``tilt`` to ``targets``.

    The sums behind a Newton step are taken over a histogram of sizes, so a
    step reads far fewer rows than there are documents.  A step that leaves its
    bracket is replaced by the bracket's middle, which makes the search safe
    where the limit of copies bends the curve.
    """
    histogram = stored(sizes.where("size > 0").groupBy("source", "size").agg(
        F.count("*").alias("n")), "mixing-histogram")
    # Sizes count in units of the source's mean, so tilts have one scale.
    means = histogram.groupBy("source").agg(
        (F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean"),
        F.min("size").alias("least"))
    cap = F.log(F.lit(float(MAX_COPIES)))
    state = targets.alias("t").join(means.alias("m"), _same_source("t", "m")).select(
        "t.*", "m.mean",
        F.lit(0.0).alias("tilt"), F.lit(-60.0).alias("low"),
        # At this tilt even the shortest document reaches the most copies.
        (cap * F.col("m.mean") / F.col("m.least")).alias("high"))
    state = stored(state, "mixing-tilts")
    for _ in range(NEWTON_STEPS):
        x = F.col("h.size") / F.col("s.mean")
        raw = F.exp(F.least(F.col("s.tilt") * x, cap))
        mass = F.col("h.n") * F.col("h.size") * raw
        slope = F.when(F.col("s.tilt") * x < cap, mass * x).otherwise(0.0)
        sums = histogram.alias("h").join(state.alias("s"), _same_source("h", "s")
                                         ).groupBy("h.source").agg(
            F.sum(mass).alias("mass"), F.sum(slope).alias("slope"))
        miss = F.col("g.mass") - F.col("s.target")
        low = F.when(miss <= 0, F.col("s.tilt")).otherwise(F.col("s.low"))
        high = F.when(miss >= 0, F.col("s.tilt")).otherwise(F.col("s.high"))
        step = F.col("s.tilt") - miss / F.col("g.slope")
        done = F.abs(miss) <= TOLERANCE * F.col("s.target") + TOLERANCE
        tilt = F.when(done, F.col("s.tilt")).when((step > low) & (step < high), step).otherwise(
            (low + high) / 2)
        moved = state.alias("s").join(sums.alias("g"), _same_source("s", "g")).select(
            "s.source", "s.source_size", "s.target", "s.mean", tilt.alias("tilt"),
            low.alias("low"), high.alias("high"), done.alias("done"))
        state = stored(moved, "mixing-tilts")
        if not state.where(~F.col("done")).take(1):
            break
        state = state.drop("done")
    return state.select("source", "mean", "tilt")


def _rounded(rated: DataFrame, key: str) -> DataFrame:
    """Turn ``rate`` into whole ``copies`` that sum to each source's target.

    A running sum over a whole source would put it into one task.  Documents
    fall into 1,024 classes of the hand-out order first; only class totals are
    summed per source, and each class is summed by itself.  Documents with a whole
    rate take no turn and are spread over the classes.
    """
    whole = F.floor(F.col("rate") + 1e-9).cast("long")
    part = F.greatest(F.col("rate") - whole, F.lit(0.0))
    luck = (F.shiftrightunsigned(F.xxhash64(key, "size"), 11) + 1) / F.lit(float(2 ** 53))
    d = (rated.withColumn("copies", whole)
         .withColumn("turn", F.when(part > 1e-9, luck / (luck + part)))
         .withColumn("class", F.floor(F.coalesce("turn", luck) * 1024).cast("int")))
    base = d.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("base"))
    classes = d.where("turn is not null").groupBy("source", "class").agg(F.sum("size").alias("sum"))
    before = Window.partitionBy("source").orderBy("class").rowsBetween(Window.unboundedPreceding, -1)
    starts = classes.withColumn("before", F.coalesce(F.sum("sum").over(before), F.lit(0)))
    starts = starts.alias("c").join(base.alias("b"), _same_source("c", "b")).select(
        "c.source", "c.class", (F.col("b.base") + F.col("c.before")).alias("start"))
    inside = Window.partitionBy("source", "class").orderBy("turn", key).rowsBetween(
        Window.unboundedPreceding, -1)
    waiting = F.when(F.col("turn").isNotNull(), F.col("size"))
    d = d.withColumn("within", F.coalesce(F.sum(waiting).over(inside), F.lit(0)))
    more = F.col("d.turn").isNotNull() & (F.col("s.start") + F.col("d.within") + F.col("d.size") / 2 <= F.col("d.target"))
    return d.alias("d").join(starts.alias("s"), _same_source("d", "s")
                             & (F.col("d.class") == F.col("s.class")), "left").select(
        f"d.{key}", "d.source", "d.size", "d.source_size", "d.target",
        (F.col("d.copies") + F.coalesce(more, F.lit(False)).cast("long")).alias("copies"))


def _corrected(mixed: DataFrame, key: str) -> DataFrame:
    """Give or take one copy of the document that brings its source closest to
    the target, a few times; the error left is below a short document's size."""
    changes = []
    for _ in range(CORRECTIONS):
        # Earlier changes are a few rows per source.
        done = reduce(DataFrame.unionByName, changes) if changes else None
        gap = mixed.groupBy("source").agg((F.first("target") - F.sum(
            F.col("copies") * F.col("size"))).alias("gap"))
        d = mixed
        if done is not None:
            moved = done.groupBy("source").agg(F.sum("moved").alias("moved"))
            gap = gap.alias("g").join(moved.alias("m"), _same_source("g", "m"), "left").select(
                "g.source", (F.col("gap") - F.coalesce("moved", F.lit(0))).alias("gap"))
            d = d.join(done.select(key), key, "left_anti")
        sign = F.signum("g.gap")
        free = F.when(sign > 0, F.col("d.copies") < MAX_COPIES).otherwise(F.col("d.copies") > 0)
        left = F.abs(F.abs(F.col("g.gap")) - F.col("d.size"))
        best = d.alias("d").join(gap.alias("g"), _same_source("d", "g")).where(
            free & (left < F.abs("g.gap")) & (F.col("d.size") > 0)).groupBy("d.source").agg(
            F.min(F.struct(left.alias("left"), F.col(f"d.{key}").alias(key),
                           sign.cast("long").alias("step"), F.col("d.size").alias("size"))).alias("b"))
        changes.append(stored(best.select("source", f"b.{key}", "b.step", (
            F.col("b.step") * F.col("b.size")).alias("moved")), "mixing-correction"))
    changed = reduce(DataFrame.unionByName, changes).select(key, "step")
    return mixed.join(changed, key, "left").withColumn(
        "copies", F.col("copies") + F.coalesce("step", F.lit(0))).drop("step")


def mix_sizes(sizes: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key, source, size, source_size, target, copies`` for unique ``key``.

    Documents without words keep one copy, which costs the mix nothing.
    """
    sizes = stored(sizes.select(key, "source", "size"), "mixing-sizes")
    targets = stored(source_targets(sizes), "mixing-targets")
    tilts = solve_tilts(sizes, targets)
    d = sizes.alias("d").join(targets.alias("t"), _same_source("d", "t")).join(
        tilts.alias("k"), _same_source("d", "k"), "left")
    rate = F.when(F.col("d.size") == 0, 1.0).otherwise(F.least(F.lit(float(MAX_COPIES)), F.exp(
        F.col("k.tilt") * F.col("d.size") / F.col("k.mean"))))
    rated = d.select(f"d.{key}", "d.source", "d.size", "t.source_size", "t.target",
                     rate.alias("rate"))
    return _corrected(stored(_rounded(rated, key), "mixing-copies"), key)


def mix_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with each row left out, kept or repeated as the mix asks.

    Rows with the same ``doc_id`` share one decision, made for the smallest source
    and size among them; rows without one are left out.  Further columns of any
    name stay as they are.
    """
    sizes = sized(docs.select("doc_id", "source", "text")).where("doc_id is not null").groupBy("doc_id").agg(
        F.min(F.struct("source", "size")).alias("s")).select("doc_id", "s.source", "s.size")
    taken = mix_sizes(sizes).where("copies > 0").select("doc_id", "copies")
    return docs.select("doc_id", F.struct("*").alias("row")).join(taken, "doc_id").select(
        "row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
