"""Where models overlook codes, and where the expected codes look wrong."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dxlens.config import BATCH_SEPARATOR
from dxlens.functions.codes import EXPLICIT_CODE_PATTERN, explicit_codes
from dxlens.operators.replies import derived_fence

GROUP = ("experiment_id", "patient_id", "chunk_index")
RANGE = ("experiment_id", "patient_id", "batch_group_range")


def _running_sums(steps: Column) -> Column:
    first = F.array(F.lit(0).cast("long"))
    return F.slice(F.aggregate(steps, first, lambda sums, n: F.concat(sums, F.array(F.get(sums, F.size(sums) - 1) + n))),
                   F.lit(2), F.size(steps))


def with_written_codes(staged: DataFrame) -> DataFrame:
    """Add to each batch its literal codes with the characters before each
    (``written``), and the characters that the batch takes in a joined text."""
    text = F.col("clinical_text")
    found = derived_fence(staged.withColumn("_codes", explicit_codes(text))
                          .withColumn("_gaps", F.split(text, EXPLICIT_CODE_PATTERN, -1)))
    # Before the first code lies the first gap, before any other also the code ahead of it.
    steps = F.zip_with("_gaps", F.concat(F.array(F.lit("")), "_codes"),
                       lambda gap, code: (F.char_length(gap) + F.char_length(code)).cast("long"))
    return found.withColumn("_starts", _running_sums(steps)).withColumn(
        "written", F.zip_with("_codes", F.slice("_starts", F.lit(1), F.size("_codes")),
                              lambda code, at: F.struct(code.alias("code"), at.alias("at")))).withColumn(
        "joined_chars", F.coalesce(F.char_length(text) + len(BATCH_SEPARATOR), F.lit(0)).cast("long")) \
        .drop("_codes", "_gaps", "_starts")


def recall_by_position(batches: DataFrame, parsed: DataFrame, codes: DataFrame) -> DataFrame:
    """Share of the codes written once in a group's text that the model found, by
    the tenth of the text they stand in.

    ``batches`` holds a row per experiment and batch with the group it is in, its
    ``written`` codes, ``joined_chars`` and the ``chars_before`` it; it is read
    twice, so pass a stored table.  ``parsed`` lists the groups with a readable
    reply and ``codes`` the codes found.  Groups that share their range with
    another are left out, since a reply does not tell them apart.
    """
    groups = batches.groupBy(*GROUP).agg(
        F.min("batch_number").alias("low"), F.max("batch_number").alias("high"),
        F.min("chars_before").alias("start"), (F.sum("joined_chars") - len(BATCH_SEPARATOR)).alias("chars")) \
        .withColumn("batch_group_range", F.concat(F.col("low").cast("string"), F.lit("-"), F.col("high").cast("string")))
    single = groups.where(F.col("batch_group_range").isNotNull()).groupBy(*RANGE).agg(
        F.count(F.lit(1)).alias("n"), *[F.max(c).alias(c) for c in ("chunk_index", "start", "chars")]).where("n = 1")
    once = batches.select(*GROUP, "chars_before", F.explode("written").alias("w")).groupBy(
        *GROUP, F.col("w.code").alias("code")).agg(
        F.count(F.lit(1)).alias("times"), F.max(F.col("chars_before") + F.col("w.at")).alias("at")).where("times = 1")
    found = codes.select(*RANGE, F.col("icd10_code_normalized").alias("code")).distinct().withColumn("hit", F.lit(1))
    placed = once.join(single.join(parsed.select(*RANGE), [*RANGE], "left_semi"), [*GROUP]) \
        .join(found, [*RANGE, "code"], "left")
    return placed.groupBy("experiment_id", F.expr("1 + (10 * (at - start)) div chars").alias("tenth")).agg(
        F.count(F.lit(1)).alias("written"), F.count("hit").alias("found")) \
        .withColumn("recall", F.col("found") / F.col("written"))


def _bare(code: Column) -> Column:
    """What codes must share to be alike: their letters and digits."""
    return F.upper(F.regexp_replace(code, "[^A-Za-z0-9]", ""))


def truth_audit(truth: DataFrame, code_sets: DataFrame, consensus: DataFrame, batches: DataFrame) -> DataFrame:
    """Expected codes that are mistyped or that neither text nor any experiment
    supports, and codes missing there that most experiments found.

    Everything known of a patient's code, however it is spelt, meets in one
    aggregate.  ``code_sets`` is read several times, so pass stored tables.
    """
    def fact(rows: DataFrame, codes: Column, kind: str) -> DataFrame:
        """One row per row of ``rows`` and code; spellings are kept where they are reported."""
        code = F.col("code")
        spelt = rows.select("patient_id", F.explode(F.array_distinct(codes)).alias("code"))
        return spelt.select("patient_id", _bare(code).alias("bare"), F.lit(kind).alias("kind"),
                            (code if kind in ("piece", "consensus") else F.lit(None).cast("string")).alias("code"))

    written = derived_fence(batches.select(F.col("member_id").alias("patient_id"),
                                           explicit_codes(F.col("batched_events")).alias("codes")))
    facts = fact(truth, F.col("expected_codes_array"), "piece") \
        .unionByName(fact(consensus, F.col("extracted_codes_array"), "consensus")) \
        .unionByName(fact(code_sets, F.transform("extracted_codes_array", _bare), "vote")) \
        .unionByName(fact(written, F.col("codes"), "written"))
    kind = F.col("kind")
    known = facts.where("bare != ''").groupBy("patient_id", "bare").agg(
        F.collect_set(F.when(kind == "piece", F.col("code"))).alias("pieces"),
        F.collect_set(F.when(kind == "consensus", F.col("code"))).alias("agreed"),
        F.count_if(kind == "vote").alias("votes"), F.bool_or(kind == "written").alias("written"))
    covered = code_sets.groupBy("patient_id").agg(F.count(F.lit(1)).alias("voters")).join(
        truth.select("patient_id"), "patient_id", "left_semi")
    missing = F.size("pieces") == 0
    listed = known.select("patient_id", "votes", "written", missing.alias("missing"),
                          F.explode(F.when(missing, F.col("agreed")).otherwise(F.col("pieces"))).alias("code"))
    finding = F.when(F.col("missing"), "missing") \
        .when(~F.col("code").rlike(rf"\A(?:{EXPLICIT_CODE_PATTERN})\z"), "mistyped") \
        .when(~F.col("written") & (F.col("votes") == 0), "unsupported")
    return listed.withColumn("finding", finding).where(F.col("finding").isNotNull()).join(covered, "patient_id") \
        .select("patient_id", "code", "finding", "votes", "voters", "written")
