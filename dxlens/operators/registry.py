"""Extracted codes as a registry of each patient's diagnoses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dxlens.functions.replies import evidence_date


def diagnosis(normalized: Column) -> Column:
    """The diagnosis that a normalized code names, with its dot in place; NULL
    when it names none.  ``E119`` and ``ICD10E11.9`` both give ``E11.9``."""
    bare = F.regexp_replace(F.replace(normalized, F.lit("."), F.lit("")), r"\AICD10", "")
    dotted = F.regexp_replace(bare, r"\A(.{3})(.+)\z", "$1.$2")
    return F.when(bare.rlike(r"\A[A-Z][0-9][A-Z0-9]{1,5}\z"), dotted)


def diagnosis_mentions(codes: DataFrame) -> DataFrame:
    """Code mentions with their diagnosis and the dates of their evidence;
    ``codes`` needs ``evidence_json``."""
    items = F.try_variant_get(F.try_parse_json("evidence_json"), "$", "array<variant>")
    dated = codes.withColumn("dates", F.transform(items, evidence_date))
    return dated.select(
        "patient_id", "batch_group_range", "icd10_code", diagnosis(F.col("icd10_code_normalized")).alias("diagnosis"),
        "justification", F.coalesce("evidence_count", F.lit(0).cast("long")).alias("evidence_items"),
        F.array_min("dates").alias("first_date"), F.array_max("dates").alias("last_date"))


def diagnosis_registry(mentions: DataFrame) -> DataFrame:
    """One row per patient and diagnosis.  The justification is the greatest of
    its mentions, so that reruns agree."""
    return mentions.where(F.col("diagnosis").isNotNull()).groupBy("patient_id", "diagnosis").agg(
        F.count(F.lit(1)).alias("mentions"), F.sum("evidence_items").alias("evidence_items"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        F.max("justification").alias("justification"))
