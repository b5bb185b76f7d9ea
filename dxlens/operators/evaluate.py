"""Multi-label scoring of extracted code sets against expected codes.

Per record: true positives are extracted codes found in the expected list,
false positives the rest of the extracted set, false negatives the expected
pieces not found (repeated and empty pieces count).  Per experiment: micro
scores from the summed counts, macro scores as means of the rounded record
scores, and the spread of record F1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dxlens.functions.scores import half_up_mean, half_up_ratio, score_units

COUNT_COLUMNS = ("num_extracted", "num_expected", "true_positives", "false_positives",
                 "false_negatives")


def collect_code_sets(codes: DataFrame, experiments: DataFrame | None = None) -> DataFrame:
    """Distinct normalized codes per experiment and patient, sorted, merged
    over the patient's request groups.

    ``collect_set`` is combined map-side, so a patient with many groups
    sends one small set per task through the shuffle.
    """
    sets = (codes.groupBy("experiment_id", "patient_id")
                 .agg(F.sort_array(F.collect_set("icd10_code_normalized"))
                      .alias("extracted_codes_array")))
    sets = sets.withColumn("num_extracted", F.array_size("extracted_codes_array").cast("long"))
    if experiments is not None:
        names = experiments.select("experiment_id", "experiment_name")
        sets = sets.join(names, on="experiment_id", how="left")
    else:
        sets = sets.withColumn("experiment_name", F.lit(None).cast("string"))
    return sets.select("experiment_id", "experiment_name", "patient_id",
                       "extracted_codes_array", "num_extracted")


def confusion_counts(joined: DataFrame) -> DataFrame:
    """TP, FP and FN from the extracted set and the expected array."""
    expected = F.coalesce(F.col("expected_codes_array"), F.array().cast("array<string>"))
    tp = F.array_size(F.array_intersect("extracted_codes_array", expected)).cast("long")
    n_exp = F.coalesce(F.array_size("expected_codes_array"), F.lit(0)).cast("long")
    return (joined.withColumn("num_expected", n_exp)
                  .withColumn("true_positives", tp)
                  .withColumn("false_positives", F.col("num_extracted") - F.col("true_positives"))
                  .withColumn("false_negatives", F.col("num_expected") - F.col("true_positives")))


def code_matches(code_sets: DataFrame, truth: DataFrame) -> DataFrame:
    """Left join of code sets to staged truth on the exact patient id, with
    the confusion counts.  Two truth rows give two records; none gives one
    record with 0 expected codes.

    Truth grows with the patients, so the join is left to the planner (a
    shuffle join, re-planned by AQE) rather than broadcast.
    """
    t = truth.select("patient_id", "expected_codes_array", "expected_codes", "condition_notes")
    joined = code_sets.join(t, on="patient_id", how="left")
    return confusion_counts(joined).select(
        "experiment_id", "experiment_name", "patient_id", "extracted_codes_array",
        "expected_codes_array", "expected_codes", "condition_notes", *COUNT_COLUMNS)


def record_metrics(matches: DataFrame) -> DataFrame:
    """Precision, recall and F1 per record, exact ratios rounded half-up to
    4 places; 0 when a denominator is 0, and F1 is 0 when TP is 0."""
    tp, fp, fn = F.col("true_positives"), F.col("false_positives"), F.col("false_negatives")
    return matches.select(
        "experiment_id", "experiment_name", "patient_id", *COUNT_COLUMNS,
        half_up_ratio(tp, tp + fp).alias("precision_score"),
        half_up_ratio(tp, tp + fn).alias("recall_score"),
        F.when(tp == 0, F.lit(0.0)).otherwise(half_up_ratio(2 * tp, 2 * tp + fp + fn))
         .alias("f1_score"),
        "condition_notes",
        *[c for c in ("extracted_codes_array", "expected_codes_array", "expected_codes")
          if c in matches.columns],
    )


SUMMARY_COLUMNS = (
    "experiment_id", "total_records", "total_extracted_codes", "total_expected_codes",
    "total_true_positives", "total_false_positives", "total_false_negatives",
    "micro_precision", "micro_recall", "micro_f1", "macro_precision", "macro_recall",
    "macro_f1", "min_f1", "max_f1", "stddev_f1",
)


def experiment_summary(metrics: DataFrame) -> DataFrame:
    """One scorecard row per experiment that has records.

    A single aggregation with map-side partial sums; macro means come from
    integer ten-thousandths, so they are exact.
    """
    agg = metrics.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.sum("num_extracted").alias("total_extracted_codes"),
        F.sum("num_expected").alias("total_expected_codes"),
        F.sum("true_positives").alias("total_true_positives"),
        F.sum("false_positives").alias("total_false_positives"),
        F.sum("false_negatives").alias("total_false_negatives"),
        F.sum(score_units(F.col("precision_score"))).alias("_p_units"),
        F.sum(score_units(F.col("recall_score"))).alias("_r_units"),
        F.sum(score_units(F.col("f1_score"))).alias("_f_units"),
        F.min("f1_score").alias("min_f1"),
        F.max("f1_score").alias("max_f1"),
        F.stddev_samp("f1_score").alias("_sd"),
    )
    tp = F.col("total_true_positives")
    fp = F.col("total_false_positives")
    fn = F.col("total_false_negatives")
    n = F.col("total_records")
    return agg.select(
        "experiment_id", "total_records",
        *[F.col(c).cast("long").alias(c) for c in (
            "total_extracted_codes", "total_expected_codes", "total_true_positives",
            "total_false_positives", "total_false_negatives")],
        half_up_ratio(tp, tp + fp).alias("micro_precision"),
        half_up_ratio(tp, tp + fn).alias("micro_recall"),
        F.when(tp == 0, F.lit(0.0)).otherwise(half_up_ratio(2 * tp, 2 * tp + fp + fn))
         .alias("micro_f1"),
        half_up_mean(F.col("_p_units"), n).alias("macro_precision"),
        half_up_mean(F.col("_r_units"), n).alias("macro_recall"),
        half_up_mean(F.col("_f_units"), n).alias("macro_f1"),
        "min_f1", "max_f1",
        F.when(n > 1, F.round(F.col("_sd"), 4)).alias("stddev_f1"),
    )


def attempted_code_sets(answered: DataFrame, code_sets: DataFrame) -> DataFrame:
    """Code sets for every patient that had an answered request, with an
    empty set where no code survived parsing and flattening."""
    members = answered.select("experiment_id", F.col("member_id").alias("patient_id")).distinct()
    sets = members.join(code_sets.drop("experiment_name"),
                        on=["experiment_id", "patient_id"], how="left")
    return sets.select(
        "experiment_id", F.lit(None).cast("string").alias("experiment_name"), "patient_id",
        F.coalesce("extracted_codes_array", F.array().cast("array<string>"))
         .alias("extracted_codes_array"),
        F.coalesce("num_extracted", F.lit(0).cast("long")).alias("num_extracted"),
    )
