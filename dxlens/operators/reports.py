"""Browsing and ranking reports over staged inputs and stored results.

Every report returns a DataFrame computed on the cluster; sorted reports
sort with ``orderBy`` (a range shuffle), top-k reports keep ``orderBy`` and
``limit`` adjacent so Spark plans a single ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dxlens.functions.scores import two_places
from dxlens.operators.ordering import global_positions


def _preview(text: str, n: int, suffix: str) -> F.Column:
    return F.concat(F.substring(F.col(text), 1, n), F.lit(suffix))


def events_preview(staged: DataFrame) -> DataFrame:
    """Staged batches with a 200-character text preview, ``...`` always
    appended; by patient, then batch."""
    return staged.select(
        "patient_id", "batch_number", _preview("clinical_text", 200, "...").alias("preview"),
        "min_event_date", "max_event_date", "text_length",
    ).orderBy("patient_id", "batch_number")


def ground_truth_listing(truth_staged: DataFrame) -> DataFrame:
    """Id, raw expected codes and notes; by patient."""
    return truth_staged.select("patient_id", "expected_codes", "condition_notes") \
        .orderBy("patient_id")


def extraction_overview(results: DataFrame) -> DataFrame:
    """Range, code count, 150-character summary preview and model per result."""
    return results.select(
        "patient_id", "batch_group_range", "num_codes_extracted",
        _preview("batch_group_summary", 150, "...").alias("summary_preview"), "model_used",
    ).orderBy("patient_id", "batch_group_range")


def code_details(codes: DataFrame) -> DataFrame:
    """Code mentions with a 200-character justification preview."""
    return codes.select(
        "patient_id", "icd10_code",
        F.substring("justification", 1, 200).alias("justification_preview"),
        "evidence_count", "batch_group_range", "code_index",
    ).orderBy("patient_id", F.col("code_index").asc_nulls_last())


def top_codes(codes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned raw codes, ties by code; ``position`` 1..k.

    Counting is a partial aggregation; only ``k`` rows leave the final
    top-k step, and the window that numbers them sees those ``k`` rows.
    """
    counted = codes.groupBy("icd10_code").agg(F.count(F.lit(1)).alias("mentions"))
    top = counted.orderBy(F.desc("mentions"), F.asc("icd10_code")).limit(k)
    w = Window.orderBy(F.desc("mentions"), F.asc("icd10_code"))
    return top.select(F.row_number().over(w).cast("long").alias("position"),
                      "icd10_code", "mentions")


def response_sample(results: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` results by patient and range, with code JSON and
    summary."""
    return results.orderBy("patient_id", "batch_group_range").limit(n).select(
        "patient_id", "batch_group_range", "icd10_codes_json", "batch_group_summary")


def latest_experiments(summary: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recently evaluated experiments with totals and micro
    scores; the first row is the headline scorecard."""
    return summary.orderBy(F.desc("evaluated_at"), F.asc("experiment_id")).limit(n).select(
        "experiment_id", "experiment_name", "evaluated_at", "total_records",
        "total_extracted_codes", "total_expected_codes", "total_true_positives",
        "micro_precision", "micro_recall", "micro_f1")


def record_ranking(metrics: DataFrame) -> DataFrame:
    """Records ranked by F1 (4 places) descending, scores shown to 2 places.

    Ties by patient, then raw expected codes and notes (NULL first).
    Positions come from a distributed sort (:func:`global_positions`), not
    from a single-task window.
    """
    order = [F.desc("f1_score"), F.asc("patient_id"),
             F.asc_nulls_first("expected_codes"), F.asc_nulls_first("condition_notes")]
    ranked = global_positions(metrics, order)
    return ranked.select(
        "position",
        "patient_id", "num_extracted", "num_expected", "true_positives", "false_positives",
        "false_negatives", "condition_notes",
        two_places(F.col("precision_score")).alias("precision"),
        two_places(F.col("recall_score")).alias("recall"),
        two_places(F.col("f1_score")).alias("f1"),
    )


def best_and_worst(metrics: DataFrame) -> DataFrame:
    """The first and the last record of the ranking, from one aggregate that keeps
    the least and the greatest record in the order of the ranking."""
    record = F.struct(
        (-F.col("f1_score")).alias("order"), "patient_id", "expected_codes", "condition_notes", "num_extracted",
        "num_expected", "true_positives", "false_positives", "false_negatives",
        two_places(F.col("precision_score")).alias("precision"), two_places(F.col("recall_score")).alias("recall"),
        two_places(F.col("f1_score")).alias("f1"))
    ends = metrics.agg(F.min(record).alias("best"), F.max(record).alias("worst"))
    return ends.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("label"), F.col(c).alias("r")) for c in ("best", "worst")])).alias("e")).where(
        "e.r is not null").select("e.label", "e.r.*").drop("order", "expected_codes", "condition_notes")


def code_comparison(matches: DataFrame) -> DataFrame:
    """Extracted and expected codes side by side, joined by commas."""
    return matches.select(
        "patient_id",
        F.array_join("extracted_codes_array", ",").alias("extracted"),
        F.array_join("expected_codes_array", ",").alias("expected"),
        "true_positives", "false_positives", "false_negatives",
    ).orderBy("patient_id")


def extraction_totals(results: DataFrame) -> DataFrame:
    """Per experiment: codes extracted, result rows and distinct patients."""
    return results.groupBy("experiment_id").agg(
        F.sum("num_codes_extracted").cast("long").alias("total_codes_extracted"),
        F.count(F.lit(1)).alias("result_rows"),
        F.countDistinct("patient_id").alias("patients"))


def experiment_pairs(metrics: DataFrame, experiment_a: str, experiment_b: str) -> DataFrame:
    """Per patient, F1 under two experiments side by side and the change.

    A patient scored on several truth rows gets the mean of its record F1
    scores per experiment, so each side has one row per patient and the
    full outer join pairs patients, never records.  A patient scored by
    only one experiment has NULL on the other side.
    """
    per = (metrics.where(F.col("experiment_id").isin(experiment_a, experiment_b))
                  .groupBy("experiment_id", "patient_id")
                  .agg(F.avg("f1_score").alias("f1")))
    a = per.where(F.col("experiment_id") == F.lit(experiment_a)) \
        .select("patient_id", F.col("f1").alias("f1_a"))
    b = per.where(F.col("experiment_id") == F.lit(experiment_b)) \
        .select("patient_id", F.col("f1").alias("f1_b"))
    return a.join(b, "patient_id", "full").select(
        "patient_id", F.lit(experiment_a).alias("experiment_a"),
        F.lit(experiment_b).alias("experiment_b"), "f1_a", "f1_b",
        (F.col("f1_b") - F.col("f1_a")).alias("f1_change"))
