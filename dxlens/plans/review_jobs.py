"""Jobs that clean the deliveries, review the expected codes and hand over the
diagnoses found, each over the tables in ``tables_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dxlens.config import DEFAULT_REPORT_EXPERIMENT
from dxlens.operators import audits, comparisons, deliveries, prepare, registry, replies
from dxlens.plans import jobs
from dxlens.plans.pipeline import staged_with_ingest
from dxlens.session import results_root
from dxlens.sources.results import ResultStore
from dxlens.sources.tables import read_expected_codes, read_model_replies, read_patient_batches


def _store(spark: SparkSession, job: str) -> ResultStore:
    return ResultStore(spark, f"{results_root(spark)}/{job}")


def current_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the table of current batches anew: load all deliveries but those of
    the last day, then merge that day's as a nightly run does."""
    store, batches = _store(spark, "deliveries"), read_patient_batches(spark, tables_dir)
    store.reset([deliveries.VERSIONS, deliveries.CURRENT, deliveries.WITHOUT_TEXT])
    last_day = F.col("ingested_at") >= batches.agg(F.date_trunc("day", F.max("ingested_at"))).scalar()
    deliveries.merge_deliveries(store, batches.where(~last_day))
    return deliveries.merge_deliveries(store, batches.where(last_day))


def diagnosis_registry(spark: SparkSession, tables_dir: str,
                       experiment_id: str = DEFAULT_REPORT_EXPERIMENT) -> DataFrame:
    """Write the registry of an experiment's diagnoses, and set aside the mentions
    that name none."""
    log = read_model_replies(spark, tables_dir).where(F.col("experiment_id") == experiment_id)
    results = replies.with_results(replies.decode_replies(replies.latest_replies(log)))
    codes = replies.explode_codes(results.withColumnRenamed("member_id", "patient_id"), evidence_json=True)
    with _store(spark, "registry").change() as change:
        mentions = change.write(registry.diagnosis_mentions(codes), "diagnosis_mentions")
        change.write(mentions.where(F.col("diagnosis").isNull()).select(
            "patient_id", "batch_group_range", "icd10_code", "justification"), "mentions_without_diagnosis")
        return change.write(registry.diagnosis_registry(mentions), "diagnosis_registry")


def recall_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of written codes that each experiment found, by their place in the prompt."""
    store = _store(spark, "recall_by_position")
    specs = [(e.experiment_id, e.batch_group_size, e.run_at) for e in jobs.experiment_settings(spark, tables_dir)]
    staged = audits.with_written_codes(staged_with_ingest(read_patient_batches(spark, tables_dir)))
    batches = store.write(prepare.batches_by_experiment(
        staged, specs, ["patient_id", "batch_number", "written", "joined_chars"], "joined_chars"), "batches")
    decoded = replies.decode_replies(replies.latest_replies(read_model_replies(spark, tables_dir)))
    parsed = store.write(replies.with_results(decoded.where("parsed_ok")).select(
        "experiment_id", F.col("member_id").alias("patient_id"), "batch_group_range",
        F.to_json("codes").alias("codes_json")), "parsed")
    codes = replies.explode_codes(parsed.withColumn("codes", F.try_parse_json("codes_json")))
    return audits.recall_by_position(batches, parsed, codes)


def truth_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely mistakes in the expected codes, for reviewers to mend."""
    store = _store(spark, "truth_audit")
    sets = store.write(jobs.collect_code_sets_job(spark, tables_dir), "code_sets")
    truth = prepare.stage_ground_truth(read_expected_codes(spark, tables_dir))
    return audits.truth_audit(truth, sets, comparisons.consensus_sets(sets, "consensus"),
                              read_patient_batches(spark, tables_dir))
