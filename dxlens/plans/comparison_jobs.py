"""Jobs that compare experiments, each over the tables in ``tables_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dxlens.config import DEFAULT_REPORT_EXPERIMENT
from dxlens.operators import comparisons, evaluate, prepare, replies, reports
from dxlens.plans import jobs
from dxlens.plans.pipeline import RunOptions, request_groups, staged_with_ingest
from dxlens.session import results_root
from dxlens.sources.results import ResultStore
from dxlens.sources.tables import (
    read_expected_codes,
    read_experiments,
    read_model_replies,
    read_patient_batches,
    read_source,
)

CONSENSUS_ID = "consensus"
CASCADE_ID = "cascade"
CASCADE_NAME = "Strong model only where the cheap one finds no code"


def _store(spark: SparkSession, job: str) -> ResultStore:
    return ResultStore(spark, f"{results_root(spark)}/{job}")


def _listed(rows: DataFrame, experiments: DataFrame) -> DataFrame:
    """Rows of experiments that have settings."""
    return rows.join(experiments.select("experiment_id"), "experiment_id", "left_semi")


def _score_as_experiment(spark: SparkSession, tables_dir: str, sets: DataFrame, experiment_id: str,
                         name: str) -> tuple[DataFrame, DataFrame]:
    """Score code sets as experiment ``experiment_id`` and add its matches, record
    scores and summary to those of the scored history, where other rows stay."""
    truth = prepare.stage_ground_truth(read_expected_codes(spark, tables_dir))
    own = [experiment_id]
    with _store(spark, "history").change() as change:
        matches = change.write(evaluate.code_matches(sets, truth), "eval_code_matches", own)
        metrics = change.write(evaluate.record_metrics(matches), "eval_metrics_per_record", own)
        summary = change.write(evaluate.experiment_summary(metrics).select(
            "experiment_id", F.lit(name).alias("experiment_name"),
            *evaluate.SUMMARY_COLUMNS[1:], F.current_timestamp().alias("evaluated_at")),
            "eval_experiment_summary", own)
    return metrics, summary


def category_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record scores that credit codes of the right category."""
    return comparisons.category_matches(jobs.code_matches_job(spark, tables_dir))


def code_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of records mentioning each code, experiment after experiment."""
    sets = _store(spark, "code_drift").write(jobs.collect_code_sets_job(spark, tables_dir), "code_sets")
    return comparisons.code_drift(sets, read_experiments(spark, tables_dir))


def consensus_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the majority vote of all experiments as an experiment of its own.

    Its matches, record scores and summary join those of the scored history
    under the id ``consensus``; the rows of other experiments stay.
    """
    sets = _store(spark, "consensus").write(jobs.collect_code_sets_job(spark, tables_dir), "code_sets")
    votes = _store(spark, "consensus").write(comparisons.consensus_sets(sets, CONSENSUS_ID), "votes")

    metrics, _ = _score_as_experiment(
        spark, tables_dir, votes.drop("voters"), CONSENSUS_ID, "Majority of all experiments")
    return metrics.join(votes.select("patient_id", "voters"), "patient_id").select(
        "experiment_id", "patient_id", "voters", "extracted_codes_array", *evaluate.COUNT_COLUMNS,
        "precision_score", "recall_score", "f1_score")


def cascade_experiment(spark: SparkSession, tables_dir: str, first: str = "exp_chunk8_small",
                       second: str = DEFAULT_REPORT_EXPERIMENT) -> DataFrame:
    """What asking a cheap model first, and a strong one only about the groups
    that got no code, would have scored and cost."""
    store, experiments = _store(spark, "cascade"), read_experiments(spark, tables_dir)
    log = read_model_replies(spark, tables_dir).where(F.col("experiment_id").isin(first, second))
    latest = replies.decode_replies(replies.latest_replies(log))
    codes = store.write(replies.explode_codes(replies.with_results(latest).withColumnRenamed(
        "member_id", "patient_id")).drop("justification"), "codes")
    route = store.write(comparisons.cascade_route(log, codes, first, second), "route")

    taken = comparisons.on_route(codes, route, first, second).withColumn("experiment_id", F.lit(CASCADE_ID))
    sets = evaluate.collect_code_sets(taken).withColumn("experiment_name", F.lit(CASCADE_NAME))
    _, summary = _score_as_experiment(spark, tables_dir, sets, CASCADE_ID, CASCADE_NAME)

    requests = comparisons.metered(
        log.withColumnRenamed("member_id", "patient_id"), read_source(spark, tables_dir, "request_usage"),
        "experiment_id", "patient_id", "batch_group_range")
    cost = comparisons.cascade_cost(
        comparisons.on_route(requests, route, first, second), read_source(spark, tables_dir, "model_prices"),
        experiments, first, second)
    scores = ["total_records", "total_true_positives", "micro_precision", "micro_recall", "micro_f1", "macro_f1"]
    # Sums over at most one row, so that a cascade without records scores 0.
    return route.agg(F.count(F.lit(1)).alias("groups"), F.count_if("escalated").alias("escalated"),
                     F.count_if("rescued").alias("rescued")) \
        .join(summary.agg(*[F.sum(c).alias(c) for c in scores]).fillna(0)).join(cost) \
        .select(F.lit(CASCADE_ID).alias("experiment_id"), "*")


def f1_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Micro F1 of every experiment with its uncertainty."""
    metrics = _listed(jobs.record_metrics_job(spark, tables_dir), read_experiments(spark, tables_dir))
    return comparisons.f1_confidence(metrics)


def experiment_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens and money that every experiment took."""
    return comparisons.experiment_cost(
        read_model_replies(spark, tables_dir), read_source(spark, tables_dir, "request_usage"),
        read_source(spark, tables_dir, "model_prices"), read_experiments(spark, tables_dir),
        jobs.scorecards(spark, tables_dir))


def response_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Durations of model requests per experiment and outcome."""
    return comparisons.response_times(
        read_model_replies(spark, tables_dir), read_source(spark, tables_dir, "request_usage"))


def written_and_inferred_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores apart for codes written in the text and codes inferred from it."""
    return comparisons.written_and_inferred_codes(
        jobs.code_matches_job(spark, tables_dir), read_patient_batches(spark, tables_dir),
        read_experiments(spark, tables_dir))


def evidence_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cited evidence against the dates of the text it was taken from."""
    latest = replies.decode_replies(replies.latest_replies(read_model_replies(spark, tables_dir)))
    codes = replies.explode_codes(
        replies.with_results(latest).withColumnRenamed("member_id", "patient_id"), evidence_json=True)
    groups = request_groups(
        staged_with_ingest(read_patient_batches(spark, tables_dir)),
        jobs.experiment_settings(spark, tables_dir), RunOptions(cutoff_at_run=True), text=False)
    return comparisons.evidence_dates(codes, groups)


def publish_reports(store: ResultStore, out: ResultStore, experiment_id: str) -> DataFrame:
    """Write the reports of a finished run from its stored tables alone to
    ``out``, and return the review sheet."""
    def read(name: str) -> DataFrame:
        return store.read(name).where(F.col("experiment_id") == F.lit(experiment_id))

    results, codes = read("llm_sp_results"), read("llm_extracted_codes")
    matches, metrics = read("eval_code_matches"), read("eval_metrics_per_record")
    for name, report in {
        "extraction_overview": reports.extraction_overview(results),
        "extraction_totals": reports.extraction_totals(results),
        "code_details": reports.code_details(codes),
        "top_codes": reports.top_codes(codes),
        "response_sample": reports.response_sample(results),
        "latest_experiments": reports.latest_experiments(store.read("eval_experiment_summary")),
        "record_ranking": reports.record_ranking(metrics),
        "best_and_worst": reports.best_and_worst(metrics),
        "code_comparison": reports.code_comparison(matches),
    }.items():
        out.write(report, name)
    return out.write(comparisons.review_sheet(matches, codes), "review_sheet")


def stored_run_report(spark: SparkSession, tables_dir: str,
                      experiment_id: str = DEFAULT_REPORT_EXPERIMENT) -> DataFrame:
    """Replay one experiment, then publish its reports from the stored tables."""
    store = _store(spark, "reported_run")
    jobs.replay(spark, tables_dir, [experiment_id], store)
    return publish_reports(store, _store(spark, "reports"), experiment_id)
