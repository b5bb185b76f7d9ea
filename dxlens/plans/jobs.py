"""Ready-to-run jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding ``patient_batches.parquet``,
``expected_codes.parquet``, ``model_replies.parquet`` and
``experiments.parquet``.  Jobs that write result tables put them under
:func:`dxlens.session.results_root`, one sub-folder per job.  Reports that
look at one experiment take ``experiment_id`` (default
:data:`dxlens.config.DEFAULT_REPORT_EXPERIMENT`).
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dxlens.config import (
    DEFAULT_CHUNK_SIZE,
    DEFAULT_REPORT_EXPERIMENT,
    EXPLICIT_BASELINE_ID,
    QUALITY_TARGET,
    Experiment,
)
from dxlens.operators import checks, diagnostics, evaluate, inference, prepare, replies, reports
from dxlens.plans import incremental, refresh, schedule
from dxlens.plans.pipeline import (
    RunOptions,
    request_groups,
    run_experiments,
    staged_with_ingest,
)
from dxlens.session import results_root, scratch_path
from dxlens.sources.results import RESULT_TABLES, ResultStore
from dxlens.sources.tables import (
    SOURCE_TABLES,
    publish_view,
    read_experiments,
    read_expected_codes,
    read_model_replies,
    read_patient_batches,
    read_source,
)
from dxlens.streaming import jobs as streams

# Makes one client of the model per task.
Client = Callable[[], inference.ChatBackend]


# --------------------------------------------------------------- helpers

def experiment_settings(spark: SparkSession, tables_dir: str) -> list[Experiment]:
    """All experiments; their settings shape the plan, so the driver reads them."""
    return [Experiment.from_row(r) for r in read_experiments(spark, tables_dir).collect()]


def experiment_setting(spark: SparkSession, tables_dir: str, experiment_id: str) -> Experiment:
    found = [e for e in experiment_settings(spark, tables_dir) if e.experiment_id == experiment_id]
    if not found:
        raise KeyError(f"unknown experiment {experiment_id!r}")
    return found[0]


def _latest(spark, tables_dir, experiment_id: str | None = None) -> DataFrame:
    log = read_model_replies(spark, tables_dir)
    if experiment_id is not None:
        log = log.where(F.col("experiment_id") == F.lit(experiment_id))
    return replies.latest_replies(log)


def _decoded(spark, tables_dir, experiment_id: str | None = None) -> DataFrame:
    return replies.decode_replies(_latest(spark, tables_dir, experiment_id))


def _codes(spark, tables_dir, experiment_id: str | None = None) -> DataFrame:
    results = replies.with_results(_decoded(spark, tables_dir, experiment_id)) \
        .withColumnRenamed("member_id", "patient_id")
    return replies.explode_codes(results)


def _matches(spark, tables_dir, experiment_id: str | None = None) -> DataFrame:
    sets = evaluate.collect_code_sets(_codes(spark, tables_dir, experiment_id),
                                      read_experiments(spark, tables_dir))
    truth = prepare.stage_ground_truth(read_expected_codes(spark, tables_dir))
    return evaluate.code_matches(sets, truth)


def _metrics(spark, tables_dir, experiment_id: str | None = None) -> DataFrame:
    return evaluate.record_metrics(_matches(spark, tables_dir, experiment_id))


def _scorecard(summary: DataFrame, experiments: DataFrame) -> DataFrame:
    names = experiments.select("experiment_id", "experiment_name",
                               F.col("created_at").alias("evaluated_at"))
    out = summary.join(names, on="experiment_id", how="left")
    return out.select("experiment_id", "experiment_name", *evaluate.SUMMARY_COLUMNS[1:],
                      "evaluated_at")


def scorecards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scorecard of every experiment with records, computed from the
    recorded replies without writing; ``evaluated_at`` is the run time."""
    summary = evaluate.experiment_summary(_metrics(spark, tables_dir))
    return _scorecard(summary, read_experiments(spark, tables_dir))


def _estimates(spark, tables_dir) -> DataFrame:
    exps = experiment_settings(spark, tables_dir)
    staged = staged_with_ingest(read_patient_batches(spark, tables_dir))
    groups = request_groups(staged, exps, RunOptions(cutoff_at_run=True), text=False)
    return diagnostics.group_token_estimates(groups)


def _store(spark: SparkSession, job: str) -> ResultStore:
    return ResultStore(spark, f"{results_root(spark)}/{job}")


def recorded_answers(spark: SparkSession, tables_dir: str, experiment_ids):
    """An answer step that looks up the recorded reply of each group."""
    def answer(groups: DataFrame) -> DataFrame:
        log = read_model_replies(spark, tables_dir).where(
            F.col("experiment_id").isin(list(experiment_ids)))
        return replies.latest_replies(log).select(
            "experiment_id", F.col("member_id").alias("patient_id"), "batch_group_range",
            "llm_raw_response", "attempt", "request_id", "requested_at")
    return answer


def replay(spark: SparkSession, tables_dir: str, experiment_ids, store: ResultStore,
           history: bool = False) -> dict[str, DataFrame]:
    """Run the whole job for past experiments with recorded replies as the
    model; each experiment groups only batches delivered before it ran."""
    wanted = set(experiment_ids)
    exps = [e for e in experiment_settings(spark, tables_dir) if e.experiment_id in wanted]
    return run_experiments(
        spark, read_patient_batches(spark, tables_dir), read_expected_codes(spark, tables_dir),
        exps, recorded_answers(spark, tables_dir, [e.experiment_id for e in exps]), store,
        RunOptions(cutoff_at_run=True, history=history, recorded_answers=True))


# --------------------------------------------------------------- sources

def read_patient_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clinical text batches, read with the declared schema."""
    return read_patient_batches(spark, tables_dir)


def read_expected_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ground-truth rows, read with the declared schema."""
    return read_expected_codes(spark, tables_dir)


def stage_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged batches, published as the view ``stg_batched_events``."""
    return publish_view(prepare.stage_events(read_patient_batches(spark, tables_dir)),
                        "stg_batched_events")


def stage_ground_truth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged truth, published as the view ``stg_ground_truth``."""
    return publish_view(prepare.stage_ground_truth(read_expected_codes(spark, tables_dir)),
                        "stg_ground_truth")


DEVELOPMENT_PATIENTS = ("1000000001", "1000000002", "2000000001")


def select_patients_job(spark: SparkSession, tables_dir: str,
                        ids=DEVELOPMENT_PATIENTS) -> DataFrame:
    """Staged batches of a short list of patients, for development runs."""
    return prepare.select_patients(prepare.stage_events(read_patient_batches(spark, tables_dir)),
                                   list(ids))


# --------------------------------------------------------------- grouping

def group_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One request group per patient over all batches."""
    return prepare.group_batches(prepare.stage_events(read_patient_batches(spark, tables_dir)))


def chunk_batches_job(spark: SparkSession, tables_dir: str,
                      size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Request groups of ``size`` consecutive rows per patient."""
    return prepare.chunk_batches(prepare.stage_events(read_patient_batches(spark, tables_dir)),
                                 size)


def build_prompts_job(spark: SparkSession, tables_dir: str,
                      experiment_id: str = "exp_whole_large") -> DataFrame:
    """Chat requests of one experiment's grouping over all batches."""
    e = experiment_setting(spark, tables_dir, experiment_id)
    staged = prepare.stage_events(read_patient_batches(spark, tables_dir))
    groups = prepare.experiment_groups(staged, e.batch_group_size)
    prompts = prepare.build_prompts(groups, e.model_name, e.max_tokens, e.temperature)
    return prompts.select("patient_id", "batch_group_range", "system_content", "user_content",
                          "model", "max_tokens", "temperature")


def experiment_token_budget_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups, patients and prompt-size estimates per experiment."""
    return diagnostics.token_budget(_estimates(spark, tables_dir))


def oversized_groups_job(spark: SparkSession, tables_dir: str,
                         limit: float = 50_000) -> DataFrame:
    """Groups of any experiment above ``limit`` estimated tokens."""
    return diagnostics.oversized_groups(_estimates(spark, tables_dir), limit)


def group_token_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of group prompt size per experiment."""
    return diagnostics.token_percentiles(_estimates(spark, tables_dir))


# --------------------------------------------------------------- inference

def complete_job(spark: SparkSession, tables_dir: str, client: Client,
                 experiment_id: str = DEFAULT_REPORT_EXPERIMENT,
                 tasks: int = inference.CALLING_TASKS) -> DataFrame:
    """The model's raw answers to one experiment's current groups, with the reason
    where a call failed."""
    e = experiment_setting(spark, tables_dir, experiment_id)
    staged = prepare.stage_events(read_patient_batches(spark, tables_dir))
    groups = prepare.experiment_groups(staged, e.batch_group_size)
    prompts = prepare.build_prompts(groups, e.model_name, e.max_tokens, e.temperature)
    return inference.complete(prompts, client, on_error="null", partitions=tasks)


def run_extraction_experiment_job(spark: SparkSession, tables_dir: str, client: Client,
                                  experiment_id: str = DEFAULT_REPORT_EXPERIMENT,
                                  tasks: int = inference.CALLING_TASKS) -> DataFrame:
    """The whole job with one model call per group; writes the six result tables
    and returns the scorecard.  Failed calls stay in the store's ``llm_answers``."""
    e = experiment_setting(spark, tables_dir, experiment_id)

    def answer(groups: DataFrame) -> DataFrame:
        prompts = prepare.build_prompts(groups, e.model_name, e.max_tokens, e.temperature)
        return inference.complete(prompts, client, on_error="null", partitions=tasks,
                                  carry=("experiment_id", "chunk_index"))

    tables = run_experiments(spark, read_patient_batches(spark, tables_dir),
                             read_expected_codes(spark, tables_dir), [e], answer,
                             _store(spark, "live_run"))
    return tables["eval_experiment_summary"]


def explicit_code_baseline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-free experiment: codes written in each patient's whole history,
    scored like a model's reply; writes the six result tables."""
    e = Experiment(experiment_id=EXPLICIT_BASELINE_ID, experiment_name="Codes written in text",
                   model_name="none")
    batches = read_patient_batches(spark, tables_dir)

    def answer(groups: DataFrame) -> DataFrame:
        return inference.explicit_code_replies(groups, prepare.stage_events(batches)) \
            .withColumn("experiment_id", F.lit(e.experiment_id))

    tables = run_experiments(spark, batches, read_expected_codes(spark, tables_dir), [e],
                             answer, _store(spark, "explicit_baseline"),
                             RunOptions(text=False, unnumbered=True))
    return tables["eval_experiment_summary"].select(*evaluate.SUMMARY_COLUMNS)


def extract_explicit_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes written literally in each patient's joined text, with position."""
    return inference.extract_explicit_codes(
        prepare.stage_events(read_patient_batches(spark, tables_dir)))


def incremental_extraction_run_job(spark: SparkSession, tables_dir: str, client: Client,
                                   experiment_id: str = DEFAULT_REPORT_EXPERIMENT,
                                   root: str | None = None,
                                   tasks: int = inference.CALLING_TASKS) -> DataFrame:
    """Send the experiment's groups that lack a successful reply to the model and
    merge the answers into its stored results; returns the groups that the request
    log has no answer for.

    Groups are formed over all batches, late ones included.  Stored results hold
    the logged replies of groups that still exist.  Answers and results stay under
    ``root`` (by default a folder per source folder), so that a repeated run sends
    nothing and a stopped one only the rest.
    """
    e = experiment_setting(spark, tables_dir, experiment_id)
    source = hashlib.sha256(f"{tables_dir.rstrip('/')}/{experiment_id}".encode()).hexdigest()[:16]
    root = root or f"{results_root(spark)}/incremental/{source}"
    batches, log = read_patient_batches(spark, tables_dir), read_model_replies(spark, tables_dir)
    groups = incremental.current_groups(batches, e, text=False)
    answered = incremental.log_answers(log, e.experiment_id)
    incremental.incremental_run(spark, batches, e, client, f"{root}/answers", earlier=answered, tasks=tasks)
    key = ["experiment_id", "member_id", "batch_group_range"]
    old = replies.latest_replies(log.where(F.col("experiment_id") == F.lit(e.experiment_id)))
    new = incremental.current_answers(spark, batches, e, f"{root}/answers").select(
        "experiment_id", F.col("patient_id").alias("member_id"), "batch_group_range",
        F.lit(None).cast("long").alias("request_id"), F.lit(1).cast("long").alias("attempt"),
        F.col("answered_at").alias("requested_at"), "llm_raw_response").join(old, key, "left_anti")
    current = groups.select("experiment_id", F.col("patient_id").alias("member_id"), "batch_group_range")
    truth = prepare.stage_ground_truth(read_expected_codes(spark, tables_dir))
    refresh.merge_replies(ResultStore(spark, f"{root}/results"), old.join(current, key, "left_semi").unionByName(new),
                          truth, read_experiments(spark, tables_dir))
    return incremental.pending(groups, answered).select(
        "experiment_id", F.col("patient_id").alias("member_id"), "batch_group_range",
        "num_batches")


RUN_TIMES = tuple(dt.datetime(*day, 6) for day in ((2026, 6, 10), (2026, 6, 20), (2027, 1, 1), (2027, 1, 2)))


def scheduled_runs_job(spark: SparkSession, tables_dir: str, client: Client,
                       run_times: Sequence[dt.datetime] = RUN_TIMES, size: int = DEFAULT_CHUNK_SIZE,
                       root: str | None = None) -> DataFrame:
    """A schedule of runs at ``run_times`` (UTC) over the batches delivered by then;
    returns what each run had to ask the model.

    ``root`` names the lasting folder of an ongoing schedule; without it a new
    schedule begins, which has no answers yet.
    """
    root = root or scratch_path(spark, "schedule")
    for run_at in sorted(run_times):
        e = Experiment("scheduled", "Scheduled extraction", batch_group_size=size, run_at=run_at)
        schedule.scheduled_run(spark, read_patient_batches(spark, tables_dir), read_expected_codes(spark, tables_dir),
                               e, client, root)
    return schedule.schedule_report(spark, root)


def erase_patients_job(spark: SparkSession, tables_dir: str, ids: Sequence[str] = DEVELOPMENT_PATIENTS) -> DataFrame:
    """Score every experiment, then erase the patients ``ids`` from all result tables;
    returns what went and the summaries that are left."""
    store = ResultStore(spark, scratch_path(spark, "erasure"))
    replay(spark, tables_dir, [e.experiment_id for e in experiment_settings(spark, tables_dir)], store, history=True)
    erased, _ = refresh.erase_patients(store, ids)
    return erased.join(store.read("eval_experiment_summary"), "experiment_id", "left").select(
        "experiment_id", "erased_codes", "erased_records", F.coalesce("total_records", F.lit(0).cast("long")).alias(
            "total_records"), "micro_precision", "micro_recall", "micro_f1", "macro_f1", "stddev_f1")


def refresh_result_tables_job(spark: SparkSession, tables_dir: str,
                              arrived_from: str = "2026-08-11 07:00:00") -> DataFrame:
    """Merge the replies requested from ``arrived_from`` (UTC) on into the results of
    the earlier ones; returns all record scores and how each record's codes changed."""
    log = read_model_replies(spark, tables_dir)
    experiments = read_experiments(spark, tables_dir)
    truth = prepare.stage_ground_truth(read_expected_codes(spark, tables_dir))
    store = ResultStore(spark, scratch_path(spark, "refreshed-results"))
    start = F.to_timestamp(F.lit(f"{arrived_from}+00:00"))
    early = F.coalesce(F.col("requested_at") < start, F.lit(False))
    refresh.merge_replies(store, replies.latest_replies(log.where(early)), truth, experiments)
    changes = refresh.merge_replies(store, replies.latest_replies(log.where(~early)), truth, experiments)
    return store.read("eval_metrics_per_record").join(changes, ["experiment_id", "patient_id"], "left").select(
        "experiment_id", "patient_id", *evaluate.COUNT_COLUMNS, "precision_score", "recall_score",
        "f1_score", F.coalesce("change", F.lit("same")).alias("change"))


# --------------------------------------------------------------- replies

def latest_replies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reply that answers each request group."""
    return _latest(spark, tables_dir)


def unwrap_response_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reply text out of its envelope, per answered group."""
    return replies.unwrap_response(_latest(spark, tables_dir))


def parse_response_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse outcome and payload per answered group."""
    return replies.parse_response(_decoded(spark, tables_dir))


def extraction_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored-result view of every answered group."""
    return replies.extraction_results(_decoded(spark, tables_dir),
                                      read_experiments(spark, tables_dir))


def explode_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per code mention of every answered group, written to
    ``llm_extracted_codes``."""
    return _store(spark, "extracted_codes").write(_codes(spark, tables_dir), "llm_extracted_codes")


def normalize_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw codes with their normalized form."""
    return replies.normalize_codes(_codes(spark, tables_dir))


def parse_failure_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answered, unparsed, list-less and unanswered groups per experiment."""
    return diagnostics.parse_failure_rates(read_model_replies(spark, tables_dir),
                                           _decoded(spark, tables_dir))


def quarantine_bad_replies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies without a usable code list, written to a quarantine table;
    the good ones are flattened into a code table beside it."""
    decoded = diagnostics.reply_problems(_decoded(spark, tables_dir))
    store = _store(spark, "quarantine")
    bad = store.write(diagnostics.quarantine_bad_replies(decoded), "quarantined_replies")
    good = replies.with_results(decoded.where(F.col("reason").isNull()).drop("reason")) \
        .withColumnRenamed("member_id", "patient_id")
    store.write(replies.explode_codes(good), "accepted_codes")
    return bad


def retry_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-try successes, retries and unanswered groups per experiment."""
    return diagnostics.retry_outcomes(read_model_replies(spark, tables_dir))


def reply_echo_mismatches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed replies that echo another patient or range."""
    return diagnostics.reply_echo_mismatches(_decoded(spark, tables_dir))


def evidence_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evidence items per code mention, per experiment."""
    return diagnostics.evidence_coverage(_codes(spark, tables_dir))


def approx_distinct_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct codes and coded patients per experiment."""
    return diagnostics.approx_distinct_codes(_codes(spark, tables_dir))


def extraction_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes extracted, result rows and patients per experiment."""
    results = replies.with_results(_decoded(spark, tables_dir)) \
        .withColumnRenamed("member_id", "patient_id")
    return reports.extraction_totals(results)


def check_not_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the required result columns."""
    results = replies.extraction_results(_decoded(spark, tables_dir),
                                         read_experiments(spark, tables_dir))
    return checks.check_not_null(results, ["patient_id", "num_codes_extracted"])


# --------------------------------------------------------------- scoring

def collect_code_sets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct normalized codes per experiment and patient."""
    return evaluate.collect_code_sets(_codes(spark, tables_dir),
                                      read_experiments(spark, tables_dir))


def code_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code sets matched against truth, with confusion counts, written to
    ``eval_code_matches``."""
    return _store(spark, "code_matches").write(_matches(spark, tables_dir), "eval_code_matches")


def record_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 per record, written to ``eval_metrics_per_record``."""
    return _store(spark, "record_metrics").write(_metrics(spark, tables_dir).select(
        "experiment_id", "experiment_name", "patient_id", *evaluate.COUNT_COLUMNS,
        "precision_score", "recall_score", "f1_score", "condition_notes"), "eval_metrics_per_record")


def per_code_accuracy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Found, added and missed counts per experiment and code."""
    return diagnostics.per_code_accuracy(_matches(spark, tables_dir))


def replay_experiment_job(spark: SparkSession, tables_dir: str,
                          experiment_id: str = DEFAULT_REPORT_EXPERIMENT) -> DataFrame:
    """Whole job for one past experiment with its recorded replies; writes
    the six result tables and returns its scorecard row."""
    tables = replay(spark, tables_dir, [experiment_id], _store(spark, "replay"))
    return tables["eval_experiment_summary"].select(
        "experiment_id", "experiment_name", *evaluate.SUMMARY_COLUMNS[1:])


def experiment_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replays every experiment into result tables partitioned by
    experiment; returns one scorecard row per experiment with records."""
    ids = [e.experiment_id for e in experiment_settings(spark, tables_dir)]
    tables = replay(spark, tables_dir, ids, _store(spark, "history"), history=True)
    s = tables["eval_experiment_summary"]
    return s.select("experiment_id", "experiment_name", *evaluate.SUMMARY_COLUMNS[1:],
                    "evaluated_at")


def attempted_experiment_summary_job(spark: SparkSession, tables_dir: str,
                                     experiment_id: str = DEFAULT_REPORT_EXPERIMENT) -> DataFrame:
    """Scorecard that also counts answered patients with no usable code."""
    latest = _latest(spark, tables_dir, experiment_id)
    results = replies.with_results(replies.decode_replies(latest)) \
        .withColumnRenamed("member_id", "patient_id")
    sets = evaluate.collect_code_sets(replies.explode_codes(results))
    attempted = evaluate.attempted_code_sets(latest, sets)
    truth = prepare.stage_ground_truth(read_expected_codes(spark, tables_dir))
    summary = evaluate.experiment_summary(
        evaluate.record_metrics(evaluate.code_matches(attempted, truth)))
    return _scorecard(summary, read_experiments(spark, tables_dir)).drop("evaluated_at")


def run_log_job(spark: SparkSession, tables_dir: str,
                experiment_id: str = DEFAULT_REPORT_EXPERIMENT) -> DataFrame:
    """Log row of a run: experiment, model and the staged batch rows, written
    to ``llm_call_log``."""
    e = experiment_setting(spark, tables_dir, experiment_id)
    total = read_patient_batches(spark, tables_dir).agg(F.count(F.lit(1)).alias("n"))
    log = total.select(F.lit(e.experiment_id).alias("experiment_id"),
                       F.lit(e.experiment_name).alias("experiment_name"),
                       F.lit(e.model_name).alias("model_name"),
                       F.current_timestamp().alias("run_timestamp"),
                       F.col("n").cast("long").alias("num_patients_processed"))
    return _store(spark, "run_log").write(log, "llm_call_log")


def quality_gate_job(spark: SparkSession, tables_dir: str,
                     threshold: float = QUALITY_TARGET) -> DataFrame:
    """Which experiments clear the production target."""
    return checks.quality_gate(scorecards(spark, tables_dir), threshold)


def experiment_leaderboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Experiments ranked by micro F1, then macro F1, then id."""
    cards = scorecards(spark, tables_dir).select("experiment_id", "micro_f1", "macro_f1")
    settings = read_experiments(spark, tables_dir).select(
        "experiment_id", "experiment_name", "model_name", "batch_group_size")
    w = Window.orderBy(F.desc("micro_f1"), F.desc("macro_f1"), F.asc("experiment_id"))
    board = cards.join(settings, on="experiment_id", how="left")
    return board.select(F.row_number().over(w).cast("long").alias("position"),
                        "experiment_id", "experiment_name", "model_name", "batch_group_size",
                        "micro_f1", "macro_f1")


def latest_experiments_job(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The most recently run experiments' scorecards, newest first."""
    return reports.latest_experiments(scorecards(spark, tables_dir), n)


# --------------------------------------------------------------- checks

def check_unique_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients with more than one ground-truth row."""
    return checks.check_unique(read_expected_codes(spark, tables_dir))


def conflicting_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches delivered more than once."""
    return diagnostics.conflicting_batches(read_patient_batches(spark, tables_dir))


def late_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches that arrived after an experiment answered their patient."""
    return diagnostics.late_batches(read_patient_batches(spark, tables_dir),
                                    _latest(spark, tables_dir),
                                    read_experiments(spark, tables_dir))


def truth_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How batches and ground truth cover each other."""
    return diagnostics.truth_coverage(read_patient_batches(spark, tables_dir),
                                      read_expected_codes(spark, tables_dir))


# --------------------------------------------------------------- reports

def events_preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged batches with a text preview."""
    return reports.events_preview(prepare.stage_events(read_patient_batches(spark, tables_dir)))


def ground_truth_listing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ground truth as it was typed."""
    return reports.ground_truth_listing(
        prepare.stage_ground_truth(read_expected_codes(spark, tables_dir)))


def extraction_overview_job(spark: SparkSession, tables_dir: str,
                            experiment_id: str = DEFAULT_REPORT_EXPERIMENT) -> DataFrame:
    """One experiment's results with a summary preview."""
    results = replies.extraction_results(_decoded(spark, tables_dir, experiment_id),
                                         read_experiments(spark, tables_dir))
    return reports.extraction_overview(results)


def code_details_job(spark: SparkSession, tables_dir: str,
                     experiment_id: str = DEFAULT_REPORT_EXPERIMENT) -> DataFrame:
    """One experiment's code mentions with a justification preview."""
    return reports.code_details(_codes(spark, tables_dir, experiment_id))


def top_codes_job(spark: SparkSession, tables_dir: str,
                  experiment_id: str = DEFAULT_REPORT_EXPERIMENT, k: int = 10) -> DataFrame:
    """The most mentioned raw codes of one experiment."""
    return reports.top_codes(_codes(spark, tables_dir, experiment_id), k)


def response_sample_job(spark: SparkSession, tables_dir: str,
                        experiment_id: str = DEFAULT_REPORT_EXPERIMENT, n: int = 5) -> DataFrame:
    """Code JSON and summary of the first results of one experiment."""
    results = replies.extraction_results(_decoded(spark, tables_dir, experiment_id),
                                         read_experiments(spark, tables_dir))
    return reports.response_sample(results, n)


def record_ranking_job(spark: SparkSession, tables_dir: str,
                       experiment_id: str = DEFAULT_REPORT_EXPERIMENT) -> DataFrame:
    """One experiment's records ranked by F1."""
    return reports.record_ranking(_metrics(spark, tables_dir, experiment_id))


def best_and_worst_job(spark: SparkSession, tables_dir: str,
                       experiment_id: str = DEFAULT_REPORT_EXPERIMENT) -> DataFrame:
    """The best and the worst record of one experiment."""
    return reports.best_and_worst(_metrics(spark, tables_dir, experiment_id))


def latest_two_experiments(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """The two most recently run experiments that have logged requests,
    older first (a distinct over the log's experiment ids, a handful of
    rows)."""
    logged = read_model_replies(spark, tables_dir).select("experiment_id").distinct()
    runs = logged.join(read_experiments(spark, tables_dir)
                      .select("experiment_id", "created_at"), on="experiment_id", how="inner")
    rows = runs.orderBy(F.desc("created_at"), F.desc("experiment_id")).limit(2).collect()
    if len(rows) < 2:
        raise ValueError("fewer than two experiments have logged requests")
    return rows[1].experiment_id, rows[0].experiment_id


def experiment_pairs_job(spark: SparkSession, tables_dir: str, experiment_a: str | None = None,
                         experiment_b: str | None = None) -> DataFrame:
    """Per-patient F1 of two experiments side by side; by default the two
    most recently run experiments with logged requests."""
    if experiment_a is None or experiment_b is None:
        experiment_a, experiment_b = latest_two_experiments(spark, tables_dir)
    return reports.experiment_pairs(_metrics(spark, tables_dir), experiment_a, experiment_b)


def code_comparison_job(spark: SparkSession, tables_dir: str,
                        experiment_id: str = DEFAULT_REPORT_EXPERIMENT) -> DataFrame:
    """Extracted against expected codes per record of one experiment."""
    return reports.code_comparison(_matches(spark, tables_dir, experiment_id))


# --------------------------------------------------------------- result tables

def output_table_row_counts_job(spark: SparkSession, tables_dir: str,
                                experiment_id: str = DEFAULT_REPORT_EXPERIMENT) -> DataFrame:
    """Row count of each result table after replaying one experiment."""
    store = _store(spark, "row_counts")
    replay(spark, tables_dir, [experiment_id], store)
    return store.row_counts(RESULT_TABLES)


def reset_outputs_job(spark: SparkSession, tables_dir: str,
                      experiment_id: str = DEFAULT_REPORT_EXPERIMENT) -> DataFrame:
    """Replay one experiment, drop its six result tables, and report which
    tables are present: the sources with their row counts, the results
    absent."""
    store = _store(spark, "reset")
    replay(spark, tables_dir, [experiment_id], store)
    store.reset()
    present = [read_source(spark, tables_dir, n).agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(n).alias("table_name"), F.lit(True).alias("present"),
                       F.col("row_count").cast("long"))
               for n in SOURCE_TABLES]
    counted = reduce(DataFrame.unionByName, present)
    absent = [n for n in RESULT_TABLES if not store.exists(n)]
    still = [n for n in RESULT_TABLES if store.exists(n)]
    rows = counted
    if absent:
        rows = rows.unionByName(spark.createDataFrame(
            [(n, False, None) for n in absent], "table_name string, present boolean, row_count bigint"))
    if still:
        rows = rows.unionByName(store.row_counts(still).select(
            "table_name", F.lit(True).alias("present"), "row_count"))
    return rows



# --------------------------------------------------------------- streaming

def stream_stage_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the batch table as a stream into a new staged table (with its
    own checkpoint) and return the staged table."""
    out = scratch_path(spark, "staged-stream")
    streams.stream_stage_batches(spark, f"{tables_dir}/patient_batches.parquet",
                                 f"{out}/table", f"{out}/checkpoint")
    return streams.staged_table(spark, f"{out}/table")


def stream_extracted_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten the request log as a stream and return the current codes."""
    out = scratch_path(spark, "codes-stream")
    streams.stream_extracted_codes(spark, f"{tables_dir}/model_replies.parquet",
                                   f"{out}/table", f"{out}/checkpoint")
    return streams.current_codes(spark, f"{out}/table")
