"""The extraction job: stage, group, answer, parse, flatten, score, store.

One run handles one or more experiments at once.  Each experiment groups
the batches its own way (chunks of N rows, or whole histories), optionally
only those delivered before it ran.  ``answer`` turns the request groups
into raw responses - a live model, recorded replies, or the model-free
literal-code extractor.  A live model's answers are stored before anything
reads them, so that no group is asked twice.  All tables of a run are
switched at once when it ends; a run that stops leaves the former ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dxlens.config import Experiment
from dxlens.operators import evaluate as ev
from dxlens.operators import prepare as prep
from dxlens.operators import replies as rp
from dxlens.session import joins_in_place, stored
from dxlens.sources.results import RESULT_TABLES, ResultStore
from dxlens.sources.tables import publish_view

# Turns request groups (experiment_id, patient_id, batch_group_range, ...)
# into raw responses (experiment_id, patient_id, batch_group_range,
# llm_raw_response).  With ``chunk_index``, an answer belongs to one group
# even where several have the same range.
Answer = Callable[[DataFrame], DataFrame]

GROUP = ("experiment_id", "patient_id", "batch_group_range")
# Which logged request a group's result came from, to rank replies that arrive later.
REPLY_RANKS = "llm_reply_ranks"
RANK = ("attempt", "request_id", "requested_at")
# Answers of a live model as it gave them, with the reason where it gave none.
ANSWERS = "llm_answers"


@dataclass(frozen=True)
class RunOptions:
    """How a run groups and stores.

    ``cutoff_at_run``: group only batches ingested before the experiment's
    ``run_at`` (replays of past experiments).  ``history``: keep the results
    of other experiments in the store.  ``text``: join the clinical text of
    each group, for the model and for ``llm_sp_results``.
    ``recorded_answers``: the answers are a stored log that may be read
    again; answers whose group is not among the current groups are then
    flattened and scored too.
    """

    cutoff_at_run: bool = False
    history: bool = False
    text: bool = True
    recorded_answers: bool = False
    # Keep groups whose batches all lack a number, under the range "all".
    unnumbered: bool = False


def experiment_labels(spark: SparkSession, exps: Sequence[Experiment]) -> DataFrame:
    """The run's experiment settings as a small DataFrame (one row each)."""
    rows = [(e.experiment_id, e.experiment_name, e.model_name, e.run_at) for e in exps]
    return spark.createDataFrame(
        rows, "experiment_id string, experiment_name string, model_name string, run_at timestamp")


def staged_with_ingest(batches: DataFrame) -> DataFrame:
    """Staged batches that keep ``ingested_at`` for per-experiment cutoffs."""
    return prep.stage_events(batches, extra=("ingested_at",))


def request_groups(staged: DataFrame, exps: Sequence[Experiment], options: RunOptions,
                   text: bool = True) -> DataFrame:
    """Request groups of every experiment, tagged with its id, from one pass
    over the batches; groups with a NULL batch range cannot be sent and are
    left out, unless ``options.unnumbered`` names them."""
    specs = [(e.experiment_id, e.batch_group_size, e.run_at if options.cutoff_at_run else None)
             for e in exps]
    groups = prep.experiments_groups(staged, specs, text=text)
    if options.unnumbered:
        return groups.withColumn("batch_group_range", F.coalesce("batch_group_range", F.lit("all")))
    return groups.where(F.col("batch_group_range").isNotNull())


def result_rows(answered: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of ``llm_sp_results`` from raw responses with their group's columns;
    dates and text are NULL where ``answered`` lacks them."""
    decoded = rp.with_results(rp.decode_replies(answered))

    def known(name: str, kind: str):
        return F.col(name) if name in answered.columns else F.lit(None).cast(kind)

    return decoded.join(labels, "experiment_id", "left").select(
        "experiment_id", "experiment_name", "patient_id", "batch_group_range",
        known("min_date", "date").alias("min_date"), known("max_date", "date").alias("max_date"),
        known("combined_clinical_text", "string").alias("clinical_text"),
        F.col("response_text").alias("llm_response"),
        F.to_json("codes").alias("icd10_codes_json"),
        "batch_group_summary", "num_codes_extracted",
        F.col("model_name").alias("model_used"),
        F.col("run_at").alias("extracted_at"),
    )


def once_per_range(results: DataFrame) -> DataFrame:
    """Groups with an equal range share one recorded reply, whose codes count once."""
    dates = {"min_date": F.min, "max_date": F.max}
    return results.groupBy(*GROUP).agg(*[
        dates.get(c, F.first)(c).alias(c) for c in results.columns if c not in (*GROUP, "clinical_text")])


def code_rows(results: DataFrame) -> DataFrame:
    """Rows of ``llm_extracted_codes`` from rows of ``llm_sp_results``."""
    keep = ["experiment_id", "experiment_name", "patient_id", "batch_group_range", "min_date",
            "max_date", "batch_group_summary", "model_used", "extracted_at"]
    parsed = results.withColumn("codes", F.try_parse_json("icd10_codes_json"))
    return rp.explode_codes(parsed, "codes", keep=keep, evidence_json=True)


def summary_rows(metrics: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of ``eval_experiment_summary`` from record scores."""
    named = ev.experiment_summary(metrics).join(
        labels.select("experiment_id", "experiment_name", F.col("run_at").alias("evaluated_at")),
        "experiment_id", "left")
    return named.select("experiment_id", "experiment_name", *ev.SUMMARY_COLUMNS[1:], "evaluated_at")


def run_experiments(
    spark: SparkSession,
    batches: DataFrame,
    truth: DataFrame,
    exps: Sequence[Experiment],
    answer: Answer,
    store: ResultStore,
    options: RunOptions = RunOptions(),
) -> dict[str, DataFrame]:
    """Run the whole job for ``exps`` and return the six stored tables."""
    if not exps:
        raise ValueError("no experiment to run")
    labels = experiment_labels(spark, exps)
    staged = staged_with_ingest(batches)
    publish_view(staged.drop("ingested_at"), "stg_batched_events")
    truth_staged = publish_view(prep.stage_ground_truth(truth), "stg_ground_truth")
    ids = [e.experiment_id for e in exps]
    tables: dict[str, DataFrame] = {}

    with store.change() as change:
        if not options.history:
            for name in (*RESULT_TABLES, REPLY_RANKS, ANSWERS):
                change.drop(name)

        def keep(rows: DataFrame, name: str) -> DataFrame:
            tables[name] = change.write(rows, name, ids)
            return tables[name]

        groups = request_groups(staged, exps, options, text=options.text)
        if not options.recorded_answers:
            groups = stored(groups.drop("place"), "request-groups")
        answers = answer(groups)
        if not options.recorded_answers:
            answers = keep(answers, ANSWERS)
        elif set(RANK) <= set(answers.columns):
            keep(answers.select(*GROUP, *RANK), REPLY_RANKS)
        key = [*GROUP, "chunk_index"] if "chunk_index" in answers.columns else [*GROUP]
        found = answers.select(*key, "llm_raw_response")
        if options.recorded_answers:
            # Replies learn their groups' places from groups without text, so that texts stay where they are.
            places = request_groups(staged, exps, options, text=False)
            key = ["experiment_id", "patient_id", "place", "chunk_index"]
            found = found.join(places.select(*GROUP, "place", "chunk_index"), [*GROUP]).select(*key, "llm_raw_response")
        with joins_in_place(spark):
            results = keep(result_rows(groups.join(found, on=key, how="left"), labels), "llm_sp_results")

        flat = results
        if options.recorded_answers:
            # The stored table holds exactly the current groups, so the anti join
            # reads it instead of building the groups again.
            others = answers.join(results.select(*GROUP), on=[*GROUP], how="left_anti")
            flat = once_per_range(results.unionByName(result_rows(others, labels)))
        codes = keep(code_rows(flat), "llm_extracted_codes")

        total = batches.agg(F.count(F.lit(1)).alias("num_patients_processed"))
        keep(reduce(DataFrame.unionByName, [
            total.select(F.lit(e.experiment_id).alias("experiment_id"),
                         F.lit(e.experiment_name).alias("experiment_name"),
                         F.lit(e.model_name).alias("model_name"),
                         F.lit(e.run_at).cast("timestamp").alias("run_timestamp"),
                         F.col("num_patients_processed").cast("long"))
            for e in exps]), "llm_call_log")

        matches = keep(ev.code_matches(ev.collect_code_sets(codes, labels), truth_staged), "eval_code_matches")
        metrics = keep(ev.record_metrics(matches), "eval_metrics_per_record")
        keep(summary_rows(metrics, labels), "eval_experiment_summary")

    return {name: tables[name] for name in RESULT_TABLES}
