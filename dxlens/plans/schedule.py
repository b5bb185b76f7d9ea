"""The extraction as a scheduled job: each run covers all batches delivered so far,
but asks the model only for requests that no stored answer fits.

Under one lasting folder lie the answers (see :mod:`dxlens.plans.incremental`), the
result tables of the latest run, and a log of the requests that every run had.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dxlens.config import Experiment
from dxlens.operators import inference, prepare
from dxlens.plans import incremental
from dxlens.plans.pipeline import ANSWERS, GROUP, Answer, RunOptions, run_experiments
from dxlens.session import stored
from dxlens.sources.results import ResultStore

_LOG = "run_at timestamp, request_hash string, chars long"


def remembered_answers(spark: SparkSession, exp: Experiment, client: Callable[[], inference.ChatBackend],
                       answers: str, tasks: int = inference.CALLING_TASKS, on_error: str = "null") -> Answer:
    """An answer step that keeps a model's answers in the folder ``answers`` and
    sends only requests without one.  Equal requests are sent once."""
    def answer(groups: DataFrame) -> DataFrame:
        prompts = prepare.build_prompts(groups, exp.model_name, exp.max_tokens, exp.temperature).withColumn(
            "request_hash", incremental.request_hash())
        known = incremental.stored_answers(spark, answers)
        todo = stored(prompts.join(known.select("request_hash"), "request_hash", "left_anti").dropDuplicates(
            ["request_hash"]), "pending-requests")
        if todo.take(1):
            incremental.send(spark, todo, client, answers, tasks, on_error)
        newest = incremental.stored_answers(spark, answers).groupBy("request_hash").agg(
            F.max(F.struct("answered_at", "llm_raw_response")).alias("a")).select("request_hash", "a.*")
        return prompts.select(*GROUP, "chunk_index", "request_hash", F.char_length("combined_clinical_text").cast(
            "long").alias("chars")).join(newest, "request_hash", "left")
    return answer


def scheduled_run(spark: SparkSession, batches: DataFrame, truth: DataFrame, exp: Experiment,
                  client: Callable[[], inference.ChatBackend], root: str,
                  tasks: int = inference.CALLING_TASKS, on_error: str = "null") -> dict[str, DataFrame]:
    """Run ``exp`` over the batches delivered before ``exp.run_at`` and return the six
    result tables, which hold answers to current requests only.

    A run that stopped is repeated with the same ``run_at``; what the model has
    answered by then is not asked again.
    """
    store = ResultStore(spark, f"{root}/results")
    tables = run_experiments(spark, batches, truth, [exp], remembered_answers(
        spark, exp, client, f"{root}/answers", tasks, on_error), store, RunOptions(cutoff_at_run=True))
    requests = store.read(ANSWERS).select("request_hash", "chars").distinct()
    # A row without a request stands for the run itself.
    run = spark.createDataFrame([(exp.run_at, None, 0)], _LOG)
    requests.select(F.lit(exp.run_at).cast("timestamp").alias("run_at"), "request_hash", "chars").union(run).coalesce(
        1).write.mode("append").parquet(f"{root}/requests")
    return tables


def schedule_report(spark: SparkSession, root: str) -> DataFrame:
    """What every run under ``root`` had to ask.

    ``requests`` of a run are ``sent`` when no earlier run had them, else
    ``reused``; ``retired`` ones were in the run before only.  ``sent_tokens``
    estimates the text sent.
    """
    log = spark.read.schema(_LOG).parquet(f"{root}/requests").distinct()
    # One row per run.
    runs = log.select("run_at").distinct().withColumn("next_run", F.lead("run_at").over(Window.orderBy("run_at")))
    asked = log.where("request_hash is not null")
    first = asked.groupBy("request_hash").agg(F.min("run_at").alias("first_run"))
    is_new = F.col("run_at") == F.col("first_run")
    counts = asked.join(first, "request_hash").groupBy("run_at").agg(
        F.count("*").alias("requests"), F.count_if(is_new).alias("sent"),
        (F.sum(F.when(is_new, F.col("chars")).otherwise(0)) / 4.0).alias("sent_tokens"))
    retired = asked.join(runs, "run_at").select("request_hash", F.col("next_run").alias("run_at")).join(
        asked.select("request_hash", "run_at"), ["request_hash", "run_at"], "left_anti").groupBy("run_at").agg(
        F.count("*").alias("retired"))
    return runs.select("run_at").join(counts, "run_at", "left").join(retired, "run_at", "left").na.fill(0).select(
        "run_at", "requests", "sent", (F.col("requests") - F.col("sent")).alias("reused"), "retired", "sent_tokens")
