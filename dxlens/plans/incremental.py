"""Reruns that ask the model only what has no stored answer yet.

Answers are kept in a folder that outlasts the session.  Every task that calls
the model adds its answers when it ends, so a run that stops half way keeps what
it got and the next one sends only the rest.  Failed calls are stored with their
reason and sent again next time.  Answers to groups that no longer exist (late
batches changed their range) are ignored, not deleted.

Each answer carries ``request_hash``, a SHA-256 of the model, the generation
options and both messages.  With ``match_content=True`` a group whose request
changed (a re-sent batch with new text inside the same range, a new prompt
wording or model) is pending again even though its key has an answer.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dxlens.config import Experiment
from dxlens.operators import inference, prepare
from dxlens.session import stored

KEY = ["experiment_id", "patient_id", "batch_group_range"]
STORE_SCHEMA = ("experiment_id string, patient_id string, batch_group_range string, "
                "llm_raw_response string, answered_at timestamp, run_id string, "
                "request_hash string, error string")


def request_hash() -> F.Column:
    """SHA-256 of everything that defines a request."""
    return F.sha2(F.concat_ws("\u001f", F.col("model"), F.col("max_tokens").cast("string"),
                              F.col("temperature").cast("string"), F.col("system_content"),
                              F.col("user_content")), 256)


def current_groups(batches: DataFrame, exp: Experiment, text: bool = True) -> DataFrame:
    """The experiment's groups over all delivered batches, late ones included."""
    staged = prepare.stage_events(batches)
    return (prepare.experiment_groups(staged, exp.batch_group_size, text=text)
            .where(F.col("batch_group_range").isNotNull())
            .withColumn("experiment_id", F.lit(exp.experiment_id)))


def current_requests(batches: DataFrame, exp: Experiment) -> DataFrame:
    """The chat requests of :func:`current_groups` with their ``request_hash``."""
    return prepare.build_prompts(current_groups(batches, exp), exp.model_name, exp.max_tokens,
                                 exp.temperature).withColumn("request_hash", request_hash())


def _stored_calls(spark: SparkSession, store: str) -> DataFrame:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(store)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return spark.createDataFrame([], STORE_SCHEMA)
    return spark.read.schema(STORE_SCHEMA).parquet(store)


def stored_answers(spark: SparkSession, store: str) -> DataFrame:
    """All answers in the store (empty when nothing is stored yet)."""
    return _stored_calls(spark, store).where("llm_raw_response is not null")


def failed_calls(spark: SparkSession, store: str) -> DataFrame:
    """``run_id, error, calls``: how many calls of each run failed, and why."""
    return _stored_calls(spark, store).where("llm_raw_response is null").groupBy("run_id", "error").agg(
        F.count("*").alias("calls"))


def log_answers(log: DataFrame, experiment_id: str) -> DataFrame:
    """Successful answers of an existing request log, in the shape of the answer store."""
    return (log.where((F.col("experiment_id") == F.lit(experiment_id))
                      & (F.col("status") == F.lit("ok")))
               .select("experiment_id", F.col("member_id").alias("patient_id"),
                       "batch_group_range", "llm_raw_response",
                       F.col("requested_at").alias("answered_at"),
                       F.lit("request-log").alias("run_id"),
                       F.lit(None).cast("string").alias("request_hash"),
                       F.lit(None).cast("string").alias("error")))


def pending(groups: DataFrame, answered: DataFrame, match_content: bool = False) -> DataFrame:
    """Groups with no stored answer for exactly their key (and, with
    ``match_content``, for their ``request_hash`` too)."""
    on = KEY + (["request_hash"] if match_content else [])
    return groups.join(answered.select(*on), on=on, how="left_anti")


def send(spark: SparkSession, requests: DataFrame, client: Callable[[], inference.ChatBackend], store: str,
         tasks: int = inference.CALLING_TASKS, on_error: str = "null") -> str:
    """Ask the model each of ``requests`` once and add its answers to ``store``;
    returns the id of this run.  ``tasks`` of them are open at a time, and each is
    stored when it ends."""
    run_id = uuid.uuid4().hex
    replies = inference.complete(requests, client, on_error=on_error, partitions=tasks,
                                 carry=("experiment_id", "request_hash"))
    replies.select(*KEY, "llm_raw_response", F.current_timestamp().alias("answered_at"),
                   F.lit(run_id).alias("run_id"), "request_hash", "error").write.mode("append").option(
        # Files appear when their task ends, not when the whole job does.
        "mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(store)
    return run_id


def incremental_run(spark: SparkSession, batches: DataFrame, exp: Experiment,
                    client: Callable[[], inference.ChatBackend], store: str,
                    earlier: DataFrame | None = None, tasks: int = inference.CALLING_TASKS,
                    match_content: bool = False, on_error: str = "null") -> DataFrame:
    """Send the pending groups of ``exp`` to the model and add the answers
    to the store at ``store``.

    ``earlier`` adds answers kept elsewhere (for example the request log
    in :func:`log_answers` shape).  Returns the answers that this run got,
    read back from storage: an unchanged rerun writes and returns nothing.
    """
    answered = stored_answers(spark, store)
    if earlier is not None:
        answered = answered.unionByName(earlier)
    if not match_content:
        # Only patients with a pending group need their text joined.
        waiting = pending(current_groups(batches, exp, text=False), answered)
        batches = batches.join(waiting.select(F.col("patient_id").alias("member_id")).distinct(),
                               "member_id", "left_semi")
    # Written first: the store must not grow while it is read to find what is pending.
    todo = stored(pending(current_requests(batches, exp), answered, match_content), "pending-requests")
    if not todo.take(1):
        return spark.createDataFrame([], STORE_SCHEMA)
    run_id = send(spark, todo, client, store, tasks, on_error)
    return stored_answers(spark, store).where(F.col("run_id") == F.lit(run_id))


def current_answers(spark: SparkSession, batches: DataFrame, exp: Experiment, store: str,
                    earlier: DataFrame | None = None, match_content: bool = False) -> DataFrame:
    """The newest stored answer of every current group of ``exp``; with
    ``match_content``, only answers to exactly the current request count."""
    answered = stored_answers(spark, store)
    if earlier is not None:
        answered = answered.unionByName(earlier)
    on = KEY + (["request_hash"] if match_content else [])
    newest = answered.groupBy(*on).agg(
        F.max(F.struct("answered_at", "run_id", "llm_raw_response")).alias("a")) \
        .select(*on, "a.llm_raw_response", "a.answered_at")
    groups = current_requests(batches, exp) if match_content else current_groups(batches, exp, text=False)
    return newest.join(groups.select(*on), on=on, how="left_semi")
