"""Continuous staging of delivered batches and flattening of logged replies.

Both read Parquet files as they land in a folder, with declared schemas,
and keep their progress in a checkpoint folder, so a restarted query picks
up where it stopped: no file is processed twice, none is skipped.

Flattening has one twist: a later successful attempt supersedes an earlier
reply of the same group, which an append-only sink cannot express.  The
stream therefore appends, per micro-batch, the de-duplicated ``ok`` replies
(one small index row each) and their code rows, each tagged with the
request id; :func:`current_codes` resolves the winning reply per group
when the table is read.  Repeated log lines are dropped by a streaming
de-duplication on the request id, whose state lives in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dxlens.operators import prepare, replies
from dxlens.sources import schemas

CODE_COLUMNS = ("experiment_id", "patient_id", "batch_group_range", "icd10_code",
                "icd10_code_normalized", "justification", "evidence_count", "code_index")


def _file_stream(spark: SparkSession, source: str, schema) -> DataFrame:
    """Stream the Parquet files of ``source``: a folder of files, or a
    single file (then its folder is watched for that file name)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return reader.option("pathGlobFilter", path.getName()).parquet(str(path.getParent()))
    return reader.parquet(source)


def stream_stage_batches(spark: SparkSession, source: str, sink: str,
                         checkpoint: str, run_once: bool = True):
    """Stage batch files from ``source`` (a folder of ``patient_batches``
    Parquet files, or one file) into the Parquet table at ``sink``.  With
    ``run_once`` it processes what is there and stops (``availableNow``);
    otherwise it keeps running."""
    staged = prepare.stage_events(_file_stream(spark, source, schemas.PATIENT_BATCHES))
    writer = (staged.writeStream.format("parquet").outputMode("append")
                    .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if run_once else writer
    query = writer.start(sink)
    if run_once:
        query.awaitTermination()
    return query


def _flatten_batch(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = replies.decode_replies(batch.select(
            *replies.GROUP_KEY, "request_id", "attempt", "requested_at", "llm_raw_response"))
        decoded = decoded.persist()
        index = decoded.select(*replies.GROUP_KEY, "request_id", "attempt")
        index.write.mode("overwrite").parquet(f"{sink}/replies/batch_id={batch_id}")
        results = replies.with_results(decoded).withColumnRenamed("member_id", "patient_id")
        codes = replies.explode_codes(
            results, keep=("experiment_id", "patient_id", "batch_group_range", "request_id"))
        codes.write.mode("overwrite").parquet(f"{sink}/codes/batch_id={batch_id}")
        decoded.unpersist()
    return write


def stream_extracted_codes(spark: SparkSession, source: str, sink: str,
                           checkpoint: str, run_once: bool = True):
    """Flatten request-log files from ``source`` (a folder of
    ``model_replies`` Parquet files, or one file) into code rows under
    ``sink``; read the result with :func:`current_codes`.

    Each micro-batch writes to folders named by its batch id, replacing
    them if the batch is replayed after a failure, so output is written
    exactly once per batch.
    """
    log = _file_stream(spark, source, schemas.MODEL_REPLIES)
    ok = log.where(F.col("status") == F.lit("ok")).dropDuplicates(["request_id"])
    writer = (ok.writeStream.foreachBatch(_flatten_batch(sink))
                .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if run_once else writer
    query = writer.start()
    if run_once:
        query.awaitTermination()
    return query


def current_codes(spark: SparkSession, sink: str) -> DataFrame:
    """Code rows of the winning reply of each group: the highest attempt,
    ties by the highest request id."""
    index = spark.read.parquet(f"{sink}/replies").drop("batch_id")
    best = index.groupBy(*replies.GROUP_KEY).agg(
        F.max(F.struct("attempt", "request_id")).alias("b")) \
        .select(F.col("experiment_id"), F.col("member_id").alias("patient_id"),
                "batch_group_range", F.col("b.request_id").alias("request_id"))
    codes = spark.read.parquet(f"{sink}/codes").drop("batch_id")
    key = ["experiment_id", "patient_id", "batch_group_range", "request_id"]
    return codes.join(best, on=key, how="left_semi").select(*CODE_COLUMNS)


def staged_table(spark: SparkSession, sink: str) -> DataFrame:
    """The staged batch table written by :func:`stream_stage_batches`."""
    return spark.read.schema(_STAGED).parquet(sink)


_STAGED = ("patient_id string, batch_number bigint, clinical_text string, "
           "min_event_date date, max_event_date date, text_length bigint, "
           "estimated_tokens double")
