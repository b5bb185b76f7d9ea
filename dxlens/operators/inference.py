"""Getting replies for request groups.

* :func:`complete` sends each prompt to a chat model through a pluggable
  backend, one call per row, from ``mapInArrow`` tasks.  It is the only
  Python step of a run; its output must be written before anything reads
  it twice (see ``plans.pipeline``), so that no group is asked twice.
* :func:`explicit_code_replies` is a model-free answer: the codes written
  literally in the text, built with Spark expressions in the reply shape a
  model returns, so the rest of the job cannot tell the difference.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dxlens.functions.codes import explicit_codes
from dxlens.operators.ordering import ordered_offsets
from dxlens.operators.replies import derived_fence

REPLY_SCHEMA = "patient_id string, batch_group_range string, llm_raw_response string, error string"
# Tasks that call the model side by side, each with a few calls at a time.
CALLING_TASKS = 16


class ChatBackend:
    """Interface of a chat-completion client.

    ``complete`` takes the model name, the messages (``role``/``content``
    dicts) and the generation options, and returns the raw response text.
    Implementations must be picklable factories' products: ``complete``
    receives a zero-argument factory and builds one client per task.
    """

    def complete(self, model: str, messages: list[dict], options: dict) -> str:
        raise NotImplementedError


def complete(prompts: DataFrame, backend_factory: Callable[[], ChatBackend],
             on_error: str = "fail", partitions: int | None = CALLING_TASKS,
             concurrency: int = 4, carry=()) -> DataFrame:
    """One chat completion per prompt row.

    ``prompts`` has ``patient_id, batch_group_range, system_content,
    user_content, model, max_tokens, temperature``.  Rows with a NULL user
    message are not sent and get a NULL response.  ``on_error="null"``
    turns a failed call into a NULL response, with the reason in ``error``,
    instead of failing the job.
    ``partitions`` sets how many tasks call the model at once (model
    latency, not bytes, decides this, so it is not left to AQE).  ``carry``
    names narrow columns passed through to the output unchanged.
    """
    if on_error not in ("fail", "null"):
        raise ValueError("on_error must be 'fail' or 'null'")
    cols = ["patient_id", "batch_group_range", "system_content", "user_content", "model",
            "max_tokens", "temperature"]
    carry = list(carry)
    narrow = prompts.select(*cols, *carry)
    schema = REPLY_SCHEMA + "".join(
        f", {c} {prompts.schema[c].dataType.simpleString()}" for c in carry)
    if partitions:
        narrow = narrow.repartition(partitions)

    def call_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = backend_factory()

        def one(batch: pa.RecordBatch, i: int) -> tuple[str | None, str | None]:
            # A row's texts are read when its call begins, so only open calls hold copies.
            row = {c: batch[c][i].as_py() for c in cols[2:]}
            if row["user_content"] is None:
                return None, "no user message"
            messages = [{"role": "system", "content": row["system_content"]},
                        {"role": "user", "content": row["user_content"]}]
            options = {"max_tokens": int(row["max_tokens"]), "temperature": float(row["temperature"])}
            try:
                return client.complete(row["model"], messages, options), None
            except Exception as e:
                if on_error == "null":
                    return None, f"{type(e).__name__}: {e}"
                raise

        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            for batch in batches:
                if not batch.num_rows:
                    continue
                answers = list(pool.map(partial(one, batch), range(batch.num_rows)))
                yield pa.RecordBatch.from_arrays(
                    [batch["patient_id"], batch["batch_group_range"],
                     *(pa.array(values, pa.string()) for values in zip(*answers)), *(batch[c] for c in carry)],
                    ["patient_id", "batch_group_range", "llm_raw_response", "error", *carry])
                # Let go of this batch before the next one is read.
                del batch, answers

    return narrow.mapInArrow(call_partition, schema)


def _batch_order():
    return [F.col("batch_number").asc_nulls_last(), F.col("clinical_text").asc_nulls_last()]


def extract_explicit_codes(staged: DataFrame) -> DataFrame:
    """Every literal code in each patient's joined text, with its 0-based
    position in that text.

    A code cannot span the batch separator, so matching each batch on its
    own gives the same matches as matching the joined text.  Positions are
    the batch's offset (matches in earlier batches, by the skew-safe
    :func:`ordered_offsets`) plus the position inside the batch.
    """
    m = derived_fence(staged.where(F.col("clinical_text").isNotNull())
                      .select("patient_id", "batch_number", "clinical_text",
                              explicit_codes(F.col("clinical_text")).alias("_codes"))) \
        .where(F.size("_codes") > 0)
    ranked = ordered_offsets(m, ["patient_id"], "batch_number", _batch_order(),
                             weight=F.size("_codes"), name="_first")
    return ranked.select("patient_id", "_first", F.posexplode("_codes").alias("_i", "code")) \
                 .select("patient_id", (F.col("_first") + F.col("_i")).alias("code_index"), "code")


def explicit_code_replies(groups: DataFrame, staged: DataFrame) -> DataFrame:
    """Replies in the model's response shape for whole-history groups:
    the distinct literal codes of each patient, sorted."""
    matched = derived_fence(staged.where(F.col("clinical_text").isNotNull())
                            .select("patient_id", explicit_codes(F.col("clinical_text"))
                                    .alias("_codes")))
    found = (matched.select("patient_id", F.explode("_codes").alias("code"))
                    .groupBy("patient_id").agg(F.array_sort(F.collect_set("code")).alias("codes")))
    g = groups.select("patient_id", "batch_group_range").join(found, "patient_id", "left")
    items = F.transform(F.coalesce("codes", F.array().cast("array<string>")), lambda c: F.struct(
        c.alias("code"), F.lit("Written in the record.").alias("justification"),
        F.array().cast("array<struct<evidence_id:string,source_type:string,date:string>>")
         .alias("evidence")))
    payload = F.to_json(F.struct(
        F.col("patient_id"), F.col("batch_group_range"), items.alias("icd10_codes"),
        F.concat(F.size(items).cast("string"), F.lit(" code(s) written in the record."))
         .alias("batch_group_summary")))
    envelope = F.to_json(F.struct(F.array(F.struct(payload.alias("messages"))).alias("choices")))
    return g.select("patient_id", "batch_group_range", envelope.alias("llm_raw_response"))
