"""The model-call step with test doubles as the backend."""

import time
import tracemalloc

import pytest
from pyspark.sql import functions as F

from dxlens.operators import inference


class EchoBackend(inference.ChatBackend):
    """Made-up backend: answers with the model name and message count."""

    def complete(self, model, messages, options):
        return f"{model}:{len(messages)}:{options['max_tokens']}"


class MemoryBackend(inference.ChatBackend):
    """Made-up backend: answers with the bytes that Python objects take during the call."""

    def __init__(self):
        tracemalloc.start()

    def __del__(self):
        tracemalloc.stop()

    def complete(self, model, messages, options):
        time.sleep(0.01)
        return str(tracemalloc.get_traced_memory()[0])


class FailingBackend(inference.ChatBackend):
    """Made-up backend that fails for one patient."""

    def complete(self, model, messages, options):
        if "PATIENT ID: bad" in messages[1]["content"]:
            raise RuntimeError("service unavailable")
        return "ok"


def test_waiting_prompts_are_not_copied(spark):
    texts = spark.range(200).select(
        F.col("id").cast("string").alias("patient_id"), F.lit("1-1").alias("batch_group_range"),
        F.lit("Reply.").alias("system_content"), F.concat(F.lit("😀"), F.col("id"), F.repeat(F.lit("a"), 50_000)).alias("user_content"),
        F.lit("m1").alias("model"), F.lit(100).cast("long").alias("max_tokens"), F.lit(0.0).alias("temperature"))
    held = [int(r.llm_raw_response) for r in inference.complete(texts, MemoryBackend, partitions=1).collect()]
    assert len(held) == 200
    # The texts take 10 MB as they arrive and 40 MB more as Python strings.
    assert max(held) < 20_000_000
