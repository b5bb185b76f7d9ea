"""Streaming jobs over files that arrive in two deliveries, with a restart
in between: the final tables equal the batch results, with no row lost or
repeated."""

import os
import tempfile

import pandas as pd
from dxlens.plans import jobs
from dxlens.streaming import jobs as streams
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def split_copy(spark, src_file, folder, parts=2):
    """Write the rows of one table as ``parts`` separate deliveries; returns
    the delivery folders in order."""
    df = spark.read.parquet(src_file)
    halves = df.randomSplit([1.0] * parts, seed=11)
    out = []
    for i, h in enumerate(halves):
        p = os.path.join(folder, f"delivery{i}")
        h.write.parquet(p)
        out.append(p)
    return out


def deliver(src, landing, name, index):
    """Hard-link one delivery's files into the watched folder under unique names."""
    os.makedirs(landing, exist_ok=True)
    for f in sorted(os.listdir(src)):
        if f.endswith(".parquet"):
            os.link(os.path.join(src, f), os.path.join(landing, f"{name}-{index}-{f}"))


def test_code_stream_survives_restart(spark):
    folder = data_dir("odd")
    work = tempfile.mkdtemp(prefix="dxlens-stream-")
    parts = split_copy(spark, f"{folder}/model_replies.parquet", work)
    landing, sink, cp = (os.path.join(work, x) for x in ("landing", "sink", "checkpoint"))
    deliver(parts[0], landing, "model_replies", 0)
    streams.stream_extracted_codes(spark, landing, sink, cp)
    deliver(parts[1], landing, "model_replies", 1)
    streams.stream_extracted_codes(spark, landing, sink, cp)
    got = streams.current_codes(spark, sink).toPandas()
    expected = jobs.explode_codes_job(spark, folder).toPandas()
    assert_same_rows(got, pd.DataFrame(expected)[list(got.columns)])
