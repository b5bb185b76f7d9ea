"""Plan shape guards: the costly expressions run once per row, filters and
column choices reach the Parquet scan, and no hot-key window appears."""

from dxlens.plans import jobs
from tests.conftest import data_dir


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_replies_are_parsed_once(spark):
    plan = executed(jobs._metrics(spark, data_dir("sf0.001")))
    # One parse of the envelope and one of the payload.
    assert plan.count("parseJson") == 2


def test_literal_codes_are_matched_without_copies(spark):
    plan = executed(jobs.extract_explicit_codes_job(spark, data_dir("sf0.001")))
    assert plan.count("regexp_extract_all") <= 2


def test_experiment_filter_reaches_the_scan(spark):
    plan = executed(jobs.code_details_job(spark, data_dir("sf0.001"), "exp_chunk8_large"))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert any("EqualTo(experiment_id,exp_chunk8_large)" in s for s in scans)
    assert all("error_message" not in s for s in scans)


def test_chunk_positions_do_not_window_whole_patients(spark):
    plan = executed(jobs.chunk_batches_job(spark, data_dir("sf0.001")))
    windows = [line for line in plan.splitlines() if "Window [" in line and "_bucket" not in line]
    assert windows == []
