"""Merging late replies gives the same tables as scoring all replies at once."""

import pytest

from dxlens.operators import replies
from dxlens.plans import jobs
from tests.conftest import data_dir

SCORES = ["experiment_id", "patient_id", "num_extracted", "num_expected", "true_positives",
          "false_positives", "false_negatives", "precision_score", "recall_score", "f1_score"]


def rows(df):
    return sorted(df.collect(), key=repr)


@pytest.mark.parametrize("tables, arrived_from", [
    ("sf0.001", "2026-08-11 07:00:00"), ("odd", "2026-08-11 07:00:00"), ("sf0.001", "2000-01-01 00:00:00")])
def test_refresh_equals_scoring_everything(spark, tables, arrived_from):
    found = jobs.refresh_result_tables_job(spark, data_dir(tables), arrived_from)
    whole = jobs.record_metrics_job(spark, data_dir(tables)).select(*SCORES)
    assert rows(found.select(*SCORES)) == rows(whole)
    if arrived_from.startswith("2000"):
        assert {r.change for r in found.collect()} == {"new"}
