"""Every column of the reports against a plain restatement, over made-up rows."""

import datetime as dt

import pytest

from dxlens.operators import reports
from dxlens.plans import jobs
from dxlens.sources.tables import read_experiments, read_patient_batches
from tests.conftest import data_dir
from tests.test_plans import executed

LONG = "s" * 149 + "µ₂" + "x" * 80


@pytest.fixture(scope="module")
def results(spark):
    rows = [("b", "1-8", 2, LONG, "m1", '[{"code": "I10"}, {"code": "I11"}]'), ("a", "9-9", 0, None, "m1", None),
            ("a", "1-8", None, "short", None, "[]"), ("a", "10-12", 1, "", "m2", "[1]")]
    return spark.createDataFrame(rows, "patient_id string, batch_group_range string, num_codes_extracted long, "
                                       "batch_group_summary string, model_used string, icd10_codes_json string"), rows


def test_extraction_overview(results):
    table, rows = results
    expected = [(p, r, n, None if s is None else s[:150] + "...", m) for p, r, n, s, m, _ in sorted(rows, key=lambda x: x[:2])]
    assert list(map(tuple, reports.extraction_overview(table).collect())) == expected


def test_response_sample(results):
    table, rows = results
    expected = [(p, r, codes, s) for p, r, _, s, _, codes in sorted(rows, key=lambda x: x[:2])]
    assert list(map(tuple, reports.response_sample(table, 3).collect())) == expected[:3]


def test_code_details(spark):
    rows = [("a", "I10", LONG, 2, "1-8", 1), ("a", "I11", None, None, "1-8", None), ("a", "E11.9", "why", 0, "1-8", 0),
            ("B", "x", "", 1, "2-2", 0)]
    table = spark.createDataFrame(rows, "patient_id string, icd10_code string, justification string, "
                                        "evidence_count long, batch_group_range string, code_index long")
    expected = [(p, c, j and j[:200], e, r, i) for p, c, j, e, r, i in sorted(
        rows, key=lambda x: (x[0], x[5] is None, x[5] or 0))]
    assert list(map(tuple, reports.code_details(table).collect())) == expected


def test_latest_experiments(spark):
    columns = ["experiment_id", "experiment_name", "evaluated_at", "total_records", "total_extracted_codes",
               "total_expected_codes", "total_true_positives", "micro_precision", "micro_recall", "micro_f1"]
    rows = [(f"e{i}", f"name {i}", dt.datetime(2026, 1, 1 + i // 2), i, 2 * i, 3, 1, .5, .25, i / 10, "other")
            for i in range(6)]
    found = reports.latest_experiments(spark.createDataFrame(rows, [*columns, "more"]), 3)
    assert found.columns == columns
    # Newest first, equal times by id.
    assert list(map(tuple, found.collect())) == [rows[i][:10] for i in (4, 5, 2)]


def test_best_and_worst(spark):
    columns = ["patient_id", "expected_codes", "condition_notes", "num_extracted", "num_expected", "true_positives",
               "false_positives", "false_negatives", "precision_score", "recall_score", "f1_score"]
    kinds = ", ".join(f"{c} {'string' if i < 3 else 'long' if i < 8 else 'double'}" for i, c in enumerate(columns))
    rows = [("b", None, "n", 1, 1, 1, 0, 0, 1.0, 1.0, 1.0), ("a", "x", None, 2, 2, 2, 0, 0, 1.0, 1.0, 1.0),
            ("a", None, "n", 3, 3, 3, 0, 0, 1.0, 1.0, 1.0), ("c", "x", "z", 4, 4, 0, 4, 4, 0.0, 0.0, 0.0),
            ("c", None, "zz", 5, 5, 0, 5, 5, 0.0, 0.0, 0.0), ("d", "x", "y", 6, 7, 1, 5, 6, .1667, .125, .1436)]
    ranked = sorted(rows, key=lambda r: (-r[10], r[0], r[1] is not None, r[1] or "", r[2] is not None, r[2] or ""))
    found = reports.best_and_worst(spark.createDataFrame(rows, kinds)).collect()
    assert found[0].asDict().keys() == {"label", "patient_id", *columns[3:8], "precision", "recall", "f1"}
    assert [(r.label, r.patient_id, r.num_extracted, r.num_expected, r.true_positives, r.false_positives,
             r.false_negatives, r.precision, r.recall, r.f1) for r in found] == [
        (label, r[0], *r[3:8], *[round(x, 2) for x in r[8:]]) for label, r in (("best", ranked[0]), ("worst", ranked[-1]))]
    assert reports.best_and_worst(spark.createDataFrame([], kinds)).collect() == []


@pytest.mark.parametrize("job", [jobs.best_and_worst_job, jobs.check_not_null_job])
def test_log_is_decoded_once(spark, job):
    # One parse of the envelope and one of the payload.
    assert executed(job(spark, data_dir("sf0.001"))).count("parseJson") == 2


def test_run_log(spark):
    folder = data_dir("sf0.001")
    (row,) = jobs.run_log_job(spark, folder, "exp_chunk8_small").collect()
    (e,) = read_experiments(spark, folder).where("experiment_id = 'exp_chunk8_small'").collect()
    assert (row.experiment_id, row.experiment_name, row.model_name) == (e.experiment_id, e.experiment_name, e.model_name)
    assert row.num_patients_processed == read_patient_batches(spark, folder).count() and row.run_timestamp is not None
