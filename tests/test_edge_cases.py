"""Edge cases of reply parsing, grouping and scoring on small rows built
here.  All rows are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from dxlens.operators import replies

SUMMARY_FIELDS = ("total_records", "total_extracted_codes", "total_expected_codes",
                  "total_true_positives", "total_false_positives", "total_false_negatives",
                  "micro_precision", "micro_recall", "micro_f1", "macro_precision",
                  "macro_recall", "macro_f1", "min_f1", "max_f1", "stddev_f1")


def envelope(payload) -> str:
    text = payload if isinstance(payload, str) else json.dumps(payload)
    return json.dumps({"choices": [{"messages": text}]})


def payload(pid, codes):
    return {"patient_id": pid, "batch_group_range": "1-1",
            "icd10_codes": [c if not isinstance(c, str) else {"code": c, "justification": "j"}
                            for c in codes],
            "batch_group_summary": "s"}


def latest_frame(spark, rows):
    data = [("e1", pid, "1-1", i + 1, 1, dt.datetime(2026, 1, 1), raw)
            for i, (pid, raw) in enumerate(rows)]
    return spark.createDataFrame(
        data, "experiment_id string, member_id string, batch_group_range string, "
              "request_id bigint, attempt bigint, requested_at timestamp, llm_raw_response string")


def truth_frame(spark, rows):
    return spark.createDataFrame(rows, "member_id string, expected_icd10_codes string, notes string")


FIXTURE_B = [
    ("1001", ["E11.9", "I10"]),
    ("1002", ["J44.1", "I10", "R06.02"]),
    ("1003", [" e11.9 ", "E11.9", "i-10"]),
    ("1004", ["I10"]),
    ("1005", []),
    ("1006", None),
    ("1007", ["I10"]),
    ("1008", ["I10"]),
    ("1009", ["I10", "E11.9"]),
    ("1010", ["I10"]),
    ("1011", ["???", "  ", {"code": None}, "I10"]),
    ("1012", ["E119", "I10"]),
    ("1013", ["I10"]),
]
TRUTH_B = [("1001", "E11.9, I10"), ("1002", "J44.1,J96.01"), ("1003", "E11.9,I10"),
           ("1004", "N18.3"), ("1005", "I10"), ("1006", "I10,E11.9"), ("1008", "I10,I10"),
           ("1009", "i10,E11.9"), ("1010", "I10,"), ("1011", "I10"), ("1012", "E11.9,I10"),
           ("1013", None)]
EXPECTED_B = {  # patient: (extracted, expected, tp, fp, fn, p, r, f1)
    "1001": (2, 2, 2, 0, 0, 1.0, 1.0, 1.0),
    "1002": (3, 2, 1, 2, 1, 0.3333, 0.5, 0.4),
    "1003": (2, 2, 2, 0, 0, 1.0, 1.0, 1.0),
    "1004": (1, 1, 0, 1, 1, 0.0, 0.0, 0.0),
    "1007": (1, 0, 0, 1, 0, 0.0, 0.0, 0.0),
    "1008": (1, 2, 1, 0, 1, 1.0, 0.5, 0.6667),
    "1009": (2, 2, 1, 1, 1, 0.5, 0.5, 0.5),
    "1010": (1, 2, 1, 0, 1, 1.0, 0.5, 0.6667),
    "1011": (2, 1, 1, 1, 0, 0.5, 1.0, 0.6667),
    "1012": (2, 2, 1, 1, 1, 0.5, 0.5, 0.5),
    "1013": (1, 0, 0, 1, 0, 0.0, 0.0, 0.0),
}


@pytest.fixture(scope="module")
def fixture_b(spark):
    rows = []
    for pid, codes in FIXTURE_B:
        if codes is None:
            rows.append((pid, envelope(json.dumps(payload(pid, ["I10"]))[:10])))
        else:
            rows.append((pid, envelope(payload(pid, codes))))
    latest = latest_frame(spark, rows)
    truth = truth_frame(spark, [(p, c, "notes") for p, c in TRUTH_B])
    return latest, truth


def decode_one(spark, raw):
    latest = latest_frame(spark, [("1", raw)])
    return replies.with_results(replies.decode_replies(latest)).first()


def test_envelope_shapes_give_the_same_codes(spark):
    body = json.dumps(payload("1", ["I10", "E11.9"]))
    shapes = [
        json.dumps({"choices": [{"messages": body}]}),
        json.dumps({"choices": [{"message": body}]}),
        body,
        json.dumps({"choices": [{"messages": "```json\n" + body + "\n```"}]}),
        json.dumps({"choices": [{"messages": "```\n" + body + "\n```"}]}),
    ]
    for raw in shapes:
        r = decode_one(spark, raw)
        assert r.parsed_ok and r.num_codes_extracted == 2, raw


def test_unusable_replies(spark):
    body = json.dumps(payload("1", ["I10"]))
    cases = {
        "object message": json.dumps({"choices": [{"message": {"content": body}}]}),
        "upper-case tag": json.dumps({"choices": [{"messages": "```JSON\n" + body + "\n```"}]}),
        "prose first": json.dumps({"choices": [{"messages": "Here you go:\n```json\n" + body
                                                 + "\n```"}]}),
        "trailing prose": body + " Hope this helps.",
        "duplicate key": '{"icd10_codes": [], "icd10_codes": []}',
        "trailing comma": '{"icd10_codes": [],}',
        "cut short": body[:25],
    }
    for name, raw in cases.items():
        r = decode_one(spark, raw)
        assert r.num_codes_extracted == 0, name
        if name != "object message":
            assert not r.parsed_ok, name


def test_code_list_shapes(spark):
    mixed = decode_one(spark, json.dumps({"icd10_codes": [{"code": "I10"}, "E11.9"]}))
    assert mixed.num_codes_extracted == 2
    as_null = decode_one(spark, json.dumps({"icd10_codes": None}))
    assert as_null.num_codes_extracted is None and as_null.codes is None
    latest = latest_frame(spark, [("1", json.dumps({"icd10_codes": [{"code": "I10"}, "E11.9"]})),
                                  ("2", json.dumps({"icd10_codes": {"a": {"code": "J45"}}}))])
    rows = replies.explode_codes(replies.with_results(replies.decode_replies(latest))
                                 .withColumnRenamed("member_id", "patient_id")).collect()
    got = sorted((r.patient_id, r.icd10_code, r.code_index, r.evidence_count) for r in rows)
    assert got == [("1", "I10", 0, 0), ("2", "J45", None, 0)]


def test_normalisation_laws(spark):
    df = spark.createDataFrame([("ICD-10: e11.9",), ("???",), ("Ｅ１１.9",), (" i10 ",)], "c string")
    from dxlens.functions.codes import normalize_code
    once = df.select(normalize_code(F.col("c")).alias("n"))
    twice = once.select(normalize_code(F.col("n")).alias("n"))
    assert [r.n for r in once.collect()] == ["ICD10E11.9", "", ".9", "I10"]
    assert [r.n for r in once.collect()] == [r.n for r in twice.collect()]


def batches(spark, rows):
    return spark.createDataFrame(
        rows, "member_id string, batch_number bigint, batched_events string, "
              "min_event_date date, max_event_date date")


def test_exact_half_up_rounding(spark):
    from dxlens.functions.scores import half_up_ratio, two_places
    df = spark.createDataFrame([(57, 800), (1, 3), (2, 3), (0, 0), (1, 8)], "n long, d long")
    got = [r.v for r in df.select(half_up_ratio(F.col("n"), F.col("d")).alias("v")).collect()]
    assert got == [0.0713, 0.3333, 0.6667, 0.0, 0.125]
    shown = spark.createDataFrame([(0.125,), (0.3333,), (0.005,)], "s double") \
        .select(two_places(F.col("s")).alias("v")).collect()
    assert [r.v for r in shown] == [0.13, 0.33, 0.01]


def test_history_without_batch_numbers_is_still_scored(spark):
    """The literal-code baseline covers patients whose batches have no numbers."""
    from dxlens.config import Experiment
    from dxlens.plans.pipeline import RunOptions, request_groups

    staged = spark.createDataFrame(
        [("p1", None, "dx E11.9", None, None, None)],
        "patient_id string, batch_number long, clinical_text string, min_event_date date, "
        "max_event_date date, ingested_at timestamp")
    exp = [Experiment("e", "e", "m")]
    assert request_groups(staged, exp, RunOptions()).count() == 0
    kept = request_groups(staged, exp, RunOptions(unnumbered=True)).collect()
    assert [(r.patient_id, r.batch_group_range) for r in kept] == [("p1", "all")]


def test_seed_keeps_blanks(spark, tmp_path):
    from dxlens.sources.tables import read_seed_csv

    (tmp_path / "seed.csv").write_text('member_id,expected_icd10_codes,notes\n"a "," I10","x\ny"\n')
    r = read_seed_csv(spark, str(tmp_path / "seed.csv")).first()
    assert tuple(r) == ("a ", " I10", "x\ny")
