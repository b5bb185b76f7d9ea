"""Reply parsing, flattening and scoring against a row-by-row Python
statement of the same rules (tests/brute.py), on a scale factor and on the
small set with nulls, repeated rows and repeated keys."""

import json

import pandas as pd
import pytest

from dxlens.plans import jobs
from tests import brute
from tests.compare import assert_same_rows
from tests.conftest import data_dir

SETS = ("sf0.01", "odd")


def load(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module", params=SETS)
def case(request):
    folder = data_dir(request.param)
    log = load(folder, "model_replies")
    log = log.astype(object).where(log.notna(), None)
    truth = load(folder, "expected_codes")
    truth = truth.astype(object).where(truth.notna(), None)
    decoded = brute.decode(brute.latest(log))
    codes = brute.explode(decoded)
    m = brute.metrics(brute.matches(brute.code_sets(codes), truth))
    return {"folder": folder, "decoded": decoded, "codes": codes, "metrics": m, "log": log,
            "truth": truth}


def _loads(t):
    return None if t is None else json.loads(t)


def test_unwrap_response(spark, case):
    got = jobs.unwrap_response_job(spark, case["folder"]).toPandas()
    exp = {(d["experiment_id"], d["member_id"], d["batch_group_range"]): d["response_text"]
           for d in case["decoded"]}
    assert len(got) == len(exp)
    for r in got.itertuples():
        want = exp[(r.experiment_id, r.member_id, r.batch_group_range)]
        if r.response_text != want:
            assert brute.strict_json(r.response_text)[1] == brute.strict_json(want)[1]


def test_parse_response(spark, case):
    got = jobs.parse_response_job(spark, case["folder"]).toPandas()
    exp = {(d["experiment_id"], d["member_id"], d["batch_group_range"]): d
           for d in case["decoded"]}
    assert len(got) == len(exp)
    for r in got.itertuples():
        d = exp[(r.experiment_id, r.member_id, r.batch_group_range)]
        assert bool(r.parsed_ok) == d["parsed_ok"], (r, d["response_text"][:200])
        assert _loads(r.payload_json) == d["payload"]


def test_extraction_results(spark, case):
    got = jobs.extraction_results_job(spark, case["folder"]).toPandas()
    exp = {(d["experiment_id"], d["member_id"], d["batch_group_range"]): brute.result_fields(d)
           for d in case["decoded"]}
    assert len(got) == len(exp)
    for r in got.itertuples():
        f = exp[(r.experiment_id, r.patient_id, r.batch_group_range)]
        assert _loads(r.icd10_codes_json) == f["codes"]
        n = None if pd.isna(r.num_codes_extracted) else int(r.num_codes_extracted)
        assert n == f["num_codes_extracted"]
        assert (None if pd.isna(r.batch_group_summary) else r.batch_group_summary) == \
            f["batch_group_summary"]


def test_explode_codes(spark, case):
    got = jobs.explode_codes_job(spark, case["folder"]).toPandas()
    assert_same_rows(got, pd.DataFrame(case["codes"], columns=list(got.columns)))


def test_record_metrics(spark, case):
    got = jobs.record_metrics_job(spark, case["folder"]).drop(
        "experiment_name").toPandas()
    cols = ["experiment_id", "patient_id", "num_extracted", "num_expected", "true_positives",
            "false_positives", "false_negatives", "precision_score", "recall_score",
            "f1_score", "condition_notes"]
    assert_same_rows(got, pd.DataFrame(case["metrics"])[cols])


def test_code_matches(spark, case):
    got = jobs.code_matches_job(spark, case["folder"]).drop("experiment_name").toPandas()
    cols = [c for c in got.columns]
    assert_same_rows(got, pd.DataFrame(brute.matches(
        brute.code_sets(case["codes"]), case["truth"]))[cols])


def test_scorecards(spark, case):
    got = jobs.scorecards(spark, case["folder"]).drop("experiment_name", "evaluated_at") \
        .toPandas()
    exp = pd.DataFrame(list(brute.summary(case["metrics"]).values()))
    assert_same_rows(got, exp[list(got.columns)], tol=1e-12)


def test_replay_equals_scorecard(spark, case):
    e = "exp_chunk8_large"
    got = jobs.replay_experiment_job(spark, case["folder"], e).drop("experiment_name") \
        .toPandas()
    exp = pd.DataFrame([brute.summary(case["metrics"])[e]])
    assert_same_rows(got, exp[list(got.columns)], tol=1e-12)


def _expected_codes_sorted_key(v):
    return (v is not None, v or "")


def test_record_ranking_and_best_worst(spark, case):
    e = "exp_chunk8_large"
    got = jobs.record_ranking_job(spark, case["folder"], e).toPandas().sort_values("position")
    rows = [r for r in case["metrics"] if r["experiment_id"] == e]
    rows.sort(key=lambda r: (-r["f1_score"], r["patient_id"],
                             _expected_codes_sorted_key(r["expected_codes"]),
                             _expected_codes_sorted_key(r["condition_notes"])))
    assert list(got["position"]) == list(range(1, len(rows) + 1))
    assert [(r.patient_id, r.true_positives) for r in got.itertuples()] == \
        [(r["patient_id"], r["true_positives"]) for r in rows]
    bw = {r.label: r for r in jobs.best_and_worst_job(spark, case["folder"], e).collect()}
    assert bw["best"].patient_id == rows[0]["patient_id"]
    assert bw["worst"].patient_id == rows[-1]["patient_id"]
    assert bw["worst"].f1 == brute.two_places(rows[-1]["f1_score"])


def test_reply_problem_reports(spark, case):
    decoded = case["decoded"]
    bad = {}
    for d in decoded:
        key = (d["experiment_id"], d["member_id"], d["batch_group_range"])
        if not d["parsed_ok"]:
            bad[key] = "unparsed"
        elif not isinstance(brute.result_fields(d)["codes"], list):
            bad[key] = "no_code_list"
    got = {(r.experiment_id, r.member_id, r.batch_group_range): r.reason
           for r in jobs.quarantine_bad_replies_job(spark, case["folder"]).collect()}
    assert got == bad
    rates = {r.experiment_id: r for r in jobs.parse_failure_rates_job(spark, case["folder"]).collect()}
    log = case["log"]
    for exp, r in rates.items():
        ds = [d for d in decoded if d["experiment_id"] == exp]
        assert r.answered == len(ds)
        assert r.unparsed == sum(1 for d in ds if not d["parsed_ok"])
        assert r.no_code_list == sum(1 for k, v in bad.items() if k[0] == exp and v == "no_code_list")
        sub = log[log["experiment_id"] == exp]
        groups = sub.groupby(["member_id", "batch_group_range"])["status"].apply(
            lambda s: (s == "ok").any())
        assert r.unanswered == int((~groups).sum())
        assert r.failed_attempts == sub[sub["status"] != "ok"]["request_id"].nunique()


def test_echo_mismatches(spark, case):
    want = set()
    for d in case["decoded"]:
        if not d["parsed_ok"]:
            continue
        p = d["payload"] if isinstance(d["payload"], dict) else {}
        pid, rng = p.get("patient_id"), p.get("batch_group_range")
        pid = pid if isinstance(pid, str) else None
        rng = rng if isinstance(rng, str) else None
        if pid != d["member_id"] or rng != d["batch_group_range"]:
            want.add((d["experiment_id"], d["member_id"], d["batch_group_range"], pid, rng))
    got = {tuple(r) for r in jobs.reply_echo_mismatches_job(spark, case["folder"]).collect()}
    assert got == want


def test_per_code_accuracy(spark, case):
    counts = {}
    for r in case["metrics"]:
        x = set(r["extracted_codes_array"])
        e = set(r["expected_codes_array"] or [])
        for c in x | e:
            k = (r["experiment_id"], c)
            tp, fp, fn = counts.get(k, (0, 0, 0))
            counts[k] = (tp + (c in x and c in e), fp + (c in x and c not in e),
                         fn + (c in e and c not in x))
    got = {(r.experiment_id, r.code): (r.tp, r.fp, r.fn)
           for r in jobs.per_code_accuracy_job(spark, case["folder"]).collect()}
    assert got == counts


def test_evidence_coverage(spark, case):
    got = {r.experiment_id: r for r in jobs.evidence_coverage_job(spark, case["folder"]).collect()}
    for exp, r in got.items():
        rows = [c for c in case["codes"] if c["experiment_id"] == exp]
        assert r.mentions == len(rows)
        assert r.with_evidence == sum(1 for c in rows if (c["evidence_count"] or 0) > 0)
        vals = [c["evidence_count"] for c in rows if c["evidence_count"] is not None]
        assert abs(r.mean_evidence - sum(vals) / len(vals)) < 1e-9


def test_history_equals_scorecards(spark, case):
    got = jobs.experiment_history_job(spark, case["folder"]).drop(
        "experiment_name", "evaluated_at").toPandas()
    exp = pd.DataFrame(list(brute.summary(case["metrics"]).values()))
    assert_same_rows(got, exp[list(got.columns)], tol=1e-12)


def test_result_table_row_counts(spark, case):
    e = "exp_chunk8_large"
    got = {r.table_name: r.row_count
           for r in jobs.output_table_row_counts_job(spark, case["folder"], e).collect()}
    records = sum(1 for r in case["metrics"] if r["experiment_id"] == e)
    assert got["llm_extracted_codes"] == sum(1 for c in case["codes"] if c["experiment_id"] == e)
    assert got["eval_code_matches"] == got["eval_metrics_per_record"] == records
    assert got["llm_call_log"] == 1 and got["eval_experiment_summary"] == 1
    budget = {r.experiment_id: r.groups
              for r in jobs.experiment_token_budget_job(spark, case["folder"]).collect()}
    assert got["llm_sp_results"] == budget[e]
    reset = {r.table_name: (r.present, r.row_count)
             for r in jobs.reset_outputs_job(spark, case["folder"], e).collect()}
    assert all(reset[t] == (False, None) for t in got)
    assert reset["model_replies"] == (True, len(case["log"]))


def test_small_reports(spark, case):
    e = "exp_chunk8_large"
    folder = case["folder"]
    codes = [c for c in case["codes"] if c["experiment_id"] == e]
    mentions = {}
    for c in codes:
        mentions[c["icd10_code"]] = mentions.get(c["icd10_code"], 0) + 1
    top = sorted(mentions.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
    got = [(r.position, r.icd10_code, r.mentions) for r in
           jobs.top_codes_job(spark, folder, e).orderBy("position").collect()]
    assert got == [(i + 1, c, n) for i, (c, n) in enumerate(top)]

    fields = [brute.result_fields(d) for d in case["decoded"]]
    nulls = {r.column_name: r.null_rows for r in jobs.check_not_null_job(spark, folder).collect()}
    assert nulls == {"patient_id": 0,
                     "num_codes_extracted": sum(1 for f in fields if f["num_codes_extracted"] is None)}

    totals = {r.experiment_id: (r.total_codes_extracted, r.result_rows, r.patients)
              for r in jobs.extraction_totals_job(spark, folder).collect()}
    for exp, (n_codes, n_rows, n_pat) in totals.items():
        ds = [d for d in case["decoded"] if d["experiment_id"] == exp]
        assert n_rows == len(ds)
        assert n_pat == len({d["member_id"] for d in ds})
        assert n_codes == sum(brute.result_fields(d)["num_codes_extracted"] or 0 for d in ds)

    comp = sorted(((r.patient_id, r.extracted, r.expected) for r in
                   jobs.code_comparison_job(spark, folder, e).collect()), key=repr)
    want = sorted(((r["patient_id"], ",".join(r["extracted_codes_array"]),
                   None if r["expected_codes_array"] is None else ",".join(r["expected_codes_array"]))
                   for r in case["metrics"] if r["experiment_id"] == e), key=repr)
    assert comp == want

    norm = {r.icd10_code: r.icd10_code_normalized
            for r in jobs.normalize_codes_job(spark, folder).collect()}
    assert norm == {c["icd10_code"]: c["icd10_code_normalized"] for c in case["codes"]}


def test_leaderboard_and_gate(spark, case):
    cards = brute.summary(case["metrics"])
    order = sorted(cards.values(), key=lambda s: (-s["micro_f1"], -s["macro_f1"], s["experiment_id"]))
    board = [r.experiment_id for r in
             jobs.experiment_leaderboard_job(spark, case["folder"]).orderBy("position").collect()]
    assert board == [s["experiment_id"] for s in order]
    gate = {r.experiment_id: r.passes_all for r in jobs.quality_gate_job(spark, case["folder"]).collect()}
    assert gate == {k: (s["micro_precision"] > 0.8 and s["micro_recall"] > 0.8 and s["micro_f1"] > 0.8)
                    for k, s in cards.items()}


def test_attempted_summary(spark, case):
    e = "exp_chunk8_large"
    members = {d["member_id"] for d in case["decoded"] if d["experiment_id"] == e}
    sets = {k: v for k, v in brute.code_sets(case["codes"]).items() if k[0] == e}
    for m in members:
        sets.setdefault((e, m), set())
    want = brute.summary(brute.metrics(brute.matches(sets, case["truth"])))[e]
    got = jobs.attempted_experiment_summary_job(spark, case["folder"], e) \
        .drop("experiment_name").toPandas()
    assert_same_rows(got, pd.DataFrame([want])[list(got.columns)], tol=1e-12)


def test_experiment_pairs(spark, case):
    a, b = "exp_chunk8_large", "exp_chunk8_small"
    per = {}
    for r in case["metrics"]:
        if r["experiment_id"] in (a, b):
            per.setdefault((r["experiment_id"], r["patient_id"]), []).append(r["f1_score"])
    mean = {k: sum(v) / len(v) for k, v in per.items()}
    patients = {p for _, p in mean}
    got = {r.patient_id: (r.f1_a, r.f1_b)
           for r in jobs.experiment_pairs_job(spark, case["folder"], a, b).collect()}
    assert set(got) == patients
    for p, (fa, fb) in got.items():
        for v, key in ((fa, (a, p)), (fb, (b, p))):
            assert (v is None and key not in mean) or abs(v - mean[key]) < 1e-12
