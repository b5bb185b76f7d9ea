"""Comparison jobs against plain restatements over the same matches and logs."""

import math
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from dxlens.functions.codes import EXPLICIT_CODE_PATTERN
from dxlens.plans import comparison_jobs, jobs
from tests.conftest import data_dir

pytestmark = pytest.mark.parametrize("tables", ["sf0.001", "odd"])


def rows(df):
    return [r.asDict() for r in df.collect()]


def table(tables, name):
    return duckdb.sql(f"FROM read_parquet('{data_dir(tables)}/{name}.parquet')").fetchall()


def close(a, b):
    return a is b is None or a is not None and b is not None and math.isclose(a, b, abs_tol=1e-9)


def test_category_matches(spark, tables):
    found = rows(comparison_jobs.category_matches(spark, data_dir(tables)))
    expected = []
    for m in rows(jobs.code_matches_job(spark, data_dir(tables))):
        extracted, truth = m["extracted_codes_array"], m["expected_codes_array"] or []
        categories = {c[:3] for c in truth if len(c) >= 3}
        near = sorted(c for c in extracted if c not in truth and len(c) >= 3 and c[:3] in categories)
        wrong = sorted(c for c in extracted if c not in truth and c not in near)
        own = {c[:3] for c in extracted if len(c) >= 3}
        credited = sum(c in extracted or len(c) >= 3 and c[:3] in own for c in truth)
        p = (m["true_positives"] + len(near)) / len(extracted)
        r = credited / len(truth) if truth else 0
        expected.append((m["experiment_id"], m["patient_id"], near, wrong, credited,
                         p, r, 2 * p * r / (p + r) if p + r else 0))
    found = [(f["experiment_id"], f["patient_id"], f["near_codes"], f["wrong_codes"], f["credited_expected"],
              f["category_precision"], f["category_recall"], f["category_f1"]) for f in found]
    assert len(found) == len(expected) > 0
    for a, b in zip(sorted(found), sorted(expected)):
        assert a[:5] == b[:5]
        assert all(abs(x - y) <= 0.0000501 for x, y in zip(a[5:], b[5:]))


def test_code_drift(spark, tables):
    sets = defaultdict(list)
    for s in rows(jobs.collect_code_sets_job(spark, data_dir(tables))):
        sets[s["experiment_id"]].append(s["extracted_codes_array"])
    runs = [e for _, e in sorted((r[6], r[0]) for r in table(tables, "experiments")) if e in sets]
    codes = {c for e in runs for s in sets[e] for c in s}
    found = {(r["experiment_id"], r["code"]): r for r in rows(comparison_jobs.code_drift(spark, data_dir(tables)))}
    assert set(found) == {(e, c) for e in runs for c in codes}
    for (e, c), r in found.items():
        share = [sum(c in s for s in sets[x]) / len(sets[x]) for x in runs]
        at = runs.index(e)
        assert r["records"] == len(sets[e]) and close(r["share"], share[at])
        assert close(r["previous_share"], share[at - 1] if at else None)


def test_consensus_experiment(spark, tables):
    sets = defaultdict(list)
    for s in rows(jobs.collect_code_sets_job(spark, data_dir(tables))):
        sets[s["patient_id"]].append(s["extracted_codes_array"])
    expected = {}
    for patient, votes in sets.items():
        count = Counter(c for v in votes for c in v)
        if codes := sorted(c for c, n in count.items() if 2 * n > len(votes)):
            expected[patient] = (len(votes), codes)
    found = rows(comparison_jobs.consensus_experiment(spark, data_dir(tables)))
    assert {r["patient_id"]: (r["voters"], r["extracted_codes_array"]) for r in found} == expected
    truth = Counter(r[0] for r in table(tables, "expected_codes"))
    assert len(found) == sum(max(1, truth[p]) for p in expected)


def test_f1_confidence(spark, tables):
    counts = defaultdict(lambda: defaultdict(lambda: [0, 0, 0]))
    listed = {r[0] for r in table(tables, "experiments")}
    for m in rows(jobs.code_matches_job(spark, data_dir(tables))):
        if m["experiment_id"] in listed:
            own = counts[m["experiment_id"]][m["patient_id"]]
            for i, c in enumerate(("true_positives", "false_positives", "false_negatives")):
                own[i] += m[c]

    def f1(groups):
        tp, fp, fn = (sum(g[i] for g in groups) for i in range(3))
        return 2 * tp / (2 * tp + fp + fn) if tp else 0.0

    found = {r["experiment_id"]: r for r in rows(comparison_jobs.f1_confidence(spark, data_dir(tables)))}
    assert set(found) == set(counts)
    for e, patients in counts.items():
        groups, n = list(patients.values()), len(patients)
        without = [f1(groups[:i] + groups[i + 1:]) for i in range(n)]
        mean = sum(without) / n
        error = math.sqrt((n - 1) / n * sum((f - mean) ** 2 for f in without)) if n > 1 else None
        assert found[e]["patients"] == n and close(found[e]["micro_f1"], f1(groups))
        assert close(found[e]["standard_error"], error)
        assert close(found[e]["low"], None if n == 1 else max(0.0, f1(groups) - 1.96 * error))


def test_cost_and_times(spark, tables):
    usage = {r[0]: r[1:] for r in table(tables, "request_usage")}
    log = {r[0]: r for r in table(tables, "model_replies")}
    prices = {r[0]: r[1:] for r in table(tables, "model_prices")}
    for r in rows(comparison_jobs.experiment_cost(spark, data_dir(tables))):
        used = [usage.get(i, (None,) * 3) for i, x in log.items() if x[1] == r["experiment_id"]]
        prompt, completion = (sum(u[i] or 0 for u in used) for i in (0, 1))
        assert (r["requests"], r["prompt_tokens"], r["completion_tokens"]) == (len(used), prompt, completion)
        assert r["unmetered"] == sum(None in u[:2] for u in used)
        price = prices.get(r["model_name"])
        assert close(r["cost"], price and (prompt * price[0] + completion * price[1]) / 1e6)
    times = rows(comparison_jobs.response_times(spark, data_dir(tables)))
    assert len(times) == len({(x[1], x[5]) for x in log.values()})
    for r in times:
        ids = [i for i, x in log.items() if (x[1], x[5]) == (r["experiment_id"], r["status"])]
        ms = sorted(usage[i][2] for i in ids if i in usage and usage[i][2] is not None)
        assert (r["requests"], r["timed"]) == (len(ids), len(ms))
        for p in (50, 95, 99):
            assert r[f"p{p}_ms"] == (ms[-(-p * len(ms) // 100) - 1] if ms else None)
        assert r["total_ms"] == (sum(ms) if ms else None)


def test_written_and_inferred_codes(spark, tables):
    first = {}
    for member, _, text, _, _, at in table(tables, "patient_batches"):
        for code in (m[0] for m in re.finditer(EXPLICIT_CODE_PATTERN, text or "")):
            first[member, code] = min(at, first.get((member, code), at))
    created = {r[0]: r[6] for r in table(tables, "experiments")}
    expected = {}
    for m in rows(jobs.code_matches_job(spark, data_dir(tables))):
        if (e := m["experiment_id"]) not in created:
            continue
        for kind in ("written", "inferred"):
            expected.setdefault((e, kind), [0, 0, 0])
        extracted, truth = set(m["extracted_codes_array"]), set(m["expected_codes_array"] or [])
        for c in extracted | truth:
            seen = first.get((m["patient_id"], c))
            own = expected[e, "written" if seen and seen < created[e] else "inferred"]
            own[0] += c in extracted
            own[1] += c in truth
            own[2] += c in extracted and c in truth
    found = rows(comparison_jobs.written_and_inferred_codes(spark, data_dir(tables)))
    assert {(r["experiment_id"], r["kind"]): [r["extracted"], r["expected"], r["correct"]] for r in found} == expected


def test_evidence_dates(spark, tables):
    found = rows(comparison_jobs.evidence_dates(spark, data_dir(tables)))
    codes = rows(jobs.explode_codes_job(spark, data_dir(tables)))
    assert len(found) == sum(c["evidence_count"] or 0 for c in codes) > 0
    for r in found:
        dates = r["min_date"], r["evidence_date"], r["max_date"]
        assert r["within_dates"] == (None if None in dates else dates[0] <= dates[1] <= dates[2])


def test_stored_run_report(spark, tables):
    found = rows(comparison_jobs.stored_run_report(spark, data_dir(tables)))
    codes = defaultdict(list)
    for c in rows(jobs.explode_codes_job(spark, data_dir(tables))):
        if c["experiment_id"] == "exp_chunk8_large":
            codes[c["patient_id"], c["icd10_code_normalized"]].append(c["evidence_count"] or 0)
    expected = {}
    for m in rows(jobs.code_matches_job(spark, data_dir(tables))):
        if m["experiment_id"] == "exp_chunk8_large":
            for c in {*m["extracted_codes_array"], *(m["expected_codes_array"] or [])}:
                own = expected.setdefault((m["patient_id"], c), set())
                own |= {"extracted"} if c in m["extracted_codes_array"] else set()
                own |= {"expected"} if c in (m["expected_codes_array"] or []) else set()
    outcomes = {k: "match" if len(v) == 2 else "extra" if "extracted" in v else "missed"
                for k, v in expected.items()}
    assert {(r["patient_id"], r["code"]): (r["outcome"], r["mentions"], r["evidence_items"]) for r in found} == {
        k: (o, len(codes[k]), sum(codes[k])) for k, o in outcomes.items()}
