"""Cleaned deliveries, registry, audits and the cascade against plain restatements."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from dxlens.config import BATCH_SEPARATOR
from dxlens.functions.codes import EXPLICIT_CODE_PATTERN
from dxlens.operators import audits, deliveries
from dxlens.plans import jobs, review_jobs
from dxlens.sources.tables import read_patient_batches
from tests.conftest import data_dir

both = pytest.mark.parametrize("tables", ["sf0.001", "odd"])
SMALL, LARGE = "exp_chunk8_small", "exp_chunk8_large"


def rows(df):
    return [r.asDict() for r in df.collect()]


def table(tables, name):
    found = duckdb.sql(f"FROM read_parquet('{data_dir(tables)}/{name}.parquet')")
    return [dict(zip(found.columns, r)) for r in found.fetchall()]



def current(batches):
    """Plain statement: group the rows with text, take the greatest."""
    groups = defaultdict(list)
    for b in batches:
        text = b["batched_events"]
        if text is not None and text.strip(" \t\r\n"):
            groups[b["member_id"], b["batch_number"], text if b["batch_number"] is None else None].append(b)
    early = dt.date.min
    out = []
    for (member, number, _), found in groups.items():
        best = max(found, key=lambda b: (b["ingested_at"], b["batched_events"].encode(),
                                         b["min_event_date"] or early, b["max_event_date"] or early))
        out.append((member, number, best["batched_events"], best["min_event_date"], best["max_event_date"],
                    best["ingested_at"], len(found), len({b["batched_events"] for b in found})))
    return Counter(out)


@both
def test_current_batches(spark, tables):
    source = read_patient_batches(spark, data_dir(tables))
    found = Counter(tuple(r) for r in review_jobs.current_batches(spark, data_dir(tables)).collect())
    assert found == current(rows(source)) and found


@both
def test_recall_by_position(spark, tables):
    codes = defaultdict(set)
    for c in rows(jobs.explode_codes_job(spark, data_dir(tables))):
        codes[c["experiment_id"], c["patient_id"], c["batch_group_range"]].add(c["icd10_code_normalized"])
    parsed = {(p["experiment_id"], p["member_id"], p["batch_group_range"])
              for p in rows(jobs.parse_response_job(spark, data_dir(tables))) if p["parsed_ok"]}
    patients = defaultdict(list)
    for b in rows(read_patient_batches(spark, data_dir(tables))):
        patients[b["member_id"]].append(b)
    expected = defaultdict(lambda: [0, 0])
    for e in jobs.experiment_settings(spark, data_dir(tables)):
        groups = defaultdict(list)
        for p, found in patients.items():
            found = sorted((b for b in found if b["ingested_at"] < e.run_at), key=lambda b: (
                b["batch_number"] is None, b["batch_number"] or 0, b["batched_events"] is None,
                (b["batched_events"] or "").encode()))
            size = e.batch_group_size or max(1, len(found))
            for i in range(0, len(found), size):
                numbers = [b["batch_number"] for b in found[i:i + size] if b["batch_number"] is not None]
                if numbers:
                    groups[e.experiment_id, p, f"{min(numbers)}-{max(numbers)}"].append(BATCH_SEPARATOR.join(
                        b["batched_events"] for b in found[i:i + size] if b["batched_events"] is not None))
        for key, texts in groups.items():
            if len(texts) == 1 and key in parsed:
                matches = list(re.finditer(EXPLICIT_CODE_PATTERN, texts[0]))
                times = Counter(m[0] for m in matches)
                for m in matches:
                    if times[m[0]] == 1:
                        own = expected[key[0], 1 + 10 * m.start() // len(texts[0])]
                        own[0] += 1
                        own[1] += m[0] in codes[key]
    found = rows(review_jobs.recall_by_position(spark, data_dir(tables)))
    assert {(r["experiment_id"], r["tenth"]): [r["written"], r["found"]] for r in found} == expected and found
    assert all(math.isclose(r["recall"], r["found"] / r["written"]) for r in found)


def test_places_of_written_codes(spark):
    # Texts made up for the test.
    texts = ["I10", "é😀 E11.9, XE11.9 I10;I10", "none", "", None]
    found = audits.with_written_codes(spark.createDataFrame([(t,) for t in texts], "clinical_text string"))
    for r in found.collect():
        text = r["clinical_text"]
        assert [tuple(w) for w in r["written"] or []] == [
            (m[0], m.start()) for m in re.finditer(EXPLICIT_CODE_PATTERN, text or "")]
        assert r["joined_chars"] == (0 if text is None else len(text) + len(BATCH_SEPARATOR))


def bare(code):
    return re.sub("[^A-Za-z0-9]", "", code).upper()


@both
def test_truth_audit(spark, tables):
    sets, pieces, written = defaultdict(list), defaultdict(set), defaultdict(set)
    for s in rows(jobs.collect_code_sets_job(spark, data_dir(tables))):
        sets[s["patient_id"]].append(s["extracted_codes_array"])
    for t in table(tables, "expected_codes"):
        pieces[t["member_id"]].update((t["expected_icd10_codes"] or "").replace(" ", "").split(","))
    for b in table(tables, "patient_batches"):
        written[b["member_id"]].update(bare(m[0]) for m in re.finditer(EXPLICIT_CODE_PATTERN, b["batched_events"] or ""))
    expected = set()
    for p in pieces.keys() & sets.keys():
        votes = Counter(k for s in sets[p] for k in {bare(c) for c in s})
        agreed = {c for c, n in Counter(c for s in sets[p] for c in s).items() if 2 * n > len(sets[p])}
        known = {bare(c) for c in pieces[p]}
        for c in {c for c in pieces[p] if bare(c)} | {c for c in agreed if bare(c) and bare(c) not in known}:
            k = bare(c)
            finding = "missing" if c not in pieces[p] else "mistyped" if not re.fullmatch(EXPLICIT_CODE_PATTERN, c) \
                else "unsupported" if k not in written[p] and not votes[k] else None
            if finding:
                expected.add((p, c, finding, votes[k], len(sets[p]), k in written[p]))
    found = [tuple(r) for r in review_jobs.truth_audit(spark, data_dir(tables)).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and found
