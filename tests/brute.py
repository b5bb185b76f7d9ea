"""Plain-Python statement of the reply and scoring rules, row by row, used
as the expected result for the Spark jobs on small table sets."""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from fractions import Fraction

import pandas as pd

_WS = "[ \t\n\x0b\f\r]"
_HEAD = re.compile(rf"^{_WS}*```[a-z]*{_WS}*")
_TAIL = re.compile(rf"{_WS}*```{_WS}*$")


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _bad_constant(name):
    raise ValueError(name)


def strict_json(text):
    """(ok, value): exactly one JSON value, no duplicate keys."""
    if text is None:
        return False, None
    try:
        return True, json.loads(text, object_pairs_hook=_no_dupes, parse_constant=_bad_constant)
    except (ValueError, RecursionError):
        return False, None


def _as_text(v):
    return v if isinstance(v, str) else json.dumps(v)


def response_text(raw):
    ok, env = strict_json(raw)
    if ok and isinstance(env, dict):
        ch = env.get("choices")
        if isinstance(ch, list) and ch and isinstance(ch[0], dict):
            for key in ("messages", "message"):
                if ch[0].get(key) is not None:
                    return _as_text(ch[0][key])
    return raw


def payload_of(text):
    if text is None:
        return False, None
    t = _HEAD.sub("", text, count=1)
    t = _TAIL.sub("", t, count=1)
    return strict_json(t)


def latest(log: pd.DataFrame) -> pd.DataFrame:
    ok = log[log["status"] == "ok"]
    ok = ok.sort_values(["attempt", "request_id"], ascending=False)
    return ok.drop_duplicates(["experiment_id", "member_id", "batch_group_range"])


def decode(lat: pd.DataFrame) -> list[dict]:
    out = []
    for r in lat.to_dict("records"):
        text = response_text(r["llm_raw_response"])
        ok, p = payload_of(text)
        out.append({**r, "response_text": text, "parsed_ok": ok, "payload": p if ok else None})
    return out


def result_fields(d: dict) -> dict:
    p = d["payload"]
    present = d["parsed_ok"] and isinstance(p, dict) and "icd10_codes" in p
    codes = p["icd10_codes"] if present else None
    if not d["parsed_ok"] or not present:
        n = 0
    elif isinstance(codes, list):
        n = len(codes)
    else:
        n = None
    summary = p.get("batch_group_summary") if d["parsed_ok"] and isinstance(p, dict) else None
    return {"codes": codes, "num_codes_extracted": n,
            "batch_group_summary": summary if isinstance(summary, str) else None}


def normalize(code: str) -> str:
    return re.sub(r"[^A-Za-z0-9.]", "", code).upper()


def explode(decoded: list[dict]) -> list[dict]:
    rows = []
    for d in decoded:
        codes = result_fields(d)["codes"]
        if isinstance(codes, list):
            items = list(enumerate(codes))
        elif isinstance(codes, dict):
            items = [(None, v) for v in codes.values()]
        else:
            items = []
        for i, el in items:
            code = el.get("code") if isinstance(el, dict) else None
            if not isinstance(code, str) or code.strip(" ") == "":
                continue
            ev = el.get("evidence", "__missing__")
            n_ev = 0 if ev == "__missing__" else (len(ev) if isinstance(ev, list) else None)
            j = el.get("justification")
            rows.append({"experiment_id": d["experiment_id"], "patient_id": d["member_id"],
                         "batch_group_range": d["batch_group_range"], "icd10_code": code,
                         "icd10_code_normalized": normalize(code),
                         "justification": None if j is None else _as_text(j),
                         "evidence_count": n_ev, "code_index": i})
    return rows


def truth_rows(truth: pd.DataFrame) -> dict[str, list[dict]]:
    by = defaultdict(list)
    for r in truth.to_dict("records"):
        codes = r["expected_icd10_codes"]
        arr = None if codes is None else codes.replace(" ", "").split(",")
        by[r["member_id"]].append({"expected_codes_array": arr, "expected_codes": codes,
                                   "condition_notes": r["notes"]})
    return by


def half_up(num: int, den: int) -> float:
    if den == 0:
        return 0.0
    return math.floor(Fraction(num, den) * 10000 + Fraction(1, 2)) / 10000


def matches(sets: dict, truth: pd.DataFrame) -> list[dict]:
    by = truth_rows(truth)
    out = []
    for (exp, pid), codes in sets.items():
        for t in by.get(pid) or [{"expected_codes_array": None, "expected_codes": None,
                                  "condition_notes": None}]:
            arr = t["expected_codes_array"]
            tp = sum(1 for c in codes if c in (arr or []))
            n_exp = len(arr) if arr is not None else 0
            out.append({"experiment_id": exp, "patient_id": pid,
                        "extracted_codes_array": sorted(codes), **t,
                        "num_extracted": len(codes), "num_expected": n_exp,
                        "true_positives": tp, "false_positives": len(codes) - tp,
                        "false_negatives": n_exp - tp})
    return out


def metrics(m: list[dict]) -> list[dict]:
    out = []
    for r in m:
        tp, fp, fn = r["true_positives"], r["false_positives"], r["false_negatives"]
        out.append({**r, "precision_score": half_up(tp, tp + fp),
                    "recall_score": half_up(tp, tp + fn),
                    "f1_score": 0.0 if tp == 0 else half_up(2 * tp, 2 * tp + fp + fn)})
    return out


def summary(rows: list[dict]) -> dict[str, dict]:
    by = defaultdict(list)
    for r in rows:
        by[r["experiment_id"]].append(r)
    out = {}
    for exp, rs in by.items():
        n = len(rs)
        tp = sum(r["true_positives"] for r in rs)
        fp = sum(r["false_positives"] for r in rs)
        fn = sum(r["false_negatives"] for r in rs)
        f1s = [r["f1_score"] for r in rs]

        def mean(col):
            units = sum(round(r[col] * 10000) for r in rs)
            return math.floor(Fraction(units, n) + Fraction(1, 2)) / 10000

        sd = None
        if n > 1:
            mu = sum(f1s) / n
            sd = round(math.sqrt(sum((x - mu) ** 2 for x in f1s) / (n - 1)), 4)
        out[exp] = {
            "experiment_id": exp, "total_records": n,
            "total_extracted_codes": sum(r["num_extracted"] for r in rs),
            "total_expected_codes": sum(r["num_expected"] for r in rs),
            "total_true_positives": tp, "total_false_positives": fp,
            "total_false_negatives": fn,
            "micro_precision": half_up(tp, tp + fp), "micro_recall": half_up(tp, tp + fn),
            "micro_f1": 0.0 if tp == 0 else half_up(2 * tp, 2 * tp + fp + fn),
            "macro_precision": mean("precision_score"), "macro_recall": mean("recall_score"),
            "macro_f1": mean("f1_score"), "min_f1": min(f1s), "max_f1": max(f1s),
            "stddev_f1": sd,
        }
    return out


def code_sets(codes: list[dict]) -> dict:
    sets = defaultdict(set)
    for c in codes:
        sets[(c["experiment_id"], c["patient_id"])].add(c["icd10_code_normalized"])
    return sets


def two_places(score: float) -> float:
    units = round(score * 10000)
    return math.floor(Fraction(units, 100) + Fraction(1, 2)) / 100
