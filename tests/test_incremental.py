"""Incremental reruns send each group once and nothing when unchanged."""

import datetime as dt
import functools
import os
import tempfile
import threading

from pyspark.sql import functions as F

from dxlens.config import Experiment
from dxlens.operators import inference
from dxlens.plans import incremental, schedule

CALLS = tempfile.mkdtemp(prefix="dxlens-calls-")


class CountingBackend(inference.ChatBackend):
    """Made-up backend that records each call as a file, so calls made in
    Spark's Python workers can be counted by the test."""

    def __init__(self, folder):
        self.folder = folder

    def complete(self, model, messages, options):
        user = messages[1]["content"]
        name = user.split("PATIENT ID: ")[1].split("\n")[0] + "_" + \
            user.split("BATCH GROUP RANGE: ")[1].split("\n")[0]
        with open(os.path.join(self.folder, f"{name}-{os.getpid()}-{threading.get_ident()}"),
                  "a") as f:
            f.write("x")
        return '{"icd10_codes": []}'


def calls():
    return len(os.listdir(CALLS))


COUNTING = functools.partial(CountingBackend, CALLS)


def batches(spark, rows):
    return spark.createDataFrame(
        rows, "member_id string, batch_number bigint, batched_events string, "
              "min_event_date date, max_event_date date")


def test_rerun_sends_only_new_groups(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="dxlens-replies-"), "store")
    exp = Experiment(experiment_id="e", model_name="m", batch_group_size=2)
    first = batches(spark, [("a", n, f"t{n}", None, None) for n in range(1, 5)]
                    + [("b", 1, "x", None, None)])
    sent = incremental.incremental_run(spark, first, exp, COUNTING, store)
    assert sent.count() == 3 and calls() == 3  # a:1-2, a:3-4, b:1-1
    again = incremental.incremental_run(spark, first, exp, COUNTING, store)
    assert again.count() == 0 and calls() == 3
    # A late batch changes b's range: only that group is new.
    late = first.unionByName(batches(spark, [("b", 2, "late", None, None)]))
    sent = incremental.incremental_run(spark, late, exp, COUNTING, store)
    assert sorted(r.batch_group_range for r in sent.collect()) == ["1-2"]
    current = incremental.current_answers(spark, late, exp, store)
    assert sorted((r.patient_id, r.batch_group_range) for r in current.collect()) == \
        [("a", "1-2"), ("a", "3-4"), ("b", "1-2")]


def test_request_log_counts_as_answered(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="dxlens-replies-"), "store")
    exp = Experiment(experiment_id="e2", model_name="m", batch_group_size=None)
    rows = batches(spark, [("c", 1, "x", None, None), ("d", 1, "y", None, None)])
    log = spark.createDataFrame(
        [(1, "e2", "c", "1-1", 1, "ok", None, "{}", None)],
        "request_id bigint, experiment_id string, member_id string, batch_group_range string, "
        "attempt bigint, status string, requested_at timestamp, llm_raw_response string, "
        "error_message string")
    sent = incremental.incremental_run(spark, rows, exp, COUNTING, store,
                                       earlier=incremental.log_answers(log, "e2"))
    assert [r.patient_id for r in sent.collect()] == ["d"]
    assert sent.where(F.col("experiment_id") == "e2").count() == 1


def test_changed_request_is_pending_with_content_matching(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="dxlens-replies-"), "store")
    exp = Experiment(experiment_id="e3", model_name="m", batch_group_size=None)
    first = batches(spark, [("p", 1, "old text", None, None)])
    assert incremental.incremental_run(spark, first, exp, COUNTING, store).count() == 1
    # Same patient and range, new text: only content matching resends it.
    resent = batches(spark, [("p", 1, "new text", None, None)])
    assert incremental.incremental_run(spark, resent, exp, COUNTING, store).count() == 0
    again = incremental.incremental_run(spark, resent, exp, COUNTING, store, match_content=True)
    assert again.count() == 1 and again.first().request_hash is not None
    assert incremental.incremental_run(spark, resent, exp, COUNTING, store,
                                       match_content=True).count() == 0


class UnsteadyBackend(CountingBackend):
    """Made-up backend that fails for one patient while the file ``down`` exists."""

    def complete(self, model, messages, options):
        if "PATIENT ID: p7" in messages[1]["content"] and os.path.exists(f"{self.folder}/down"):
            raise ConnectionError("model is down")
        return super().complete(model, messages, options)


def test_a_stopped_run_sends_only_the_rest(spark):
    folder = tempfile.mkdtemp(prefix="dxlens-calls-")
    client = functools.partial(UnsteadyBackend, folder)
    store = os.path.join(tempfile.mkdtemp(prefix="dxlens-replies-"), "store")
    exp = Experiment(experiment_id="e", model_name="m", batch_group_size=None)
    rows = batches(spark, [(f"p{i}", 1, "x", None, None) for i in range(10)])
    open(f"{folder}/down", "w").close()
    try:
        incremental.incremental_run(spark, rows, exp, client, store, tasks=10, on_error="fail")
        raise AssertionError("the run should stop")
    except Exception as e:
        assert "model is down" in str(e)
    kept = incremental.stored_answers(spark, store).count()
    assert kept > 0
    # The next run stores the failure with its reason, and the last one sends only that.
    assert incremental.incremental_run(spark, rows, exp, client, store).count() == 9 - kept
    failed = incremental.failed_calls(spark, store).collect()
    assert [(r.error, r.calls) for r in failed] == [("ConnectionError: model is down", 1)]
    os.remove(f"{folder}/down")
    before = len(os.listdir(folder))
    assert [r.patient_id for r in incremental.incremental_run(spark, rows, exp, client, store).collect()] == ["p7"]
    assert len(os.listdir(folder)) == before + 1


class EchoBackend(inference.ChatBackend):
    """Made-up backend that replies with the text it got."""

    def complete(self, model, messages, options):
        return messages[1]["content"].split("DATA:\n")[1]


def test_schedule_sends_new_and_changed_groups(spark):
    folder, root = tempfile.mkdtemp(prefix="dxlens-calls-"), tempfile.mkdtemp(prefix="dxlens-schedule-")
    client = functools.partial(UnsteadyBackend, folder)
    day = lambda n: dt.datetime(2026, 6, n)
    rows = spark.createDataFrame(
        [("a", 1, "x" * 8, None, None, day(1)), ("a", 2, "yy", None, None, day(1)), ("b", 1, "z", None, None, day(1)),
         ("p7", 1, "w", None, None, day(3)), ("b", 2, "late", None, None, day(3)), ("c", None, "no number", None, None, day(1))],
        "member_id string, batch_number bigint, batched_events string, min_event_date date, "
        "max_event_date date, ingested_at timestamp")
    truth = spark.createDataFrame([], "member_id string, expected_icd10_codes string, notes string")
    calls = []
    open(f"{folder}/down", "w").close()
    for n in (2, 4, 5, 6):
        if n == 5:
            os.remove(f"{folder}/down")
        exp = Experiment("s", "s", "m", batch_group_size=2, run_at=day(n))
        tables = schedule.scheduled_run(spark, rows, truth, exp, client, root)
        calls.append(len([f for f in os.listdir(folder) if f != "down"]))
        found = {(r.patient_id, r.batch_group_range): r.llm_response for r in tables["llm_sp_results"].collect()}
        assert set(found) == ({("a", "1-2"), ("b", "1-1")} if n == 2 else {("a", "1-2"), ("b", "1-2"), ("p7", "1-1")})
        assert (found.get(("p7", "1-1")) is None) == (n < 5)
    # The failed request is sent again, then nothing is.
    assert calls == [2, 3, 4, 4]
    report = schedule.schedule_report(spark, root).orderBy("run_at").drop("run_at").collect()
    separator = len("\n\n---BATCH SEPARATOR---\n\n")
    assert list(map(tuple, report)) == [
        (2, 2, 0, 0, (10 + separator + 1) / 4), (3, 2, 1, 1, (5 + separator + 1) / 4), (3, 0, 3, 0, 0.0), (3, 0, 3, 0, 0.0)]
