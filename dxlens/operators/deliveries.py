"""The latest version of every batch out of repeated deliveries.

Each distinct text of a batch is a version.  Versions keep how often they were
delivered and when last, so merging deliveries in any order and in any number
of portions gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dxlens.sources.results import ResultStore

VERSIONS = "batch_versions"
CURRENT = "current_batches"
WITHOUT_TEXT = "batches_without_text"


def has_text() -> Column:
    """Whether a delivered row holds more than blanks and line ends."""
    return F.coalesce(F.col("batched_events").rlike(r"[^ \t\r\n]"), F.lit(False))


def _merged(versions: DataFrame) -> DataFrame:
    latest = F.max(F.struct("ingested_at", "min_event_date", "max_event_date")).alias("latest")
    return versions.groupBy("member_id", "batch_number", "batched_events").agg(
        F.sum("deliveries").alias("deliveries"), latest).select(
        "member_id", "batch_number", "batched_events", "latest.*", "deliveries")


def batch_versions(batches: DataFrame) -> DataFrame:
    """One row per batch and distinct text, with its last delivery."""
    return _merged(batches.where(has_text()).select(
        "member_id", F.col("batch_number").cast("long").alias("batch_number"), "batched_events",
        "ingested_at", "min_event_date", "max_event_date", F.lit(1).cast("long").alias("deliveries")))


def current_batches(versions: DataFrame) -> DataFrame:
    """The version of every batch that was delivered last.

    Ties go to the greatest text, then to the greatest dates.  Batches without a
    number are told apart by their text.
    """
    unnumbered = F.when(F.col("batch_number").isNull(), F.col("batched_events"))
    return versions.groupBy("member_id", "batch_number", unnumbered.alias("_text")).agg(
        F.max(F.struct("ingested_at", "batched_events", "min_event_date", "max_event_date")).alias("b"),
        F.sum("deliveries").alias("deliveries"), F.count(F.lit(1)).alias("versions")).select(
        "member_id", "batch_number", "b.batched_events", "b.min_event_date", "b.max_event_date",
        "b.ingested_at", "deliveries", "versions")


def merge_deliveries(store: ResultStore, batches: DataFrame) -> DataFrame:
    """Merge newly delivered rows into the stored table of current batches and
    return it.

    Rows without text never replace any; they are set aside.  All three tables
    switch at once, so a merge that stops can simply be repeated.
    """
    versions, blank = batch_versions(batches), batches.where(~has_text())
    with store.change() as change:
        if store.exists(VERSIONS):
            versions = _merged(change.read(VERSIONS).unionByName(versions))
            blank = change.read(WITHOUT_TEXT).unionByName(blank)
        change.write(blank, WITHOUT_TEXT)
        return change.write(current_batches(change.write(versions, VERSIONS)), CURRENT)
