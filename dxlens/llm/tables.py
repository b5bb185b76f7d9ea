"""Intermediate tables of the operators, kept in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs, parquet
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dxlens.session import scratch_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a table set."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it
    back: the lineage ends there, and a lost executor costs no recomputation."""
    return stored_at(df, purpose)[0]


def stored_at(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """:func:`stored`, and the folder that it wrote."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def open_shared(path: str, mode: str) -> pa.NativeFile:
    """A file of the shared storage, opened inside a task for reading (``rb``) or writing."""
    store, name = fs.FileSystem.from_uri(path)
    if mode == "rb":
        return store.open_input_file(name)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    return store.open_output_stream(name)


def read_shared(path: str) -> pa.Table:
    """A small Parquet folder of the shared storage, read inside a task."""
    store, name = fs.FileSystem.from_uri(path)
    return parquet.read_table(name, filesystem=store)


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of ``key`` as text leaves the remainder ``fold``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold


@contextmanager
def filtered_scans(spark: SparkSession) -> Iterator[None]:
    """Let Spark filter scans of any size by the keys of a join's smaller side.

    The filter has a fixed largest size.  Spark adds it by itself only to scans of
    10 GB or more; here it also keeps texts of fewer documents out of shuffles.
    """
    name = "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "0")
    try:
        yield
    finally:
        spark.conf.set(name, before)
