"""Readers of the source tables.

Sources are Parquet and are always read with a declared schema: column
names and types are fixed, and a missing column is an error rather than a
silent column of NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dxlens.sources import schemas

SOURCE_TABLES = ("patient_batches", "expected_codes", "model_replies", "experiments")


def _table_path(location: str, name: str) -> str:
    """``location`` is either a folder of ``<name>.parquet`` tables or a path."""
    if location.endswith(".parquet") or location.endswith("/"):
        return location if location.endswith(".parquet") else f"{location}{name}.parquet"
    return f"{location}/{name}.parquet"


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``; fail if a column is missing.

    The file schema is taken from the Parquet footers (no data is read) and
    compared by name before the scan is declared.
    """
    found = {f.name for f in spark.read.parquet(path).schema.fields}
    missing = [f.name for f in schema.fields if f.name not in found]
    if missing:
        raise ValueError(f"{path} lacks declared column(s): {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)


def read_source(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one source table from a folder of Parquet tables."""
    return read_declared(spark, _table_path(location, name), schemas.SOURCES[name])


def read_patient_batches(spark: SparkSession, location: str) -> DataFrame:
    """Clinical text batches: one row per delivered batch, values untouched."""
    return read_source(spark, location, "patient_batches")


def read_expected_codes(spark: SparkSession, location: str) -> DataFrame:
    """Ground truth: expected code list and notes per patient row."""
    return read_source(spark, location, "expected_codes")


def read_model_replies(spark: SparkSession, location: str) -> DataFrame:
    """Log of model requests with their raw responses."""
    return read_source(spark, location, "model_replies")


def read_experiments(spark: SparkSession, location: str) -> DataFrame:
    """Experiment settings, one row per experiment."""
    return read_source(spark, location, "experiments")


def read_seed_csv(spark: SparkSession, path: str,
                  schema: T.StructType = schemas.EXPECTED_CODES) -> DataFrame:
    """Load a CSV seed file with a header row, double-quoted fields, doubled
    inner quotes and line breaks inside quoted fields."""
    return (spark.read.schema(schema)
            .option("header", True)
            .option("multiLine", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST")
            .csv(path))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL as a temporary view, without storing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
