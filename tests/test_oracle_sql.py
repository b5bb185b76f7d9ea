"""Jobs against the DuckDB SQL that states their result, on two table sets:
a scale factor and the small set with nulls, repeated rows and keys."""

import inspect

import duckdb
import pytest

from dxlens.operators.inference import ChatBackend
from dxlens.plans import jobs
from dxlens.plans.oracle import oracle_queries
from tests.compare import assert_same_rows
from tests.conftest import data_dir

TABLES = ("patient_batches", "expected_codes", "model_replies", "experiments")
SETS = ("sf0.01", "odd")


class EmptyBackend(ChatBackend):
    """Made-up backend that finds no code."""

    def complete(self, model, messages, options):
        return '{"icd10_codes": []}'


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchdf()


@pytest.mark.parametrize("table_set", SETS)
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_sql(spark, name, table_set):
    folder = data_dir(table_set)
    expected = duck(folder, oracle_queries()[name])
    job = getattr(jobs, f"{name}_job")
    client = {"client": EmptyBackend} if "client" in inspect.signature(job).parameters else {}
    actual = job(spark, folder, **client).toPandas()
    assert_same_rows(actual, expected, tol=1e-9)
