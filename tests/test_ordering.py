"""Skew-safe positions against a plain sort, with a hot key, NULL order
values, repeated rows and tiny buckets so that keys span many buckets."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from dxlens.operators.ordering import global_positions, ordered_offsets


def made_up_rows(seed=7, n=3000):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randrange(40)}"
        num = None if rnd.random() < 0.05 else rnd.randrange(-20, 500)
        text = rnd.choice(["a", "b", "c", None])
        rows.append((key, num, text, rnd.randrange(0, 4)))
    return rows


def expected_offsets(rows, weighted):
    df = pd.DataFrame(rows, columns=["k", "n", "t", "w"])
    df["_n_null"] = df["n"].isna()
    df["_t_null"] = df["t"].isna()
    df = df.sort_values(["k", "_n_null", "n", "_t_null", "t"], kind="stable")
    w = df["w"] if weighted else 1
    df["pos"] = (pd.Series(w, index=df.index) if weighted else pd.Series(1, index=df.index)) \
        .groupby(df["k"]).cumsum() - (df["w"] if weighted else 1)
    return df


@pytest.mark.parametrize("weighted", [False, True])
@pytest.mark.parametrize("width", [1, 7, 4096])
def test_offsets_match_a_sort(spark, weighted, width):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "k string, n long, t string, w long")
    order = [F.col("n").asc_nulls_last(), F.col("t").asc_nulls_last()]
    got = ordered_offsets(df, ["k"], "n", order, weight=F.col("w") if weighted else None,
                          width=width, name="pos").toPandas()
    exp = expected_offsets(rows, weighted)
    # Rows equal in every order column may swap places, so compare per
    # (key, order values) the multiset of positions.
    def groups(d):
        return d.groupby(["k", d["n"].astype("string"), d["t"].astype("string")],
                         dropna=False)["pos"].apply(lambda s: sorted(int(x) for x in s)).to_dict()
    assert groups(got) == groups(exp)


def test_global_positions(spark):
    rows = made_up_rows(seed=3, n=500)
    df = spark.createDataFrame(rows, "k string, n long, t string, w long").repartition(5)
    got = global_positions(df, [F.col("w").desc(), F.col("k").asc()]).toPandas()
    assert sorted(got["position"]) == list(range(1, len(rows) + 1))
    ordered = got.sort_values("position")
    keys = list(zip(-ordered["w"], ordered["k"]))
    assert keys == sorted(keys)
