"""Shared lines against a plain count, with keys that go on over many tasks."""

import hashlib
import random
from collections import defaultdict

import pytest

from dxlens.llm import lines, queries
from tests.conftest import data_dir

BLANKS = " \t\n\x0b\x0c\r"
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def key(line):
    return line.strip(BLANKS).translate(LOWER)


def without_shared(texts, least):
    seen = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            seen[key(line)].add(i)
    kept = [[x for x in (t or "").split("\n") if not key(x) or len(seen[key(x)]) < least] for t in texts]
    return [("\n".join(k), len((t or "").split("\n")), len((t or "").split("\n")) - len(k)) for k, t in zip(kept, texts)]


@pytest.mark.parametrize("least", [2, 3, 10])
def test_shared_lines_go_everywhere(spark, least):
    rng = random.Random(least)
    # One line in most documents, some lines in a few, odd blanks and capitals.
    pool = ["All rights reserved", "ÀÉ menu", "Home", "x"] * 5 + [f"line {i}" for i in range(40)]
    texts = [None, "", "\n", " \n\t\n", "Home", "home\r", " Home"]
    for _ in range(150):
        found = [rng.choice(["", " ", "\t"]) + rng.choice([str, str.upper])(rng.choice(pool)) for _ in range(rng.randrange(12))]
        texts.append("\n".join([*found, *["ALL rights reserved"] * rng.randrange(4)]))
    texts.append("\n".join(["only here"] * 30_000 + ["Home"]))
    docs = spark.createDataFrame([(i, t, i, "kept") for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_lines long, keep string").repartition(5)
    # Small tasks, so that one key fills several.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    try:
        found = {r.doc_id: r for r in lines.drop_shared_lines(docs, least).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert {i: (r.text, r.n_lines, r.n_dropped) for i, r in found.items()} == dict(enumerate(without_shared(texts, least)))
    assert {r.keep for r in found.values()} == {"kept"}


def test_repeated_rows_count_once(spark):
    rows = [(1, "a\nb"), (1, "a\nb"), (None, "a"), (2, "b")]
    found = lines.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string"), 3)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(
        [(1, "a\nb", 2, 0), (1, "a\nb", 2, 0), (None, "a", 1, 0), (2, "b", 1, 0)], key=repr)


def test_no_documents(spark):
    assert lines.drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_digests_over_a_whole_table(spark):
    folder = data_dir("odd")
    given = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    expected = sorted((r.doc_id, n, dropped, hashlib.sha256(text.encode()).hexdigest()) for r, (text, n, dropped) in zip(
        given, without_shared([r.text for r in given], 10)))
    assert sorted(map(tuple, queries.documents_without_shared_lines(spark, folder).collect())) == expected
