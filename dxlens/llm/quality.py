"""Quality rules whose cutoffs follow each language and source.

Five counts describe a text: words, code points in words, symbols, repeated
lines and words in repeated three-word windows.  Fixed base rules reject
texts that are too short or mostly repeat themselves.  All other cutoffs are
learnt: per language and source, quantile sketches of four ratios give the
middle half of the texts, and a text far above it is rejected.

A sketch counts texts in bins of equal relative width.  Sketches merge by adding
their counts, without random choices, so verdicts are the same in every run.
The quartiles of a group lean on those of its language, and these on the whole
corpus, the more the fewer texts there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from dxlens.llm.tables import stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Relative width of a sketch's bins: quartiles are exact to half of it.
BIN_WIDTH = 0.02
# Texts that the quartiles of the language or corpus count for in a smaller group.
PRIOR_TEXTS = 25
# How many interquartile ranges above the third quartile a ratio may lie.
FENCE = 4.0
# Ratio -> least distance between third quartile and cutoff, so that groups
# of nearly equal texts don't reject small deviations.
RATIOS = {"symbols_per_word": 0.10, "repeated_line_share": 0.20,
          "repeated_word_share": 0.30, "chars_per_word": 4.0}

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
_SYMBOLS = b"#*$%&|<>"


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice."""
    if len(words) < 4:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    _, pairs = np.unique(ids[:-1] * len(seen) + ids[1:], return_inverse=True)
    _, runs, counts = np.unique(pairs[:-1] * len(seen) + ids[2:], return_inverse=True,
                                return_counts=True)
    twice = counts[runs] > 1
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[i:len(twice) + i] |= twice
    return int(covered.sum())


def count_text(text: bytes | None) -> tuple[int, ...]:
    """The counts of one UTF-8 text, in the order of ``_COUNTS``."""
    if not text:
        return (0,) * len(_COUNTS)
    words = text.split()
    joined = b"".join(words)
    lines = [x for x in text.split(b"\n") if x.strip()]
    return (len(words), len(joined.decode("utf-8", "replace")),
            len(joined) - len(joined.translate(None, _SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated_words(words))


@F.arrow_udf(StructType([StructField(c, LongType()) for c in _COUNTS]))
def _counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        rows = [count_text(x.as_py()) for x in texts]
        columns = np.array(rows, np.int64).reshape(-1, len(_COUNTS)).T
        yield pa.StructArray.from_arrays([pa.array(c) for c in columns], list(_COUNTS))


def measure(docs: DataFrame) -> DataFrame:
    """Add the counts of ``text`` and ``base_failed``; columns of the same
    names are replaced.  A null text counts as one without words."""
    counted = docs.withColumn("_counts", _counts(F.col("text").cast("binary")))
    return counted.withColumns({c: F.col(f"_counts.{c}") for c in _COUNTS}).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    ).drop("_counts")


def _ratios(measured: DataFrame) -> dict:
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {"symbols_per_word": F.col("n_symbols") / words,
            "repeated_line_share": F.col("n_dup_lines") / lines,
            "repeated_word_share": F.col("n_repeat_words") / words,
            "chars_per_word": F.col("word_chars") / words}


def _quartiles(sketches: DataFrame, *keys: str) -> DataFrame:
    """``n, low, high`` of each ratio per ``keys``: the texts in its merged
    sketches and their first and third quartile."""
    merged = sketches.groupBy(*keys, "ratio", "bin").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*keys, "ratio")
    value = F.when(F.col("bin").isNull(), 0.0).otherwise(F.exp((F.col("bin") + 0.5) * BIN_WIDTH))
    # A group has as many rows as its sketch has bins.
    counted = merged.select(
        *keys, "ratio", value.alias("value"), F.sum("n").over(group).alias("all"),
        F.sum("n").over(group.orderBy(F.col("bin").asc_nulls_first())).alias("upto"))
    return counted.groupBy(*keys, "ratio").agg(F.first("all").alias("n"), *[
        F.min(F.when(F.col("upto") >= F.col("all") * share, F.col("value"))).alias(name)
        for name, share in (("low", 0.25), ("high", 0.75))])


def cutoffs(measured: DataFrame) -> DataFrame:
    """One row per language and source with the highest accepted ratios.

    Texts that fail the base rules don't shape the cutoffs.
    """
    ratios = F.explode(F.array(*[
        F.struct(F.lit(name).alias("ratio"), F.when(value > 0, F.floor(F.log(value) / BIN_WIDTH)).alias("bin"))
        for name, value in _ratios(measured).items()]))
    sketches = stored(measured.where(~F.col("base_failed")).select("lang", "source", ratios.alias("r")).groupBy(
        "lang", "source", "r.ratio", "r.bin").agg(F.count("*").alias("n")), "quality-sketches")
    g, l = _quartiles(sketches, "lang", "source").alias("g"), _quartiles(sketches, "lang").alias("l")
    joined = g.join(l, F.col("g.lang").eqNullSafe(F.col("l.lang")) & (F.col("g.ratio") == F.col("l.ratio"))).join(
        _quartiles(sketches).alias("c"), F.col("g.ratio") == F.col("c.ratio"))

    def leaning(level: str, quartile: str, wider):
        n = F.col(f"{level}.n")
        return (n * F.col(f"{level}.{quartile}") + PRIOR_TEXTS * wider) / (n + PRIOR_TEXTS)

    low, high = (leaning("g", q, leaning("l", q, F.col(f"c.{q}"))) for q in ("low", "high"))
    margin = F.element_at(F.create_map(*[F.lit(x) for r in RATIOS.items() for x in r]), F.col("g.ratio"))
    limits = joined.select("g.lang", "g.source", "g.ratio", (
        high + F.greatest(FENCE * (high - low), margin)).alias("limit"))
    return stored(limits.groupBy("lang", "source").agg(*[
        F.max(F.when(F.col("ratio") == r, F.col("limit"))).alias(f"max_{r}") for r in RATIOS]), "quality-cutoffs")


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``kept`` to measured texts: false when the base rules or a cutoff of
    the text's language and source reject it.  Null languages and sources form
    groups of their own; a group without cutoffs holds no passable text."""
    m, t = measured.alias("m"), limits.alias("t")
    within = F.lit(True)
    for ratio, value in _ratios(measured).items():
        within = within & (value <= F.col(f"t.max_{ratio}"))
    kept = F.coalesce(~F.col("base_failed") & within, F.lit(False))
    joined = m.join(t, F.col("m.lang").eqNullSafe(F.col("t.lang"))
                    & F.col("m.source").eqNullSafe(F.col("t.source")), "left")
    return joined.select(*[F.col(f"m.`{c}`") for c in measured.columns if c != "kept"],
                         kept.alias("kept"))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """The counts and the verdict of every document, without its text."""
    measured = stored(measure(docs.select("doc_id", "text", "lang", "source")).drop("text"),
                      "quality-counts")
    return judge(measured, cutoffs(measured))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns.

    Texts are counted a second time instead of being shuffled to a verdict.
    """
    counts = stored(measure(docs.select("text", "lang", "source")).drop("text"), "quality-counts")
    packed = docs.select("lang", "source", "text", F.struct("*").alias("_row"))
    return judge(measure(packed), cutoffs(counts)).where("kept").select("_row.*")
