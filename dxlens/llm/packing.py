"""Packing tokenized documents into sequences of fixed length.

Documents longer than a sequence are cut into whole sequences and a rest.
Packing the rests is a cutting-stock problem over the histogram of their
lengths: which patterns of lengths fill a sequence, and how often is each used?
Column generation solves its linear relaxation.  A small linear program over the
known patterns gives every length a price, and a knapsack over these prices
finds the most valuable new pattern, until none pays for itself.  Pattern counts
are rounded down, what is left over is packed greedily, and documents take
their places in the patterns by their rank within their length.

The program sees lengths in steps of ``capacity / 256``, so it never has more
than 256 rows, however many documents there are.  Short pieces of one length go
into it as bundles, so that rounding costs a bundle less than a step.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dxlens.llm.tables import stored
from dxlens.operators.ordering import ordered_offsets

CAPACITY = 2048
END_ID = 1
STEPS = 256
# The program ends when its bound proves this share of sequences unavoidable.
GAP = 2e-3
MAX_PATTERNS = 5_000

# Where a byte-level tokenizer cuts Latin-1 texts before merging, so that the
# ids of repeated pieces can be remembered.
_LETTER = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff"
_NUMBER = r"0-9\xb2\xb3\xb9\xbc-\xbe"
_BLANK = r"\t-\r \x85\xa0"
_PIECES = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTER}]+| ?[{_NUMBER}]+| ?[^{_BLANK}{_LETTER}{_NUMBER}]+"
    rf"|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+")


class TextIds:
    """Token ids of texts as little-endian unsigned 32-bit bytes.

    Texts within Latin-1 are cut into pieces whose ids are remembered, up to
    ``limit`` pieces at a time; other texts, and those that hold a special
    token's string, go to the tokenizer whole.
    """

    def __init__(self, path: str, limit: int = 1_000_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.limit = limit

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in
                self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def of(self, text: str) -> bytes:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self._encode([text])[0]
        if any(s in text for s in self.special):
            return self._encode([text])[0]
        pieces = _PIECES.findall(text)
        if missing := [x for x in set(pieces) if x not in self.known]:
            if len(self.known) > self.limit:
                self.known.clear()
                missing = list(set(pieces))
            self.known.update(zip(missing, self._encode(missing)))
        return b"".join(map(self.known.__getitem__, pieces))


@cache
def text_ids(path: str) -> TextIds:
    """One tokenizer per worker process: later tasks find the pieces of earlier ones."""
    return TextIds(path)


_PIECE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])


def _cut(tokenizer: str, capacity: int):
    @F.arrow_udf("doc_tokens long, pieces array<struct<start: long, length: long, ids_crc32: long>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import os
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        ids_of = text_ids(tokenizer)
        end = np.array([END_ID], "<u4").tobytes()
        for texts in batches:
            totals, pieces = [], []
            for text in texts:
                ids = ids_of.of(text.as_py() or "") + end
                totals.append(len(ids) // 4)
                pieces.append([
                    {"start": at // 4, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)}
                    for at in range(0, len(ids), 4 * capacity)
                    if (part := ids[at:at + 4 * capacity])])
            yield pa.StructArray.from_arrays(
                [pa.array(totals, pa.int64()), pa.array(pieces, pa.list_(_PIECE))],
                ["doc_tokens", "pieces"])
    return cut


def best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """The most valuable multiset of ``sizes`` that fits ``capacity``."""
    value = np.zeros(capacity + 1)
    choice = np.zeros(capacity + 1, np.int64)
    price = np.zeros(capacity + 1)
    price[sizes] = prices
    for room in range(1, capacity + 1):
        # A size without a price leaves its room empty.
        worth = price[1:room + 1] + value[room - 1::-1]
        choice[room] = best = worth.argmax() + 1
        value[room] = worth[best - 1]
    counts, room = np.zeros(len(sizes)), capacity
    position = {int(s): i for i, s in enumerate(sizes)}
    while room > 0:
        size = int(choice[room])
        if price[size] > 0:
            counts[position[size]] += 1
        room -= size
    return counts, float(value[capacity])


def cutting_patterns(demand: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns (size -> count) and their repeats that hold every demanded size
    exactly as often as it occurs.

    ``demand`` has at most ``capacity`` sizes, each from 1 to ``capacity``.
    """
    sizes = np.array(sorted(s for s, n in demand.items() if n), np.int64)
    if not len(sizes):
        return []
    need = np.array([demand[int(s)] for s in sizes], float)
    # The first patterns repeat one size; the basis is kept as its inverse.
    basis = [np.eye(len(sizes))[i] * (capacity // s) for i, s in enumerate(sizes)]
    inverse = np.diag([1.0 / (capacity // s) for s in sizes])
    amounts = inverse @ need
    for _ in range(MAX_PATTERNS):
        prices = inverse.sum(axis=0)
        column, value = best_pattern(sizes, np.maximum(prices, 0), capacity)
        if value <= 1 + GAP or (prices >= 0).all() and amounts.sum() <= (1 + GAP) * (prices @ need) / value:
            break
        change = inverse @ column
        with np.errstate(divide="ignore", invalid="ignore"):
            steps = np.where(change > 1e-9, amounts / change, np.inf)
        out = int(np.argmin(steps))
        if not np.isfinite(steps[out]):
            break
        amounts -= steps[out] * change
        amounts[out] = steps[out]
        amounts = np.maximum(amounts, 0)
        inverse[out] /= change[out]
        rest = change.copy()
        rest[out] = 0
        inverse -= np.outer(rest, inverse[out])
        basis[out] = column
    plan: list[tuple[dict[int, int], int]] = []
    left = need.astype(np.int64)
    for pattern, amount in sorted(zip(basis, amounts), key=lambda x: -x[1]):
        pattern = pattern.astype(np.int64)
        used = pattern > 0
        repeats = min(int(amount + 1e-6), int((left[used] // pattern[used]).min()))
        if repeats:
            left -= repeats * pattern
            plan.append(({int(s): int(n) for s, n in zip(sizes[used], pattern[used])}, repeats))
    # Rounding leaves a few sequences' worth for each pattern: largest first.
    while left.any():
        room, pattern = capacity, {}
        for i in np.flatnonzero(left)[::-1]:
            if n := min(int(left[i]), room // int(sizes[i])):
                pattern[int(sizes[i])] = n
                room -= n * int(sizes[i])
        repeats = min(int(left[np.searchsorted(sizes, s)]) // n for s, n in pattern.items())
        for s, n in pattern.items():
            left[np.searchsorted(sizes, s)] -= repeats * n
        plan.append((pattern, repeats))
    return plan


def _places(plan: list[tuple[dict[int, int], int]]) -> Iterator[tuple[int, int, int, int, int]]:
    """``size, from_rank, to_rank, each, first``: which ranks of a size fill a
    pattern, how many go into each of its sequences, and the first of these."""
    ranks: dict[int, int] = {}
    first = 0
    for pattern, repeats in plan:
        for size, each in pattern.items():
            start = ranks.get(size, 0)
            ranks[size] = start + each * repeats
            yield size, start, ranks[size], each, first
        first += repeats


def bundled(lengths: dict[int, int], capacity: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """``length, from_rank, to_rank, bundle, size, first``: which ranks of a length
    share bundles of ``bundle`` pieces, their size in steps, and the number of the
    first one among all bundles of that size.

    A bundle takes up to a quarter of a sequence; what is left of a length is a
    smaller bundle.
    """
    step = capacity // STEPS or 1
    numbers: dict[int, int] = {}
    for length, count in sorted(lengths.items()):
        most = max(1, min(step, capacity // 4 // length))
        whole = count - count % most
        for start, stop, bundle in ((0, whole, most), (whole, count, count - whole)):
            if start < stop:
                size = -(-length * bundle // step)
                first = numbers.get(size, 0)
                numbers[size] = first + (stop - start) // bundle
                yield length, start, stop, bundle, size, first


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``.

    ``tokenizer`` is the path of a tokenizer file, the same on all machines.
    Null and empty texts hold only the end id.  Repeated documents are packed
    as often as they occur.
    """
    spark = docs.sparkSession
    cut = docs.select("doc_id", _cut(tokenizer, capacity)("text").alias("t"))
    pieces = stored(cut.select("doc_id", "t.doc_tokens", F.explode("t.pieces").alias("p")).select(
        "doc_id", "p.start", "p.length", "p.ids_crc32", "doc_tokens"), "packing-pieces")
    # At most one row per length.
    bundles = list(bundled({r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}, capacity))
    demand: dict[int, int] = {}
    for _, start, stop, bundle, size, _ in bundles:
        demand[size] = demand.get(size, 0) + (stop - start) // bundle
    places = list(_places(cutting_patterns(demand, capacity // (capacity // STEPS or 1))))
    ranked = ordered_offsets(
        pieces.withColumn("turn", F.pmod(F.xxhash64("doc_id", "start"), F.lit(1 << 20))),
        ["length"], "turn", [F.col("turn"), F.col("doc_id"), F.col("start")], name="rank")
    # Both tables have a bounded number of rows: patterns are as few as sizes.
    numbered = ranked.join(F.broadcast(spark.createDataFrame(
        bundles, "length long, from_rank long, to_rank long, bundle long, size int, first long")), "length").where(
        "rank >= from_rank and rank < to_rank").withColumn("number", F.col("first") + F.floor(
            (F.col("rank") - F.col("from_rank")) / F.col("bundle"))).drop("from_rank", "to_rank", "bundle", "first")
    placed = numbered.join(F.broadcast(spark.createDataFrame(
        places, "size int, from_rank long, to_rank long, each long, first long")), "size").where(
        "number >= from_rank and number < to_rank").withColumn("sequence_id", (F.col("first") + F.floor(
            (F.col("number") - F.col("from_rank")) / F.col("each"))).cast("long"))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "rank").rowsBetween(
        Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(inside), F.lit(0)).cast("long")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
