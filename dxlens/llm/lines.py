"""Removal of lines that many documents share, such as menus and licence notices.

Each line becomes a hash.  The hashes are dealt to tasks by ranges and sorted by
document and position, so that a task streams the first occurrences of a line
and counts its documents without holding them.  A line that fills several tasks
is counted in parts.  The result is a compressed bitmap of the lines that a
document keeps; texts are not copied.

Two lines are equal when they are so without the ASCII blanks around them and in
lower case (A-Z only).  Blank lines always stay.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dxlens.llm.tables import stored

_LINES = "key long, row long, position int"
_FOUND = "row long, position int, key long, documents int"
_TYPES = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}


def _batch(schema: str, *columns) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, _TYPES[t]) for c, (_, t) in zip(columns, fields)], [name for name, _ in fields])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for row, text in zip(*(c.to_pylist() for c in batch.columns)):
            # For bytes, strip() and lower() know ASCII only.
            keys = [line.strip().lower() for line in (text or b"").split(b"\n")]
            at = [i for i, key in enumerate(keys) if key]
            if at:
                hashes = np.fromiter((xxhash.xxh3_64_intdigest(keys[i]) for i in at), np.uint64, len(at))
                found.append((hashes.view(np.int64), np.full(len(at), row), np.array(at, np.int32)))
        if found:
            yield _batch(_LINES, *map(np.concatenate, zip(*found)))


def _shared_lines(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Positions of the lines that ``least`` documents hold, from sorted lines.

    The first and the last key of a task may go on in its neighbours.  For these,
    a row without a position says how many documents this task has seen, and as
    long as these are too few, the lines follow with their key.
    """
    def told(key: int, documents: int) -> pa.RecordBatch:
        return _batch(_FOUND, [None], [None], [key], [documents])

    def undecided(keys, rows, at) -> pa.RecordBatch:
        return _batch(_FOUND, rows, at, keys, np.ma.masked_all(len(keys), np.int32))

    held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)]
    first = done = None  # the task's first key; the last key, once it has documents enough
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, rows, at = (np.concatenate([h, c.to_numpy(zero_copy_only=False)]) for h, c in zip(held, batch.columns))
        change = np.r_[True, keys[1:] != keys[:-1]]
        starts = np.flatnonzero(change)
        documents = np.add.reduceat((change | np.r_[True, rows[1:] != rows[:-1]]).astype(np.int64), starts)
        shared = documents >= least
        if keys[0] == done:
            shared[0] = True
        drop = np.repeat(shared, np.diff(np.r_[starts, len(keys)]))
        if drop.any():
            yield _batch(_FOUND, rows[drop], at[drop], np.ma.masked_all(drop.sum(), np.int64),
                         np.ma.masked_all(drop.sum(), np.int32))
        first = keys[0] if first is None else first
        if keys[0] == first and len(starts) > 1:
            yield told(first, documents[0] if keys[0] != done else least)
            if not shared[0]:
                yield undecided(keys[:starts[1]], rows[:starts[1]], at[:starts[1]])
        last = len(keys) if shared[-1] else starts[-1]
        done = keys[-1] if shared[-1] else None
        held = [x[last:] for x in (keys, rows, at)]
    if done is not None:
        yield told(done, least)
    elif len(held[0]):
        yield told(held[0][0], 1 + np.count_nonzero(held[1][1:] != held[1][:-1]))
        yield undecided(*held)


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def bitmap(parts: list[np.ndarray]) -> bytes:
        at = np.concatenate(parts)
        keep = np.ones((at.max() // 8 + 1) * 8, bool)  # whole bytes
        keep[at] = False
        return zlib.compress(np.packbits(keep).tobytes(), 1)

    # The last document goes on in the next batch.
    current, parts = None, []
    for batch in batches:
        rows, at = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]]) if len(rows) else []
        done = []
        for start, part in zip(starts, np.split(at, starts[1:])):
            if rows[start] != current:
                if parts:
                    done.append((current, bitmap(parts)))
                current, parts = rows[start], []
            parts.append(part)
        if done:
            yield _batch("row long, keep binary", *zip(*done))
    if parts:
        yield _batch("row long, keep binary", [current], [bitmap(parts)])


def _with_row(docs: DataFrame) -> DataFrame:
    return docs.select(F.xxhash64("doc_id", "text").alias("row"), F.col("text").cast("binary").alias("text"),
                       F.struct("*").alias("document"))


def shared_line_bitmaps(docs: DataFrame, least: int) -> DataFrame:
    """``row, keep`` for each document that loses lines.

    A line goes, in every document, when ``least`` documents hold it.  ``row`` is the
    hash of a document's id and text: equal rows are one document, and an id with
    several texts stands for several.  ``keep`` is a zlib-compressed bitmap, most
    significant bit first, with a zero for each lost line; lines after its end stay.
    A null or empty text is one blank line, which stays.  An empty table gives none.
    """
    lines = stored(_with_row(docs).select("row", "text").mapInArrow(_hashed, _LINES), "lines")
    found = stored(lines.repartitionByRange("key", "row").sortWithinPartitions("key", "row", "position").mapInArrow(
        lambda batches: _shared_lines(batches, least), _FOUND), "shared-lines")
    shared = found.where("documents is not null").groupBy("key").agg(F.sum("documents").alias("n")).where(
        F.col("n") >= least)
    late = found.where("key is not null and documents is null").join(shared, "key", "left_semi")
    return (found.where("key is null").select("row", "position").union(late.select("row", "position"))
            .repartition("row").sortWithinPartitions("row").mapInArrow(_bitmaps, "row long, keep binary"))


def drop_shared_lines(docs: DataFrame, least: int = 10) -> DataFrame:
    """``docs`` without the lines that ``least`` documents share, plus ``n_lines``
    (before) and ``n_dropped``.

    Columns of these names are replaced, all others stay.  Documents that lose all
    lines keep an empty text; a null text becomes empty.  See
    :func:`shared_line_bitmaps` for what counts as equal and as one document.
    """
    @F.arrow_udf("text binary, n_lines long, n_dropped long")
    def kept(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
        out = []
        for text, bitmap in zip(texts.to_pylist(), bitmaps.to_pylist()):
            lines = (text or b"").split(b"\n")
            stay = lines
            if bitmap:
                bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[:len(lines)]
                stay = [line for line, bit in zip(lines, bits) if bit] + lines[len(bits):]
            out.append((b"\n".join(stay), len(lines), len(lines) - len(stay)))
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*out), (pa.binary(), pa.int64(), pa.int64()))] if out else
            [pa.array([], t) for t in (pa.binary(), pa.int64(), pa.int64())], ["text", "n_lines", "n_dropped"])

    found = _with_row(docs).join(shared_line_bitmaps(docs, least), "row", "left")
    found = found.select("document", kept("text", "keep").alias("kept"))
    counts = [f"kept.{c}" for c in ("n_lines", "n_dropped")]
    return found.select(*[F.col("kept.text").cast("string").alias(c) if c == "text" else F.col("document")[c].alias(c)
                          for c in docs.columns if c not in ("n_lines", "n_dropped")], *counts)
