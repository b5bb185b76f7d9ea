"""Katz backoff language model over words, trained and evaluated in tables.

Every run of up to three words that training has seen keeps a Good-Turing
discounted share of its history's probability; the mass set free goes to all
other words in proportion to their probability after the history without its
first word.  Each history's distribution adds up to one.  One unknown word
stands for all words that training lacks.

Every word of every text travels once, with its two neighbours, to the part of
the model that its hash names.  There lie all runs with this word in the middle,
so a part can weigh its runs and score the texts' words without asking others.
Only two things come from elsewhere: the counts of rare words that follow, and
totals over the whole training.  Very frequent words are dealt to several parts
by the word before them; these parts also get the counts of all that follows.

Frequent words travel as short numbers.  These come from a sample of the texts,
which shapes only the size of what is sent, never a score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dxlens.llm.words import WordHashes, mixed

# Counts above this are not discounted.
RELIABLE = 5
COMMON_WORDS = 1 << 18
# Bytes of text from which the numbers of frequent words are drawn.
SAMPLE = 32_000_000
# Words that a task gathers before it sends them, that one part holds, and from which a word is dealt to more parts.
CHUNK, PART, SLICE = 1_000_000, 400_000, 400_000
# A task takes the parts of a group one after the other and answers for all of them at once.
GROUPS, GROUP = 48, 20

# No word contains a blank, so these hashes belong to none.
START, END, NONE = (np.uint64(xxhash.xxh3_64_intdigest(s)) for s in (b" ", b"\n", b"\t"))
_FRAME = np.array([0, START, END, NONE], np.uint64)

_ASKED = "group int, part int, chunk long, learn boolean, size long, numbers binary, rare binary, ids binary"
_NOTES = "group int, part int, size long, numbers binary, rare binary"
_ANSWERS = "chunk long, size long, sums binary, ids binary, tokens long"
_SCORES = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _packed(*columns: np.ndarray) -> bytes:
    """Columns of equal length, each cut into planes of bytes, which compress well."""
    return pa.compress(b"".join(np.ascontiguousarray(c).view(np.uint8).reshape(len(c), c.itemsize).T.tobytes()
                                for c in columns), codec="zstd", asbytes=True)


def _unpacked(data: bytes, size: int, *kinds) -> list[np.ndarray]:
    widths = [np.dtype(k).itemsize for k in kinds]
    raw = np.frombuffer(pa.decompress(data, size * sum(widths), "zstd", asbytes=True), np.uint8)
    ends = np.cumsum(widths) * size
    return [np.ascontiguousarray(raw[end - w * size:end].reshape(w, size).T).reshape(-1).view(k)
            for k, w, end in zip(kinds, widths, ends)]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mixed(left + mixed(right))


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, where each is first found, and the group of every key."""
    return np.unique(keys, return_index=True, return_inverse=True)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``keys``, and whether they are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class _Numbers:
    """Short numbers of frequent words (0: none), and into how many slices a word is dealt."""

    def __init__(self, words: np.ndarray, slices: np.ndarray):
        self.words = np.concatenate([_FRAME, words])
        self.slices = np.concatenate([np.ones(len(_FRAME), np.int64), slices])
        self.order = np.argsort(self.words[1:]) + 1
        self.sorted = self.words[self.order]

    def of(self, words: np.ndarray) -> np.ndarray:
        at, found = _find(self.sorted, words)
        return np.where(found, self.order[at], 0).astype(np.uint32)

    def rare(self, *columns: tuple[np.ndarray, np.ndarray]) -> bytes:
        return _packed(np.concatenate([words[numbers == 0] for numbers, words in columns]))

    def restored(self, rare: bytes, *columns: np.ndarray) -> list[np.ndarray]:
        sizes = [int((c == 0).sum()) for c in columns]
        rest, = _unpacked(rare, sum(sizes), np.uint64)
        out = []
        for numbers, words in zip(columns, np.split(rest, np.cumsum(sizes)[:-1])):
            out.append(self.words[numbers])
            out[-1][numbers == 0] = words
        return out


def _home(words: np.ndarray, piece: np.ndarray, parts: int) -> np.ndarray:
    keys = mixed(words + piece.astype(np.uint64))
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _group(part, parts: int):
    """The group of a part."""
    return part % max(math.ceil(parts / GROUP), min(parts, GROUPS))


def _by_part(rows: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    for part in sorted(set(rows["part"].to_pylist())):
        yield part, rows.filter(pc.equal(rows["part"], part))


def _table(rows: list[tuple], *columns: tuple[str, pa.DataType]) -> pa.Table:
    return pa.table([pa.array(c, k) for c, (_, k) in zip(list(zip(*rows)) or [()] * len(columns), columns)],
                    names=[name for name, _ in columns])


def _bounds(part: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``part, start, stop`` of each run of equal values."""
    first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else []
    yield from zip(part[first].tolist() if len(part) else [], first, [*first[1:], len(part)])


def _frequent_words(docs: DataFrame, size: int) -> _Numbers:
    share = min(1.0, SAMPLE / max(size, 1))
    most = COMMON_WORDS

    def most_found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                found.update((text or b"").lower().split())
        top = found.most_common(most)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.array([xxhash.xxh3_64_intdigest(w) for w, _ in top], np.uint64).view(np.int64)),
             pa.array([n for _, n in top], pa.int64())], ["word", "n"])

    texts = docs.select(F.col("text").cast("binary").alias("text"))
    texts = texts if share == 1 else texts.sample(share, seed=1)
    table = texts.mapInArrow(most_found, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).orderBy(
        F.desc("n"), "word").limit(most).toArrow()
    return _Numbers(table["word"].to_numpy().view(np.uint64),
                    np.ceil(table["n"].to_numpy() / share / SLICE).astype(np.int64))


def _places(parts: int, shared):
    """Every word with its neighbours, in a block for each part of the model."""
    def flush(chunk: int, ids: list[int], texts: list[np.ndarray], learn: bool) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        middle = np.concatenate([x for t in texts for x in (_FRAME[1:2], t, _FRAME[2:3])])
        doc = np.repeat(np.arange(len(texts), dtype=np.uint32), [len(t) + 2 for t in texts])
        short = numbers.of(middle)
        # 1, 2 and 3 are the numbers of the start, the end and nothing.
        left, right = np.r_[NONE, middle[:-1]], np.r_[middle[1:], NONE]
        short_left, short_right = np.r_[np.uint32(3), short[:-1]], np.r_[short[1:], np.uint32(3)]
        left[short == 1], short_left[short == 1] = NONE, 3
        right[short == 2], short_right[short == 2] = NONE, 3
        part = _home(middle, mixed(left) % numbers.slices[short].astype(np.uint64), parts)
        order = np.argsort(part.astype(np.uint64) << np.uint64(48) | short.astype(np.uint64) << np.uint64(28)
                           | np.where(short == 0, middle >> np.uint64(36), np.uint64(0)), kind="stable")
        rows = []
        for p, start, stop in _bounds(part[order]):
            at = order[start:stop]
            columns = short[at], short_left[at], short_right[at]
            rows.append((_group(p, parts), p, chunk, learn, len(at),
                         _packed(np.diff(columns[0], prepend=np.uint32(0)), *columns[1:], doc[at]),
                         numbers.rare(*zip(columns, (middle[at], left[at], right[at]))),
                         None if rows else np.array(ids, np.int64).tobytes()))
        yield from _table(rows, ("group", pa.int32()), ("part", pa.int32()), ("chunk", pa.int64()), ("learn", pa.bool_()),
                          ("size", pa.int64()), ("numbers", pa.binary()), ("rare", pa.binary()), ("ids", pa.binary())
                          ).to_batches(max_chunksize=1000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        chunks = count(TaskContext.get().partitionId() << 32)
        waiting = {True: ([], []), False: ([], [])}
        sizes = {True: 0, False: 0}
        for batch in batches:
            for doc_id, text, learn in zip(*(c.to_pylist() for c in batch.columns)):
                words = hashes.of((text or b"").lower().split())
                waiting[learn][0].append(doc_id)
                waiting[learn][1].append(words)
                sizes[learn] += len(words) + 2
                if sizes[learn] >= CHUNK:
                    yield from flush(next(chunks), *waiting[learn], learn)
                    waiting[learn], sizes[learn] = ([], []), 0
        for learn, (ids, texts) in waiting.items():
            if ids:
                yield from flush(next(chunks), ids, texts, learn)
    return run


def _read(numbers: _Numbers, asked: pa.Table, learn: bool | None = None) -> list[np.ndarray]:
    """The words of a part with their neighbours: three columns of numbers, three of hashes,
    then the text's place in its chunk and the row."""
    found = [[np.zeros(0, k)] for k in (*[np.uint32] * 3, *[np.uint64] * 3, np.uint32, np.int32)]
    for i, row in enumerate(r for b in asked.to_batches() for r in b.to_pylist()):
        if learn in (None, row["learn"]):
            middle, left, right, doc = _unpacked(row["numbers"], row["size"], *[np.uint32] * 4)
            short = np.cumsum(middle, dtype=np.uint32), left, right
            for column, values in zip(found, (*short, *numbers.restored(row["rare"], *short), doc,
                                              np.full(len(doc), i, np.int32))):
                column.append(values)
    return [np.concatenate(c) for c in found]


def _histogram(n: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, ... up to one more than ``RELIABLE``."""
    return np.bincount(n[(n > 0) & (n <= RELIABLE + 1)], minlength=RELIABLE + 2)


def _tally(shared):
    """Counts of counts, the sum and number of rare words' counts, and the counts of frequent words."""
    def of(numbers: _Numbers, asked: pa.Table) -> np.ndarray:
        short, _, _, middle, left, right, _, _ = _read(numbers, asked, True)
        word = short != 1
        rare = np.unique(middle[short == 0], return_counts=True)[1]
        pairs = _pair_keys(left[word], middle[word])
        longer = right[word] != NONE
        runs = _pair_keys(pairs[longer], right[word][longer])
        return np.concatenate([
            _histogram(rare), *(_histogram(np.unique(k, return_counts=True)[1]) for k in (pairs, runs)),
            [rare.sum(), len(rare), rare[rare > RELIABLE].sum()],
            np.bincount(short[(short > 0) & word], minlength=len(numbers.words))]).astype(np.int64)

    def run(asked: pa.Table) -> pa.Table:
        totals = sum(of(shared.value, rows) for _, rows in _by_part(asked))
        return pa.table({"one": pa.array([1], pa.int32()), "totals": [_packed(totals)]})
    return run


_HEAD = 3 * (RELIABLE + 2) + 3


def _added(shared):
    def run(tallies: pa.Table) -> pa.Table:
        size = _HEAD + len(shared.value.words)
        totals = np.zeros(size, np.int64)
        for data in tallies["totals"]:
            totals += _unpacked(data.as_py(), size, np.int64)[0]
        return pa.table({"size": [size], "numbers": [_packed(totals)]})
    return run


def _followers(parts: int, shared):
    """Counts of pairs for the parts of their first words: where the second word is rare,
    or the first one is dealt to several parts."""
    def of(numbers: _Numbers, asked: pa.Table) -> Iterator[tuple]:
        short, short_left, _, middle, left, _, _, _ = _read(numbers, asked, True)
        slices = numbers.slices[short_left]
        some = np.flatnonzero((short != 1) & ((short == 0) | (slices > 1)))
        _, first, group = _groups(_pair_keys(left[some], middle[some]))
        n = np.bincount(group, minlength=len(first))
        _, of, word = _groups(middle[some])
        # Only rare words have all their places here; the others' counts are totals.
        times = np.where(short[some][of] == 0, np.bincount(word, minlength=len(of)), 0)[word[first]]
        at = some[first]
        copies = slices[at]
        piece = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        at, n, times = (np.repeat(x, copies) for x in (at, n, times))
        part = _home(left[at], piece, parts)
        order = np.lexsort((short_left[at], part))
        for p, start, stop in _bounds(part[order]):
            o = order[start:stop]
            columns = short_left[at[o]], short[at[o]]
            yield (_group(p, parts), p, stop - start, _packed(*columns, n[o].astype(np.int64), times[o].astype(np.int64)),
                   numbers.rare(*zip(columns, (left[at[o]], middle[at[o]]))))

    def run(asked: pa.Table) -> pa.Table:
        return _table([row for _, rows in _by_part(asked) for row in of(shared.value, rows)], (
            "group", pa.int32()), ("part", pa.int32()), ("size", pa.int64()), ("numbers", pa.binary()), ("rare", pa.binary()))
    return run


def discounts(counts: dict[int, int]) -> list[float]:
    """Katz's factors for the counts 1 to ``RELIABLE`` from counts of counts.

    Where these are too irregular for a factor between 0 and 1, half an
    occurrence is taken off instead.
    """
    n = [counts.get(r, 0) for r in range(RELIABLE + 2)]
    common = (RELIABLE + 1) * n[-1] / n[1] if n[1] else 1.0
    found = []
    for r in range(1, RELIABLE + 1):
        d = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common) if n[r] and common < 1 else 0.0
        found.append(d if 0 < d < 1 else (r - 0.5) / r)
    return found


class Totals:
    """What all parts of the model share."""

    def __init__(self, totals: np.ndarray):
        width = RELIABLE + 2
        self.counts = totals[_HEAD:]
        shape = totals[:3 * width].reshape(3, width).copy()
        shape[0] += _histogram(self.counts)
        self.factors = [np.array([0.0, *discounts(dict(enumerate(s.tolist()))), 1.0]) for s in shape]
        tokens, types, reliable = totals[3 * width:_HEAD].tolist()
        self.tokens = tokens + int(self.counts.sum())
        self.types = types + int((self.counts > 0).sum())
        reliable += int(self.counts[self.counts > RELIABLE].sum())
        kept = reliable + float((shape[0] * np.arange(width) * self.factors[0])[:-1].sum())
        seen = kept / max(self.tokens, 1)
        self.unknown = max(1 - seen, 1 / (self.tokens + 1))
        self.share = (1 - self.unknown) / kept if kept else 0.0

    def mass(self, order: int, n: np.ndarray) -> np.ndarray:
        return n * self.factors[order - 1][np.minimum(n, RELIABLE + 1)]

    def p(self, n: np.ndarray) -> np.ndarray:
        return np.where(n > 0, self.mass(1, n) * self.share, self.unknown)


def _weights(kept: np.ndarray, times: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each history: the share of its seen runs' mass, and the logarithm of its backoff weight."""
    seen = times > 0
    times, kept = np.where(seen, times, 1), np.where(seen, kept, 1)
    left_over = np.maximum(1 - kept / times, 0.5 / times)
    return (1 - left_over) / kept, np.log10(left_over / np.where(seen, 1 - lower, left_over))


class _Part:
    """The runs around the words of one part."""

    def __init__(self, numbers: _Numbers, totals: Totals, asked: pa.Table, notes: pa.Table):
        (self.short, _, short_right, self.middle, self.left, self.right, self.doc, self.row) = _read(numbers, asked)
        learn = np.array(asked["learn"].to_pylist(), bool)[self.row] if len(self.row) else np.zeros(0, bool)
        known = [[np.zeros(0, k)] for k in (np.uint64, np.uint64, np.int64, np.int64)]
        self.totals = totals
        for r in notes.to_pylist():
            a, b, n, times = _unpacked(r["numbers"], r["size"], np.uint32, np.uint32, np.int64, np.int64)
            for column, values in zip(known, (*numbers.restored(r["rare"], a, b), n,
                                              np.where(b > 0, totals.counts[b], times))):
                column.append(values)

        # Single words, and whether training has seen them after the word before.
        self.words, first, self.word = _groups(self.middle)
        self.n = np.where(self.short[first] > 0, totals.counts[self.short[first]],
                          np.bincount(self.word, learn, len(first)).astype(np.int64))
        _, _, self.history = _groups(_pair_keys(self.left, self.middle))
        self.new = np.bincount(self.history, learn)[self.history] == 0 if len(learn) else learn

        # Pairs that begin with this part's words.
        self.next = np.flatnonzero(self.right != NONE)
        middle, right, taught = self.middle[self.next], self.right[self.next], learn[self.next]
        keys, first, self.pair = _groups(_pair_keys(middle, right))
        n = np.bincount(self.pair, taught, len(first)).astype(np.int64)
        place = self.next[first]
        own = (n > 0) & (short_right[place] > 0) & (numbers.slices[self.short[place]] == 1)
        for column, values in zip(known, (middle[first], right[first], n, totals.counts[short_right[place]])):
            column.append(values[own])
        before, after, n, times = (np.concatenate(c) for c in known)
        # Two slices of one word may lie in the same part.
        seen, first = np.unique(_pair_keys(before, after), return_index=True)
        self.before, self.after, n, times = (x[first] for x in (before, after, n, times))
        heads, _, head = _groups(self.before)
        kept = totals.mass(2, n)
        share, back = _weights(*(np.bincount(head, x, len(heads)) for x in (kept, n, totals.p(times))))
        self.q = kept * share[head]
        self.gain = np.log10(self.q) - back[head] - np.log10(totals.p(times))
        at, found = _find(heads, self.words)
        self.back = np.where(found, back[at], 0.0) if len(heads) else np.zeros(len(self.words))
        at, found = _find(seen, keys)
        q = np.where(found, self.q[at], 0.0) if len(seen) else np.zeros(len(keys))
        pairs = np.where(q > 0, np.log10(np.where(q > 0, q, 1)), self.back[self.word[place]])

        # Runs of three words around them.
        self.values = pairs[self.pair]
        inner = np.flatnonzero(self.short[self.next] != 1)
        place = self.next[inner]
        _, first, run = _groups(_pair_keys(self.history[place].astype(np.uint64), self.right[place]))
        n = np.bincount(run, taught[inner], len(first)).astype(np.int64)
        history, pair = self.history[place[first]], self.pair[inner[first]]
        kept = totals.mass(3, n)
        share, back = _weights(*(np.bincount(history, x, len(self.middle)) for x in (kept, n, np.where(n > 0, q[pair], 0))))
        values = np.where(n > 0, np.log10(np.where(n > 0, kept * share[history], 1)), back[history] + pairs[pair])
        self.values[inner] = values[run]


def _parts(numbers: _Numbers, asked: pa.Table, notes: pa.Table) -> Iterator[tuple[_Part, pa.Table]]:
    """The parts of a group, one at a time, with the texts' words that they hold."""
    if asked.num_rows:
        shared = pc.is_null(notes["rare"])
        row = notes.filter(shared).to_pylist()[0]
        totals = Totals(_unpacked(row["numbers"], row["size"], np.int64)[0])
        notes = notes.filter(pc.invert(shared))
        for part, rows in _by_part(asked):
            yield _Part(numbers, totals, rows, notes.filter(pc.equal(notes["part"], part))), rows


def _score(shared):
    """What a group of parts adds to the sums of each text."""
    def run(asked: pa.Table, notes: pa.Table) -> pa.Table:
        found: dict[int, np.ndarray] = {}
        ids: dict[int, bytes] = {}
        tokens = 0
        for part, rows in _parts(shared.value, asked, notes):
            totals, word = part.totals, part.short != 1
            tokens = totals.tokens
            score = np.where(word & part.new, np.log10(totals.p(part.n))[part.word], 0.0)
            score[part.next] += part.values
            base = np.where(word, (np.log10(part.n + 1) - math.log10(tokens + totals.types + 1))[part.word], 0.0)
            known = word & (part.n > 0)[part.word]
            ends = np.searchsorted(part.row, np.arange(rows.num_rows + 1))
            for chunk, names, start, stop in zip(rows["chunk"].to_pylist(), rows["ids"].to_pylist(), ends, ends[1:]):
                of = part.doc[start:stop]
                sums = np.stack([np.bincount(of, x[start:stop]) for x in (word, known, base, score)])
                if chunk in found:
                    small, large = sorted((found[chunk], sums), key=lambda x: x.shape[1])
                    large[:, :small.shape[1]] += small
                    sums = large
                found[chunk] = sums
                if names is not None:
                    ids[chunk] = names
        rows = []
        for chunk, sums in found.items():
            docs = np.flatnonzero(sums.any(axis=0))
            rows.append((chunk, len(docs), _packed(np.diff(docs, prepend=0).astype(np.uint32), *(
                s[docs].astype(np.uint32) for s in sums[:2]), *sums[2:, docs]), ids.get(chunk), tokens))
        return _table(rows, ("chunk", pa.int64()), ("size", pa.int64()), ("sums", pa.binary()), ("ids", pa.binary()),
                      ("tokens", pa.int64()))
    return run


def _finish(answers: pa.Table) -> pa.Table:
    """The scores of the texts of one chunk."""
    ids = np.frombuffer(next(x for x in answers["ids"].to_pylist() if x is not None), np.int64)
    sums = np.zeros((4, len(ids)))
    for size, data in zip(answers["size"].to_pylist(), answers["sums"].to_pylist()):
        docs, *values = _unpacked(data, size, *[np.uint32] * 3, float, float)
        sums[:, np.cumsum(docs)] += values
    return pa.table({"doc_id": ids, "n_tokens": sums[0].astype(np.int64), "n_known": sums[1].astype(np.int64),
                     "train_tokens": np.full(len(ids), answers["tokens"][0].as_py()), "base_score": sums[2],
                     "score": sums[3]})


class _Dealt:
    """Texts (``doc_id, text, learn``) dealt to the parts of a model."""

    def __init__(self, docs: DataFrame, total_words: int | None = None):
        spark = docs.sparkSession
        size = docs.agg(F.sum(F.octet_length("text") + 12).alias("n")).first()["n"] or 0
        # Words are at least one byte and a blank; parts need no better estimate.
        self.parts = min(1 << 16, max(1, math.ceil((total_words or size / 6) / PART)))
        self.shared = spark.sparkContext.broadcast(_frequent_words(docs, size))
        self.asked = docs.select("doc_id", F.col("text").cast("binary").alias("text"), "learn").mapInArrow(
            _places(self.parts, self.shared), _ASKED).groupBy("group")
        self.totals = self.asked.applyInArrow(_tally(self.shared), "one int, totals binary").groupBy(
            "one").applyInArrow(_added(self.shared), "size long, numbers binary")
        groups = max(_group(part, self.parts) for part in range(self.parts)) + 1
        everywhere = spark.range(groups).select(F.col("id").cast("int").alias("group"), F.lit(0).alias("part")).crossJoin(
            F.broadcast(self.totals)).withColumn("rare", F.lit(None).cast("binary"))
        self.notes = self.asked.applyInArrow(_followers(self.parts, self.shared), _NOTES).union(everywhere).groupBy("group")

    def each_part(self, function, schema: str) -> DataFrame:
        return self.asked.cogroup(self.notes).applyInArrow(function, schema)


class KatzModel:
    """The model as tables: ``words`` (``word, n, log_p, log_a``) and, in ``longer``, the seen
    pairs (``left, right, gain``); logarithms have base 10.  After a word, another one has the
    log probability ``log_p`` plus the first one's ``log_a``, plus ``gain`` where the pair was seen."""

    def __init__(self, texts: DataFrame, total_words: int):
        dealt = _Dealt(texts.select("doc_id", "text", F.lit(True).alias("learn")), total_words)
        shared = dealt.shared
        totals = dealt.totals.first()
        size = _HEAD + len(shared.value.words)
        self.log_unknown = math.log10(Totals(
            _unpacked(totals["numbers"], size, np.int64)[0] if totals else np.zeros(size, np.int64)).unknown)

        def words(asked: pa.Table, notes: pa.Table) -> pa.Table:
            found = [pa.schema({"word": pa.int64(), "n": pa.int64(), "log_p": pa.float64(), "log_a": pa.float64()}).empty_table()]
            for part, _ in _parts(shared.value, asked, notes):
                some = part.words != START
                found.append(pa.table({"word": part.words[some].view(np.int64), "n": part.n[some], "log_p": np.log10(
                    part.totals.p(part.n))[some], "log_a": part.back[some]}))
            return pa.concat_tables(found)

        def pairs(asked: pa.Table, notes: pa.Table) -> pa.Table:
            found = [pa.schema({"left": pa.int64(), "right": pa.int64(), "gain": pa.float64()}).empty_table()]
            found += [pa.table({"left": part.before.view(np.int64), "right": part.after.view(np.int64), "gain": part.gain})
                      for part, _ in _parts(shared.value, asked, notes)]
            return pa.concat_tables(found)

        # Words that are dealt to several parts come from each of them.
        self.words = dealt.each_part(words, "word long, n long, log_p double, log_a double").dropDuplicates(["word"])
        self.longer = [dealt.each_part(pairs, "left long, right long, gain double").dropDuplicates(["left", "right"])]


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every text.

    Rows where ``training`` holds teach the model.  ``doc_id`` is an integer;
    texts that share one are added up.  A null text counts as empty.  ``base_score`` is the add-one estimate
    from single words.
    """
    dealt = _Dealt(docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("learn")))
    scores = dealt.each_part(_score(dealt.shared), _ANSWERS).groupBy("chunk").applyInArrow(_finish, _SCORES)
    return scores.groupBy("doc_id").agg(*[
        (F.max if c == "train_tokens" else F.sum)(c).alias(c) for c in scores.columns[1:]])
