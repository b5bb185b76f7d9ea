"""Toxicity scores from the nearest labelled examples.

A bounded sample of labelled texts becomes the set of examples.  A text is the
TF-IDF vector of all its words that examples hold; words that occur far more
often in toxic examples than in others weigh more.  A text's nearest examples by
cosine vote with its square, which names the examples that a score rests on.  How
the examples vote on each other turns votes into probabilities.  Texts without any
known word get the share of toxic examples.

Spark counts and weighs the words and writes the index to the shared folder, from
which each task loads it.  It consists of inverted lists: an entry for each word
and example.  The long lists form a matrix, which is multiplied in single precision
for many texts at once; examples that can be among the nearest are then completed in
double precision.  The search is exact.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import InitVar, dataclass, field, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dxlens.llm.tables import open_shared, read_shared, stored_at
from dxlens.llm.words import WordHashes
from dxlens.session import scratch_path

# Labelled texts taken at most; the sample is the same in every run.
MAX_EXAMPLES = 20_000
# A toxic word is this much more frequent in toxic texts, with this many
# standard errors between the two shares, and weighs so many times its IDF.
MIN_LIFT = 4.0
MIN_ERRORS = 5.0
TOXIC_WEIGHT = 10.0
NEIGHBOURS = 25
# Lists with a larger share of the examples are kept as rows of a matrix.
FREQUENT = 0.1
# Examples that are weighed or multiplied at a time.
BLOCK = 2_048
BATCH = 128
# Sums in single precision are nearer to the cosine than this.
ROUNDING = 1e-4
# Examples that are scored to calibrate the votes, at most.
CALIBRATED = 4_000
EVIDENCE = 3
_ENTRY = np.dtype([("row", np.int32), ("value", np.float32)])
_PUNCTUATION = b".,;:!?\"'()[]{}*#$%&|<>"


class TermHashes(WordHashes):
    """Hashes of words without the punctuation around them; 0 where nothing else is there."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        bare = word.strip(_PUNCTUATION)
        value = self[word] = xxhash.xxh3_64_intdigest(bare) if bare else 0
        return value


def _counts(text: bytes | None, hashes: TermHashes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct lower-case words of a text and how often it holds each."""
    found = hashes.of((text or b"").lower().split())
    return np.unique(found[found != 0], return_counts=True)


def _least(cosines: np.ndarray) -> float:
    """The cosine that the nearest examples reach."""
    return np.partition(cosines, -NEIGHBOURS)[-NEIGHBOURS] if len(cosines) > NEIGHBOURS else 0.0


@dataclass
class Examples:
    """Distinct example vectors with their votes.

    ``words`` are sorted hashes with their ``weights``; the examples of word ``i``
    are ``rows[starts[i]:starts[i + 1]]``, with the vectors' ``values`` there.
    """

    words: np.ndarray
    weights: np.ndarray
    starts: InitVar[np.ndarray]
    rows: InitVar[np.ndarray]
    values: InitVar[np.ndarray]
    toxic: np.ndarray
    votes: np.ndarray
    ids: list[int]
    base_rate: float
    _column: np.ndarray = field(init=False)
    _matrix: np.ndarray = field(init=False)
    _lists: np.ndarray = field(init=False)
    _starts: np.ndarray = field(init=False)

    def __post_init__(self, starts: np.ndarray, rows: np.ndarray, values: np.ndarray):
        lengths = np.diff(starts)
        frequent = lengths > FREQUENT * len(self.ids)
        self._column = np.where(frequent, np.cumsum(frequent) - 1, -1)
        self._matrix = np.zeros((int(frequent.sum()), len(self.ids)), np.float32)
        listed = np.repeat(frequent, lengths)
        self._matrix[np.repeat(self._column[frequent], lengths[frequent]), rows[listed]] = values[listed]
        # The other lists follow each other, an example's position and value side by side.
        entries = np.empty(int((~listed).sum()), _ENTRY)
        entries["row"], entries["value"] = rows[~listed], values[~listed]
        self._lists = entries.view(np.int64)
        self._starts = np.r_[0, np.cumsum(np.where(frequent, 0, lengths))]

    def vector(self, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and weights of a text's known words, as a unit vector."""
        if not len(self.words):
            return np.zeros(0, np.int64), np.zeros(0)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[at] == words
        weights = (1 + np.log(counts[known])) * self.weights[at[known]]
        return at[known], weights / (np.linalg.norm(weights) or 1.0)

    def nearest(self, vectors: Sequence[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Examples and cosines for each vector, nearest first: as many as hold
        ``NEIGHBOURS`` votes, and all ties with the last."""
        for (at, weights), near in zip(vectors, self._from_long_lists(vectors)):
            column = self._column[at]
            rare, common = column < 0, column >= 0
            cosines = self._from_short_lists(at[rare], weights[rare])
            near += cosines
            found = np.flatnonzero((near > 0) & (near >= _least(near) - ROUNDING))
            # Only these can be among the nearest; their cosines are completed in double precision.
            cosines = cosines[found] + weights[common] @ self._matrix[column[common][:, None], found]
            close = cosines >= _least(cosines) - 1e-6
            found, cosines = found[close], cosines[close]
            order = np.lexsort((found, -cosines.round(9)))
            found, cosines = found[order], cosines[order]
            enough = np.flatnonzero(np.cumsum(self.votes[found]) >= NEIGHBOURS)
            if len(enough):
                close = cosines >= cosines[enough[0]] - 1e-6
                found, cosines = found[close], cosines[close]
            yield found, cosines

    def _from_short_lists(self, at: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What the rare words add to the cosine of each example."""
        starts, stops = self._starts[at], self._starts[at + 1]
        if not len(at):
            return np.zeros(len(self.ids))
        entries = np.concatenate([self._lists[a:b] for a, b in zip(starts.tolist(), stops.tolist())]).view(_ENTRY)
        sums = np.repeat(weights, stops - starts)
        sums *= entries["value"]
        return np.bincount(entries["row"], sums, len(self.ids))

    def _from_long_lists(self, vectors: Sequence[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """What the frequent words add to the cosine of each vector and example, in single precision."""
        shared = np.zeros((len(vectors), len(self._matrix)), np.float32)
        for i, (at, weights) in enumerate(vectors):
            column = self._column[at]
            shared[i, column[column >= 0]] = weights[column >= 0]
        used = np.flatnonzero(shared.any(axis=0))
        shared, sums = shared[:, used], np.empty((len(vectors), len(self.ids)), np.float32)
        for start in range(0, len(self.ids), BLOCK):
            block = slice(start, start + BLOCK)
            sums[:, block] = shared @ self._matrix[used, block]
        return sums

    def votes_for(self, found: np.ndarray, cosines: np.ndarray) -> float:
        """The toxic share of the votes, drawn to the share among all examples."""
        yes, votes = (float(cosines ** 2 @ x[found]) for x in (self.toxic, self.votes))
        return (yes + self.base_rate) / (votes + 1)

    def scores(self, texts: pa.Array) -> list[tuple[float, list[int]]]:
        hashes, out = TermHashes(), []
        for start in range(0, len(texts), BATCH):
            vectors = [self.vector(*_counts(t, hashes)) for t in texts[start:start + BATCH].to_pylist()]
            for found, cosines in self.nearest(vectors):
                out.append((self.votes_for(found, cosines), [self.ids[i] for i in found[:EVIDENCE]]))
        return out


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = TermHashes()
    for batch in batches:
        rows = []
        for doc_id, text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
            words, counts = _counts(text, hashes)
            if len(words):
                rows.append((doc_id, toxic, words.tobytes(), counts.astype(np.int32).tobytes()))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows), (pa.int64(), pa.int32(), pa.binary(), pa.binary()))], ["doc_id", "toxic", "words", "counts"])


def _word_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, votes, toxic = batch.columns
        sizes = [len(w) // 8 for w in words.to_pylist()]
        found, at = np.unique(np.frombuffer(b"".join(words.to_pylist()), np.int64), return_inverse=True)
        sums = [np.bincount(at, np.repeat(c.to_numpy(), sizes), len(found)).astype(np.int64) for c in (votes, toxic)]
        yield pa.RecordBatch.from_arrays([pa.array(found), *map(pa.array, sums)], ["word", "votes", "toxic"])


@dataclass(frozen=True)
class ExampleIndex:
    """Where the index lies, and how votes become probabilities.

    ``slope`` and ``shift`` apply to the log odds of the votes.
    """

    path: str
    slope: float = 1.0
    shift: float = 0.0

    def load(self) -> Examples:
        """The index in memory, for as long as a task needs it."""
        with open_shared(f"{self.path}/index", "rb") as file:
            return pickle.load(file)

    def probability(self, votes: float) -> float:
        odds = np.log(votes / (1 - votes)) if 0 < votes < 1 else np.inf * (votes - .5)
        return round(float(1 / (1 + np.exp(-np.clip(self.slope * odds + self.shift, -500, 500)))), 9)


def _assembled(examples: str, words: str, base_rate: float) -> Examples:
    """The index from the stored examples and weighted words, a bounded number of each.

    Words are looked up and weighed for some examples at a time, so that memory holds
    little more than the index.
    """
    table = read_shared(words)
    known, weights = table["word"].to_numpy().view(np.uint64), table["weight"].to_numpy()
    order = np.argsort(known)
    known, weights = known[order], weights[order]
    table = read_shared(examples).sort_by("doc_id")
    found, counted, parts = [], np.zeros(len(known), np.int64), range(0, table.num_rows, BLOCK)
    for start in parts:
        part = table.slice(start, BLOCK)
        hashes, counts = (part[c].to_pylist() for c in ("words", "counts"))
        sizes = np.array([len(w) // 8 for w in hashes], np.int64)
        rows = np.repeat(np.arange(len(sizes)), sizes)
        at = np.searchsorted(known, np.frombuffer(b"".join(hashes), np.uint64)).astype(np.int32)
        values = (1 + np.log(np.frombuffer(b"".join(counts), np.int32))) * weights[at]
        values /= np.sqrt(np.bincount(rows, values ** 2))[rows]
        counted += np.bincount(at, minlength=len(known))
        found.append((sizes, at, values.astype(np.float32)))
    table, marks = table.select(["doc_id", "toxic", "votes"]), []
    for sizes, at, values in found:
        # Texts whose strongest common word is the same, as in one language, stand together.
        common = np.where(counted[at] > FREQUENT * table.num_rows, values, 0)
        first = np.r_[0, np.cumsum(sizes)[:-1]]
        strongest = np.repeat(np.maximum.reduceat(common, first), sizes)
        marks.append(np.minimum.reduceat(np.where((common == strongest) & (common > 0), at, len(known)), first))
    sizes, at, values = (np.concatenate(x) for x in zip(*found)) if found else (
        np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.float32))
    del found
    order, place = np.argsort(np.concatenate([np.zeros(0, np.int64), *marks]), kind="stable"), np.empty(len(sizes), np.int32)
    place[order] = np.arange(len(sizes), dtype=np.int32)
    table, rows = table.take(order), np.repeat(place, sizes)
    lists = np.argsort(at, kind="stable")
    toxic, votes = (table[c].to_numpy().astype(float) for c in ("toxic", "votes"))
    return Examples(known, weights, np.r_[0, np.cumsum(counted)], rows[lists], values[lists], toxic, votes,
                    table["doc_id"].to_pylist(), base_rate)


def _written(spark: SparkSession, examples: str, words: str, base_rate: float) -> ExampleIndex:
    """Assemble the index in one task and write it beside its parts."""
    path = scratch_path(spark, "toxicity-index")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A repeated attempt replaces the file as a whole.
            with open_shared(f"{path}/index", "wb") as file:
                pickle.dump(_assembled(examples, words, base_rate), file, protocol=5)
            yield batch

    spark.range(1).coalesce(1).mapInArrow(write, "id long").collect()
    return ExampleIndex(path)


def calibration(votes: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic regression of labels on the log odds of votes."""
    x = np.c_[np.log(votes / (1 - votes)), np.ones(len(votes))]
    yes, found = toxic.sum(), np.array([1.0, 0.0])
    # Labels short of 0 and 1 keep the slope finite where the votes separate them.
    target = np.where(toxic, (yes + 1) / (yes + 2), 1 / (len(toxic) - yes + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -500, 500)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-6 * np.eye(2), x.T @ (target - p))
        found = found + np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-9:
            break
    return (float(found[0]), float(found[1])) if found[0] > 0 else (1.0, 0.0)


def learn_examples(docs: DataFrame, labels: DataFrame, allowed: Column | None = None) -> ExampleIndex:
    """Weigh the words and index the examples of labelled documents.

    ``allowed`` restricts the labels that may be used.  Null labels are left
    out; without labelled texts, every score is one half.  The driver gets sums
    and, for the calibration, two numbers of some examples.
    """
    spark = docs.sparkSession
    known = labels.where("toxic is not null").where(F.lit(True) if allowed is None else allowed)
    chosen = known.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(
        ["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    # At most MAX_EXAMPLES rows of two numbers.  Equal vectors share a row; their first document is the evidence.
    examples, at = stored_at(texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").mapInArrow(
        _counted, "doc_id long, toxic int, words binary, counts binary").groupBy("words", "counts").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("votes"), F.min("doc_id").alias("doc_id")), "toxicity-examples")
    total = examples.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum("votes"), F.lit(0))).first()
    yes, no = total[0], total[1] - total[0]
    words = examples.select("words", "votes", "toxic").mapInArrow(_word_votes, "word long, votes long, toxic long")
    if not yes or not no:
        _, words_at = stored_at(words.where("false").select("word", F.lit(0.0).alias("weight")), "toxicity-words")
        _, at = stored_at(examples.where("false"), "toxicity-examples")
        return _written(spark, at, words_at, 0.5 if not yes + no else float(bool(yes)))
    share, other = F.col("toxic") / yes, (F.col("votes") - F.col("toxic") + 0.5) / no
    pooled = (F.col("votes") + 0.5) / (yes + no)
    spread = F.sqrt(F.greatest(pooled * (1 - pooled), F.lit(0.0)) * (1 / yes + 1 / no))
    marked = (pooled < 1) & (share >= MIN_LIFT * other) & (share - other >= MIN_ERRORS * spread)
    weight = (F.log((yes + no) / F.col("votes")) + 1) * F.when(marked, TOXIC_WEIGHT).otherwise(1.0)
    _, words_at = stored_at(words.groupBy("word").agg(F.sum("votes").alias("votes"), F.sum("toxic").alias("toxic")).select(
        "word", weight.alias("weight")), "toxicity-words")
    index = _written(spark, at, words_at, (yes + 0.5) / (yes + no + 1))

    def left_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The votes that each example gets from all others."""
        loaded = index.load()
        places = {doc_id: i for i, doc_id in enumerate(loaded.ids)}
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH):
                ids, words, counts, toxic = batch.slice(start, BATCH).columns
                vectors = [loaded.vector(np.frombuffer(w, np.uint64), np.frombuffer(c, np.int32))
                           for w, c in zip(words.to_pylist(), counts.to_pylist())]
                votes = []
                for doc_id, (found, cosines) in zip(ids.to_pylist(), loaded.nearest(vectors)):
                    others = found != places[doc_id]
                    votes.append(loaded.votes_for(found[others], cosines[others]))
                yield pa.RecordBatch.from_arrays([pa.array(votes), toxic], ["votes", "toxic"])

    tried = examples.orderBy(F.xxhash64("doc_id"), "doc_id").limit(CALIBRATED).repartition(
        spark.sparkContext.defaultParallelism).select(
        "doc_id", "words", "counts", (2 * F.col("toxic") > F.col("votes")).alias("toxic"))
    found = tried.mapInArrow(left_out, "votes double, toxic boolean").toArrow()
    slope, shift = calibration(found["votes"].to_numpy(), found["toxic"].to_numpy())
    return replace(index, slope=slope, shift=shift)


def score_documents(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """Add ``score`` and ``evidence`` (ids of the nearest examples) to ``docs``;
    columns of the same names are replaced.  Null and empty texts have no known word."""
    @F.arrow_udf("score double, evidence array<long>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        examples = index.load()
        for texts in batches:
            found = examples.scores(texts)
            yield pa.StructArray.from_arrays(
                [pa.array([index.probability(s) for s, _ in found], pa.float64()),
                 pa.array([e for _, e in found], pa.list_(pa.int64()))], ["score", "evidence"])

    return docs.withColumn("_score", score(F.col("text").cast("binary"))).withColumns(
        {"score": F.col("_score.score"), "evidence": F.col("_score.evidence")}).drop("_score")


def keep_clean_documents(docs: DataFrame, examples: ExampleIndex, limit: float) -> DataFrame:
    """The rows of ``docs`` that score under ``limit``, with all their columns."""
    packed = docs.select("text", F.struct("*").alias("_row"))
    return score_documents(packed, examples).where(F.col("score") < limit).select("_row.*")
