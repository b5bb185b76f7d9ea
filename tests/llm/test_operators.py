"""The operators against plain restatements of what they return, on small tables
made up for the tests: nulls, empty texts, repeated rows and long texts included."""

import functools
import io
import math
import random
import zlib
from collections import Counter
from fractions import Fraction
from pathlib import Path

import numpy as np
import pytest

from dxlens.llm import chat, jaccard, katz, mixing, packing, quality, toxicity, url_templates, vectors, warc
from dxlens.llm.links import Forest, components
from dxlens.llm.words import WordHashes
from dxlens.session import checkpoint_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng, n, vocabulary=2000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "one", "two words", "one"]
    for _ in range(30):
        base = words(rng, rng.choice([6, 20, 60, 300])).split()
        texts.append(" ".join(base))
        for edits in (0, 1, 2, len(base) // 30):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
    texts.append(words(rng, 30_000))
    rows = [(i, t, None if i % 9 == 0 else "en", [None, "a", "b"][i % 3], 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: (r.text or "") for r in docs.collect()}


def test_components(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(40)] + [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)]
    forest = Forest()
    for a, b in edges:
        forest.join(a, b)
    found = {r.id: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {x: forest.root(x) for a, b in edges if a != b for x in (a, b)}


@pytest.mark.parametrize("width, threshold", [(3, Fraction(9, 10)), (5, Fraction(4, 5))])
def test_jaccard_links(docs, texts, width, threshold):
    sets = {}
    for i, t in texts.items():
        w = t.lower().split()
        n = min(width, len(w))
        sets[i] = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if w else set()
    forest = Forest()
    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                forest.join(a, b)
    found = {r.doc_id: (r.n_shingles, r.component_id)
             for r in jaccard.linked_documents(docs, width, threshold).collect()}
    assert found == {i: (len(s), forest.root(i)) for i, s in sets.items()}


def test_vectors_link_by_cosine(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((40, 16))
    rows = [(i, list(map(float, v))) for i, v in enumerate(np.repeat(base, 3, axis=0) + .05 * rng.standard_normal((120, 16)))]
    rows += [(200, None), (201, [0.0] * 16), (202, [float("nan")] * 16), (203, rows[0][1]), (204, [None] * 16)]
    found = {r.vec_id: (r.n_links, r.component_id)
             for r in vectors.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v in rows if i not in (200, 201, 202, 204)}
    forest, links = Forest(), Counter()
    for a in usable:
        for b in usable:
            if a < b and usable[a] @ usable[b] >= 0.9:
                forest.join(a, b)
                links.update((a, b))
    assert found == {i: (links[i], forest.root(i)) for i, _ in rows}


def test_links_among_many_similar_vectors(spark):
    # One topic at cosine 0.8 holds lone pairs at 0.92 and a group of near copies.
    rng = np.random.default_rng(9)
    unit = lambda v: v / np.linalg.norm(v, axis=-1, keepdims=True)
    near = lambda v, cosine: unit(cosine * v + (1 - cosine ** 2) ** .5 * unit(rng.standard_normal(v.shape)))
    topic = near(np.repeat(unit(rng.standard_normal((1, 64))), 3000, axis=0), .8 ** .5)
    made = np.concatenate([topic, near(topic[:200], .92), near(np.repeat(topic[-1:], 300, axis=0), .995)])
    found = {r.vec_id: r for r in vectors.linked_vectors(spark.createDataFrame(
        [(i, v.tolist()) for i, v in enumerate(made)], "vec_id long, embedding array<double>")).collect()}
    a, b = np.nonzero(np.triu(made @ made.T >= vectors.MIN_COSINE, 1))
    lone = [(x, y) for x, y in zip(a.tolist(), b.tolist()) if x < 2999]
    together = [found[x].component_id == found[y].component_id for x, y in lone]
    assert len(lone) > 150 and np.mean(together) >= vectors.RECALL


def test_packing_holds_every_token_once(docs, texts, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    made = tokenizers.Tokenizer(tokenizers.models.BPE({c: i for i, c in enumerate(
        sorted(tokenizers.pre_tokenizers.ByteLevel.alphabet()))}, []))
    made.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False)
    made.save(path := str(tmp_path / "bytes.json"))
    pieces = sorted(packing.pack_documents(docs, path, 256).collect())
    ids = {i: np.array(made.encode(t, add_special_tokens=False).ids + [1], "<u4") for i, t in texts.items()}
    at = Counter()
    for p in pieces:
        assert p.start == at[p.doc_id] and p.doc_tokens == len(ids[p.doc_id])
        at[p.doc_id] += p.length
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start:at[p.doc_id]].tobytes())
    assert at == {i: len(x) for i, x in ids.items()}
    fill = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == fill[p.sequence_id]
        fill[p.sequence_id] += p.length
    assert max(fill.values()) <= 256 and sum(fill.values()) > 0.97 * 256 * len(fill)


def test_short_pieces_fill_sequences():
    for lengths in ({9: 20_000}, {1: 5000}, {n: 37 * n for n in range(1, 400)}, {70: 3, 2048: 2}):
        ranks, demand, tokens = Counter(), Counter(), 0
        for length, start, stop, bundle, size, first in packing.bundled(lengths, 2048):
            assert start == ranks[length] and first == demand[size] and length * bundle <= 8 * size
            ranks[length] = stop
            demand[size] += (stop - start) // bundle
            tokens += length * (stop - start)
        assert ranks == lengths
        sequences = sum(repeats for _, repeats in packing.cutting_patterns(demand, 256))
        assert sequences <= tokens / 2048 / 0.95 + 1


def test_cutting_patterns_cover_the_demand():
    rng = random.Random(2)
    demand = Counter(min(64, int(rng.lognormvariate(2.5, 1)) + 1) for _ in range(5000))
    plan, used = packing.cutting_patterns(demand, 64), Counter()
    for pattern, repeats in plan:
        assert sum(s * n for s, n in pattern.items()) <= 64
        used.update({s: n * repeats for s, n in pattern.items()})
    assert used == demand
    assert sum(r for _, r in plan) <= 1.01 * sum(s * n for s, n in demand.items()) / 64 + 2


def test_quality_counts():
    assert quality.count_text(None) == (0,) * 6
    text = "a b c a b c x\n\n a # é\n\n a # é\n"
    assert quality.count_text(text.encode()) == (13, 13, 2, 3, 1, 12)
    assert quality.repeated_words([b"a", b"b", b"c", b"d"]) == 0


def test_quality_rejects_what_differs_from_its_source(spark):
    rng = random.Random(4)
    rows = [(i, words(rng, 80) if i % 10 else " ".join(w + "#$" for w in words(rng, 80).split()), "en", "s", 0)
            for i in range(300)] + [(900, None, None, None, 0)]
    docs = spark.createDataFrame(rows, DOCS).withColumnRenamed("n_chars", "n_words")
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in range(300) if i % 10}


def test_quality_cutoffs(spark):
    from pyspark.sql import functions as F
    measured = spark.range(40_000).select(
        F.when(F.col("id") % 10 > 0, "en").alias("lang"), F.when(F.col("id") % 1000 == 1, "few").otherwise("s").alias("source"),
        F.lit(False).alias("base_failed"), F.lit(100).alias("n_words"), F.lit(0).alias("n_symbols"), F.lit(10).alias("n_lines"),
        F.lit(0).alias("n_dup_lines"), F.lit(0).alias("n_repeat_words"), (200 + F.col("id") % 977).alias("word_chars"))
    limits = quality.cutoffs(measured).collect()
    assert len(limits) == 3
    # Quartiles of 2 to 11.76 characters a word.
    low, high = 4.44, 9.32
    for r in limits:
        assert r.max_chars_per_word == pytest.approx(high + quality.FENCE * (high - low), rel=.2 if r.source == "few" else .05)
        assert (r.max_symbols_per_word, r.max_repeated_line_share) == (0.1, 0.2)
    assert sorted(map(str, quality.cutoffs(measured.repartition(7)).collect())) == sorted(map(str, limits))


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(6)
    rows = [(i, words(rng, 40) + (" Grubby!" if i % 5 == 0 else ""), "en", "s", 0) for i in range(600)] + [(999, None, None, None, 0)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(5000, None)], "doc_id long, toxic int")
    scored = toxicity.score_documents(docs, toxicity.learn_examples(docs, labels)).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 5 == 0 and r.doc_id < 600) for r in scored)
    nothing = toxicity.learn_examples(docs, labels.where("false"))
    assert {r.score for r in toxicity.score_documents(docs, nothing).collect()} == {0.5}


def test_copies_of_toxic_texts_without_toxic_words(spark):
    rng = random.Random(16)
    rows = [(i, words(rng, 40, 20_000) + (" Grubby!" if i % 5 == 0 and i else ""), "en", "s", 0) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int")
    docs = spark.createDataFrame(rows + [(900, rows[0][1], "en", "s", 0), (901, rows[1][1], "en", "s", 0)], DOCS)
    scored = {r.doc_id: r for r in toxicity.score_documents(docs, toxicity.learn_examples(docs, labels)).collect()}
    assert scored[900].score >= 0.5 > scored[901].score
    assert (scored[900].evidence[0], scored[901].evidence[0]) == (0, 1)


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(7)
    found = np.where(rng.random((500, 12)) < .2, rng.random((500, 12)), 0).astype(np.float32)
    found = found[found.any(axis=1)]
    found /= np.linalg.norm(found, axis=1, keepdims=True)
    n = len(found)
    word, row = np.nonzero(found.T)
    examples = toxicity.Examples(np.arange(12, dtype=np.uint64), np.ones(12), np.searchsorted(word, np.arange(13)),
                                 row, found.T[word, row], np.zeros(n), np.ones(n), list(range(n)), .1)
    for _ in range(20):
        at = np.sort(rng.choice(12, 3, replace=False))
        weights = np.full(3, 3 ** -.5)
        cosines = found[:, at] @ weights
        least = np.sort(cosines)[-toxicity.NEIGHBOURS]
        assert set(next(examples.nearest([(at, weights)]))[0]) >= set(np.flatnonzero((cosines > least + 1e-5) & (cosines > 0)))


def test_few_words_are_remembered_at_a_time():
    hashes = WordHashes()
    found = hashes.of([b"%d" % i for i in range(150_000)])
    assert len(hashes) <= 100_000
    assert (hashes.of([b"0", b"149999"]) == found[[0, -1]]).all()


def test_each_word_is_remembered_once_without_its_punctuation():
    hashes = toxicity.TermHashes()
    bare, quoted, marks = hashes.of([b"word", b'"word",', b"..."])
    assert bare == quoted != 0 == marks
    assert len(hashes) == 3
    hashes = toxicity.TermHashes()
    hashes.of([b"(word)"])
    assert len(hashes) == 1


def test_mix_reaches_targets(spark):
    rng = random.Random(8)
    rows = [(i, words(rng, rng.randrange(1, 400)), "en", s, 0)
            for i, s in enumerate(rng.choices([None, "a", "b", "c"], (1, 6, 2, 1), k=800))] + [(9000, None, "en", "a", 0)]
    mixed = mixing.mix_sizes(mixing.sized(spark.createDataFrame(rows, DOCS))).collect()
    assert len(mixed) == len(rows)
    size, taken, target = Counter(), Counter(), {}
    for r in mixed:
        assert 0 <= r.copies <= 2
        size[r.source] += r.size
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(min(1.5, 2) * sum(size.values()))
    open_ = {s for s in size if target[s] < 2 * size[s] - 1e-6}
    weight = dict(zip(["a", "b", "c", None], [5, 2, 1, 5]))
    levels = {round(target[s] / weight[s], 3) for s in open_}
    assert len(levels) == 1 and all(2 * size[s] <= weight[s] * max(levels) + 1 for s in size if s not in open_)
    assert all(taken[s] == pytest.approx(target[s], abs=20) for s in size)


def test_mixed_documents_keep_their_columns(spark):
    rng = random.Random(9)
    rows = [(i % 90, words(rng, 30 + i % 7), "en", "ab"[i % 2], i) for i in range(100)] + [(None, "x", "en", "a", 0)]
    docs = spark.createDataFrame(rows, DOCS).withColumnsRenamed({"lang": "_copy", "n_chars": "copies"})
    first, again = (Counter(mixing.mix_documents(d).collect()) for d in (docs, docs.repartition(5)))
    assert first == again and mixing.mix_documents(docs).columns == docs.columns
    assert set(first.values()) <= {1, 2} and {r["copies"] for r in first} <= set(range(100))


def test_katz_probabilities_add_up(spark, docs, texts):
    from pyspark.sql import functions as F
    scored = {r.doc_id: r for r in katz.score_texts(docs, F.col("doc_id") % 4 != 0).collect()}
    counts = Counter()
    for i, t in texts.items():
        if i % 4:
            counts.update(t.lower().split() + [None])
    total, types = sum(counts.values()), len(counts)
    for i, t in texts.items():
        tokens = t.lower().split() + [None]
        r = scored[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in tokens))
    # After any history, all known words and the unknown one share a probability of 1.
    model = katz.KatzModel(docs.where("doc_id % 4 != 0"), 1000)
    log_p = {r.word: r for r in model.words.collect()}
    pairs = {(r.left, r.right): r.gain for r in model.longer[0].collect()}
    key = lambda w: int(np.uint64(katz.xxhash.xxh3_64_intdigest(w.encode())).astype(np.int64))
    unknown = 10 ** model.log_unknown
    for history in [w for w, n in counts.most_common(40) if w][:20]:
        h = log_p[key(history)]
        mass = unknown * 10 ** h.log_a + sum(
            10 ** (w.log_p + h.log_a + pairs.get((h.word, w.word), 0.0)) for w in log_p.values())
        assert mass == pytest.approx(1, abs=1e-9)


def test_katz_uses_every_seen_run_of_three_words(spark, docs, texts):
    from pyspark.sql import functions as F
    scored = {r.doc_id: r.score for r in katz.score_texts(docs, F.col("doc_id") % 4 != 0).collect()}
    seen = [Counter() for _ in range(4)]
    framed = {i: ["<start>", *t.lower().split(), "<end>"] for i, t in texts.items()}
    for i, t in framed.items():
        if i % 4:
            seen[1].update((w,) for w in t[1:])
            for n in (2, 3):
                seen[n].update(tuple(t[k:k + n]) for k in range(len(t) - n + 1))
    after = {}
    for run in [*seen[2], *seen[3]]:
        after.setdefault(run[:-1], []).append(run)
    factors = [katz.discounts(Counter(c.values())) for c in seen]
    mass = lambda run: seen[len(run)][run] * (factors[len(run)][seen[len(run)][run] - 1] if seen[len(run)][run] <= 5 else 1)
    total = sum(seen[1].values())
    known = sum(map(mass, seen[1])) / total
    unknown = max(1 - known, 1 / (total + 1))

    @functools.cache
    def weights(history):
        times = seen[1][("<end>",)] if history == ("<start>",) else seen[len(history)][history]
        kept = sum(map(mass, after[history]))
        left_over = max(1 - kept / times, .5 / times)
        return (1 - left_over) / kept, left_over / (1 - sum(p(run[1:]) for run in after[history]))

    @functools.cache
    def p(run):
        if len(run) == 1:
            return mass(run) * (1 - unknown) / known / total if run in seen[1] else unknown
        if run[:-1] not in after:
            return p(run[1:])
        share, rest = weights(run[:-1])
        return mass(run) * share if run in seen[len(run)] else rest * p(run[1:])

    for i, t in framed.items():
        assert scored[i] == pytest.approx(sum(math.log10(p(tuple(t[max(0, k - 2):k + 1]))) for k in range(1, len(t)))), i


def test_chat_round_trip(spark):
    # Made-up turns that hold control strings, nulls and repeated numbers.
    odd = ["", None, "\\", "a\\</turn>\n", "### User: x", "</role>", "\\\\### Assistant: </turn> ok", "é\n"]
    rows = [(c, i % 5, role, t) for c in range(3) for i, t in enumerate(odd)
            for role in ("user", "assistant", None, "tool</role>")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    segments = chat.format_conversations(turns)
    template = chat.Template()
    written = {}
    for s in sorted(segments.collect()):
        written.setdefault(s.conv_id, []).append(s.segment)
    order = lambda r: (r[1], r[2] or "", r[3] or "")
    for c, parts in written.items():
        read = [template.parse_turn("".join(parts[i:i + 3])) for i in range(0, len(parts), 3)]
        assert sorted(read) == sorted((r[2] or "", r[3] or "") for r in rows if r[0] == c)
    digest = {r.conv_id: r for r in chat.read_conversations(segments).collect()}
    learnt = "".join(r[3] or "" for r in sorted((r for r in rows if r[0] == 0), key=order) if r[2] == "assistant")
    assert digest[0].loss_chars == len(learnt) and digest[0].n_turns == len(rows) / 3


def test_bad_section_on_a_deep_level(spark):
    # Made-up addresses with word names; one section on the fifth level is bad.
    rows = [(i, f"http://a.net/b/c/d/e/{'spam' if i % 4 == 0 else 'part' + 'xyz'[i % 4 - 1]}/w{'abcdefghij'[i // 4 % 10]}{i}")
            for i in range(400)]
    pages = spark.createDataFrame([(*r, "kept", i) for i, r in enumerate(rows)], "page_id long, url string, _shape string, segments int")
    labels = spark.createDataFrame([(u, i % 4 == 0) for i, u in rows[:200]], "url string, bad boolean")
    judged = url_templates.judge_urls(pages, labels, [])
    assert judged.columns[:4] == pages.columns
    found = judged.collect()
    assert {r.page_id for r in found if r.verdict == "block"} == set(range(0, 400, 4))
    assert all((r["_shape"], r["segments"]) == ("kept", r.page_id) for r in found)


def test_url_templates_and_rules(spark):
    rows = [(i, f"https://Ok.example.net/{'spam' if i % 2 else 'news'}/{i}") for i in range(200)]
    rows += [(900, None), (901, "no address"), (902, "http://a.org/x?y"), (903, "http://example.org/es/1#z")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    labels = spark.createDataFrame([(u, bool(i % 2)) for i, u in rows[:200]], "url string, bad boolean")
    found = {r.page_id: r for r in url_templates.judge_urls(
        pages, labels, [("allow", "org/"), ("block", "example.org/es/")]).collect()}
    assert {found[i].verdict for i in range(0, 200, 2)} == {"allow"}
    assert {found[i].verdict for i in range(1, 200, 2)} == {"block"}
    assert (found[900].host, found[901].path, found[900].rule) == ("", "", None)
    assert (found[902].rule, found[902].path, found[902].verdict) == ("org/", "/x", "allow")
    assert (found[903].rule, found[903].verdict) == ("example.org/es/", "block")


def test_bad_sections_stand_out_among_many(spark):
    # Made-up addresses: 60 sections, of which one word and one with a digit are bad.
    names = [f"part{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(58)] + ["spam", "mp3"]
    rows = [(k * 100 + i, f"http://a.net/{name}/{i}") for k, name in enumerate(names) for i in range(40)]
    labels = spark.createDataFrame([(u, i >= 5800) for i, u in rows if i % 100 < 30], "url string, bad boolean")
    found = {r.page_id: r for r in url_templates.judge_urls(
        spark.createDataFrame(rows, "page_id long, url string"), labels, []).collect()}
    assert {i for i, r in found.items() if r.verdict == "block"} == {i for i, _ in rows if i >= 5800}
    assert {r.template for r in found.values()} == {"/*/*", "/spam/*", "/mp3/*"}


def test_archive_round_trip_and_salvage(spark):
    html = [None, "", "é" * 600, "é" * 600, "short", "short", "x" * 5000, "é" * 600]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://a/{i} b", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.read_archive(warc.write_archive(pages)).collect()}
    assert {i for i, r in found.items() if r.record_type == "revisit"} == {2, 3}
    assert {found[i].refers_to for i in (2, 3)} == {7}
    assert all(found[i].payload_bytes == len((h or "").encode()) for i, h in enumerate(html))
    # Damage made for the test: one member is broken, junk follows another.
    records = [warc.record(i, "u", bytes([65 + i]) * 300, None, "2020-01-01T00:00:00Z") for i in range(4)]
    pack = [zlib.compress(r, wbits=31) for r in records]
    broken = pack[1][:30] + b"\0\0\0\0" + pack[1][34:]
    for data in (pack[0] + broken + pack[2] + b"junk" + pack[3],
                 records[0] + records[1].replace(b"B", b"?") + records[2] + b"junk" + records[3]):
        for chunk in (7, 64, 1 << 18):
            read = list(warc.Salvage(io.BytesIO(data), chunk))
            assert [r["page_id"] if r else None for _, _, r in read] == [0, None, 2, None, 3]
            assert [o for o, _, _ in read] == [0, *np.cumsum([n for _, n, _ in read])[:-1]]


def test_katz_scores_do_not_depend_on_how_words_are_dealt(spark, docs, monkeypatch):
    from pyspark.sql import functions as F
    scores = lambda: {r.doc_id: tuple(r)[1:] for r in katz.score_texts(docs, F.col("doc_id") % 4 != 0).collect()}
    whole = scores()
    # Most words are rare now, and frequent ones lie in several parts.
    for name, value in (("COMMON_WORDS", 50), ("PART", 1_000), ("SLICE", 20)):
        monkeypatch.setattr(katz, name, value)
    dealt = scores()
    assert dealt.keys() == whole.keys()
    for i, values in whole.items():
        assert dealt[i] == pytest.approx(values, rel=1e-9)


def test_katz_adds_up_texts_with_one_id(spark):
    from pyspark.sql import functions as F
    docs = spark.createDataFrame([(1, "a b a", "en", "a", 0), (1, "b", "en", "a", 0), (2, None, "en", "a", 0)], DOCS)
    assert {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens) for r in katz.score_texts(
        docs.repartition(3), F.lit(True)).collect()} == {1: (6, 6, 7), 2: (1, 1, 7)}


def test_katz_sends_few_bytes_for_a_word_and_stores_no_runs(spark):
    from pyspark.sql import functions as F
    rng = random.Random(5)
    docs = spark.createDataFrame([(i, words(rng, 5_000), "en", "a", 0) for i in range(40)], DOCS).coalesce(1)
    folder = Path(checkpoint_dir(spark).removeprefix("file://"))
    before = set(folder.glob("*"))
    assert katz.score_texts(docs, F.lit(True)).count() == 40
    assert set(folder.glob("*")) == before
    dealt = katz._Dealt(docs.withColumn("learn", F.lit(True)))
    sent = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.lit(True).alias("learn")).mapInArrow(
        katz._places(dealt.parts, dealt.shared), katz._ASKED)
    assert sent.agg(F.sum(F.octet_length("numbers") + F.octet_length("rare"))).first()[0] < 8 * 200_000


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert jaccard.linked_documents(docs).collect() == []
    assert quality.quality_verdicts(docs).collect() == []
    assert mixing.mix_sizes(mixing.sized(docs)).collect() == []
    assert vectors.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
    from pyspark.sql import functions as F
    assert katz.score_texts(docs, F.lit(True)).collect() == []
