"""The corpus operators against brute-force versions, on small rows made up for these tests."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from corpus_pipeline import apply_quality_classifier
from roadmatch.llm import similar_sets
from roadmatch.llm.components import connect
from roadmatch.llm.cuckoo import CuckooFilter
from roadmatch.llm.language import fit_languages, language_of
from roadmatch.llm.line_dedup import delete_documents, drop_shared_lines, insert_documents, new_index, without_repeated_lines
from roadmatch.llm.quality_model import fit_quality, fit_trees, quality_score
from roadmatch.llm.quality_rules import judge_quality, keep_good_documents
from roadmatch.llm.sharding import shard_by_size
from roadmatch.llm.similar_sets import bands_of, one_of_each_group, similar_documents
from roadmatch.llm.vector_search import nearest

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, key int, node string"  # the last two clash with names that operators use
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts():
    """Texts with nulls, copies, near copies, repeated lines, short, odd and long ones."""
    draw = np.random.default_rng(5)
    some = lambda n: " ".join(f"w{i}" for i in draw.integers(0, 3000, n))
    texts = [None, "", " \t\n ", "one", "One", "a b c d", "A B c d", "a b c d e", "a b c d e f g", "a b c d e f h", "a b c d e f g", "é è ß\x85x y z w"]
    texts += [some(int(n)) for n in draw.integers(5, 400, 60)]
    for base in texts[12:24]:
        for changes in (0, 1, 2, 3, 5, 8):
            words = base.split(" ")
            for at in draw.integers(0, len(words), changes):
                words[at] = "changed"
            texts.append(" ".join(words))
    shared = "A line that many of the texts have in common  "
    texts += [f"{some(12)}\n{shared}\n{some(3)}\n {shared.upper()}" for _ in range(30)] + ["x y z " * 3000, some(20_000)]
    return [(i, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("pairs_per_entry", [0, 1 << 40])  # whole blocks of sets, single pairs
def test_similar_documents_equal_all_pairs(docs, rows, monkeypatch, pairs_per_entry):
    monkeypatch.setattr(similar_sets, "PAIRS_PER_ENTRY", pairs_per_entry)
    monkeypatch.setattr(similar_sets, "BLOCK_NODES", 4)
    sets = {}
    for i, t in rows:
        words = WORD.findall((t or "").translate(LOWER))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group, links = {i: i for i in sets}, Counter()
    for i, x in sets.items():
        for j, y in sets.items():
            if j < i and x and 100 * len(x & y) >= 75 * len(x | y):
                links.update([i, j])
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if v == old else v for k, v in group.items()}
    found = {tuple(r) for r in similar_documents(docs).collect()}
    assert found == {(i, len(x), group[i], links[i]) for i, x in sets.items()}
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_no_set_can_differ_more_than_its_band_allows():
    bands = bands_of(75)
    for a in range(3, 400):
        for b in range(a, bands.partner(a) + 1):
            roles = dict(bands.roles(a)), dict(bands.roles(b))
            common = set(roles[0]) & set(roles[1])
            shared = -(-75 * (a + b) // 175)  # the least intersection at the threshold
            assert any(min(r[band] for r in roles) >= a + b - 2 * shared for band in common) or a + b == 2 * shared


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    found = {r.node: r.component for r in connect(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 120)}


def clean_lines(rows):
    key = lambda x: x.strip(" \t\n\x0b\f\r").translate(LOWER)
    holders = {}
    for i, t in rows:
        for line in (t or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == i]
        yield i, "\n".join(kept), len(lines), len(lines) - len(kept)


def test_shared_lines_stay_in_the_first_document(spark, docs, rows, scratch):
    index = insert_documents(new_index(spark, f"{scratch}/lines", 3), docs)
    found = {(r.doc_id, r.lines.text or "", r.lines.n_lines, r.lines.n_dropped) for r in drop_shared_lines(docs, index).collect()}
    assert found == set(clean_lines(rows))
    assert without_repeated_lines(docs).columns == docs.columns


def test_line_filters_stay_whole_when_joins_are_planned_anew(spark, scratch):
    rows = [(i, f"a line that two documents share {i // 2}\nand one of its own {i}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = [spark.conf.get(name, None) for name in names]
    for name, value in zip(names, ("-1", "10m")):
        spark.conf.set(name, value)
    try:
        left = {r.doc_id: r.text for r in without_repeated_lines(docs).collect()}
    finally:
        for name, value in zip(names, before):
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert left == {i: text if i % 2 == 0 else text.split("\n")[1] for i, text in rows}


def test_documents_join_and_leave_the_line_index(spark, docs, rows, scratch):
    index = insert_documents(new_index(spark, f"{scratch}/lines", 3), docs.filter("doc_id % 3 = 0"))
    index = insert_documents(index, docs.filter("doc_id % 3 <> 0"))
    index = delete_documents(index, docs.filter("doc_id % 2 = 0").select("doc_id"))
    left = [(i, t) for i, t in rows if i % 2]
    found = drop_shared_lines(docs.filter("doc_id % 2 = 1"), index).collect()
    assert {(r.doc_id, r.lines.text or "", r.lines.n_lines, r.lines.n_dropped) for r in found} == set(clean_lines(left))


def test_cuckoo_filter_never_misses_and_forgets():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 3000).astype(np.uint64)
    own = CuckooFilter.sized(1500)
    own.insert(keys[:1500])
    own = CuckooFilter.from_bytes(own.to_bytes())
    assert own.contains(keys[:1500]).all() and own.contains(keys[1500:]).mean() < 0.01
    own.delete(keys[:750])
    assert own.contains(keys[750:1500]).all() and own.contains(keys[:750]).mean() < 0.01


def test_quality_counts_equal_plain_python(docs, rows):
    found = {r.doc_id: r.quality for r in judge_quality(docs).collect()}
    for i, t in rows:
        t, q = t or "", found[i]
        words = WORD.findall(t)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        times, repeated = Counter(windows), set()
        for k, x in enumerate(windows):
            if times[x] > 1:
                repeated.update(range(k, k + 5))
        lines = [x for x in t.split("\n") if WORD.search(x)]
        assert (q.n_words, q.word_chars, q.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert q.n_repeat_words == len(repeated)
        assert q.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (q.kept and q.base_failed)


def test_quality_rules_keep_prose_and_drop_junk(spark):
    prose = "The rules of the house are on the wall, and the people that live in it have read them for years."
    junk = ["$$$ ### the buy %%% and now &&& || win the *** big <<< money >>> of it", "THE BUY!! NOW!! AND!! WIN!! BIG!! MONEY!! OF!! IT!! TO!! DAY!!", None]
    docs = spark.createDataFrame([(0, prose), *enumerate(junk, 1)], "doc_id long, text string")
    assert [r.doc_id for r in keep_good_documents(docs).collect()] == [0]


def test_stop_words_count_at_the_ends_of_sentences(spark):
    names = "Anna Berta Clara Dora Emma Frieda Greta Hanna Ida Jana"
    texts = [f"The {names}", f"{names} pas.", f"{names}, in, {names[:10]}", f"«Für» {names}", f"{names} (THE end) the", names]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: (r.quality.n_stop_words, r.quality.kept) for r in judge_quality(docs).collect()}
    assert found == {i: (1, True) for i in range(5)} | {5: (0, False)}


def test_shards_have_equal_bytes_and_gapless_slots(docs, rows):
    hot = docs.sparkSession.createDataFrame([(1000 + i, "the same text again", 0, "") for i in range(400)], SCHEMA)
    usual = [(i, t) for i, t in rows if len(t or "") < 5000]  # a text larger than a shard's share leaves a shard empty
    found = shard_by_size(docs.filter(f"doc_id <= {usual[-1][0]}").unionByName(hot), 5).collect()
    texts = dict(usual) | {1000 + i: "the same text again" for i in range(400)}
    sizes, slots = Counter(), {}
    for r in found:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(found) == len(texts) and set(sizes) == set(range(5))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in found)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert shard_by_size(docs.limit(0), 5).collect() == []


def test_nearest_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in draw.normal(size=40)]) for i in range(300)]
    vectors += [(300 + i, v) for i, v in vectors[:5]]  # ties
    odd = [(900, None), (901, [None] * 40), (902, [float("nan")] * 40), (None, [1.0] * 40)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").repartition(4)
    scaled = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in vectors}
    expected = set()
    for q in range(0, 305, 50):
        scores = sorted((-int(scaled[q] @ v), i) for i, v in scaled.items() if i != q)[:10]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in nearest(table.filter("vec_id % 50 = 0"), table).collect()} == expected
    assert nearest(table.limit(0), table.limit(0)).collect() == []


def test_trees_learn_a_bounded_region():
    x = np.random.default_rng(3).uniform(size=(3000, 4))
    y = ((x[:, 1] > 0.3) & (x[:, 2] < 0.6)).astype(float)
    model = fit_trees(x[:2000], y[:2000])
    assert ((model.scores(x[2000:]) > 0.5) == y[2000:]).mean() > 0.97
    assert fit_trees(x[:0], y[:0]).scores(x[:2]).tolist() == [0.5, 0.5]


def test_models_on_held_out_documents(spark, small_dir, medium_dir):
    train, test = (spark.read.parquet(f"{d}/documents.parquet") for d in (medium_dir, small_dir))
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    model, prototypes = fit_quality(train, labels), fit_languages(train)
    from pyspark.sql import functions as F

    known = test.join(spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id")
    scored = known.select("quality", "lang", quality_score(model, F.col("text")).alias("score"), language_of(prototypes, F.col("text")).alias("found")).collect()
    assert np.mean([(r.score >= 0.3) == r.quality for r in scored]) > 0.9
    assert np.mean([r.found.lang == r.lang for r in scored if r.lang]) > 0.9
    odd = spark.createDataFrame([(None,), ("",), ("12 34 !",)], "text string")
    assert {tuple(r.x) for r in odd.select(language_of(prototypes, F.col("text")).alias("x")).collect()} == {("und", 0.0)}


def test_classifier_stage_learns_from_documents_dropped_before(spark, scratch):
    draw = np.random.default_rng(4)
    some = lambda times: " ".join(f"w{i} " * times for i in draw.integers(0, 3000, 40))
    texts = [(i, some(1 + i % 2)) for i in range(200)]  # made up: odd ids repeat each word
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    docs.filter("doc_id < 180").selectExpr("doc_id", "1 - doc_id % 2 AS quality").write.parquet(f"{scratch}/labels.parquet")
    left = docs.filter("doc_id % 2 = 0 OR doc_id >= 180")  # no bad document with a label
    kept = apply_quality_classifier(spark, left, scratch)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 200, 2))


def test_token_queries_round_trip(spark, small_dir):
    from roadmatch.llm.byte_pairs import round_trip_digests
    from roadmatch.llm.packing import packed_documents

    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    found = {r.doc_id: r.decoded_sha256 for r in round_trip_digests(spark, small_dir).collect()}
    assert found == {i: hashlib.sha256(t).hexdigest() for i, t in texts.items()}
    pieces, ends = packed_documents(spark, small_dir).collect(), Counter()
    for r in pieces:
        ends[r.doc_id] += r.length
    assert all(ends[r.doc_id] == r.doc_tokens for r in pieces) and set(ends) == set(texts)
