"""Corpus operators against brute force on small texts, all made up here:
nulls, empty texts, repeats, copies, very long words and clashing columns."""

import math
import os
import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from kelpie.llm import (
    bytes_bpe, components, compression, line_dedup, near_dedup, packing, quality, quotes, repeated_spans, top_products,
    toxicity)

SCHEMA = "doc_id long, text string, lang string, key string, n_words string, n_lines string"
TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORD_BPE = os.path.join(TOKENIZERS, "word_bpe_49k.json")
BYTE_BPE = os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")


def made_up_texts() -> list[str | None]:
    draw = random.Random(5)
    vocabulary = ["the", "of", "Straße", "ÉTÉ", "don't", "x1,", "####", "日本", "naïve…", *(f"w{i}" for i in range(300))]
    texts = [" ".join(draw.choices(vocabulary, k=draw.choice([1, 2, 9, 40, 120]))) for _ in range(60)]
    shared = " ".join(draw.choices(vocabulary, k=45))
    texts += [f"{draw.choice(vocabulary)} start {shared} end {i}" for i in range(6)]
    texts += [texts[3], texts[3], texts[5] + " more", texts[5].upper()]
    texts += ["\n".join(["  A line that repeats  ", f"own line number {i}", "short", "a LINE that repeats"]) for i in range(4)]
    return [*texts, None, "", " \n\t ", "a" * 5000, "b " * 300, "tab\tand\x0bfeed\x1cseparator", "\0 zero </w> <|endoftext|>"]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "k", "n", "l") for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return (text or "").encode().split()


def test_packing_places_every_id_once(docs, nothing, texts):
    full = Tokenizer.from_file(WORD_BPE)
    full.encode_special_tokens = True
    rows = packing.pack_documents(docs, WORD_BPE, window=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == r.length
        by_doc[r.doc_id].append((r.start, r.ids))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in texts.items():
        ids = [x for _, part in sorted(by_doc[i]) for x in part]
        assert ids == full.encode(text or "", add_special_tokens=False).ids + [1]
    padding = 0
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
        padding += 64 - end
    assert padding < 64
    assert packing.pack_documents(nothing, WORD_BPE).count() == 0


def test_hot_lengths_fill_windows():
    places = packing.Places.solve({1500: 100_000, 548: 40_000, 3: 7}, 2048)
    length = np.repeat([1500, 548, 3], [100_000, 40_000, 7])
    k = np.concatenate([np.arange(100_000), np.arange(40_000), np.arange(7)])
    _, _, size, sequence, _ = places.of(length, k)
    filled = np.bincount(sequence, size)
    assert size.sum() == length.sum() and filled.max() == 2048 and (filled < 2048).sum() <= 1


@pytest.mark.parametrize("packed", [False, True])
@pytest.mark.parametrize("sizes", [{}, {"chunk": 50, "overlap": 20}, {"chunk": 50, "overlap": 20, "wide": 300}])
def test_byte_bpe_equals_one_pass_encoding(docs, nothing, texts, packed, sizes):
    encoding = bytes_bpe.load_encoding(BYTE_BPE)
    rows = bytes_bpe.encode_texts(docs, BYTE_BPE, packed, **sizes).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist() if packed else r.ids
        assert ids == encoding.encode_ordinary(texts[r.doc_id] or "") and bytes(r.decoded) == (texts[r.doc_id] or "").encode()
    assert bytes_bpe.encode_texts(nothing, BYTE_BPE, packed, **sizes).count() == 0


def test_texts_are_cut_where_chunks_agree():
    text = "word " * 200 + "x" * 400 + " it's\n\n  done"
    cut = bytes_bpe.pieces(text, chunk=50, overlap=20)
    assert "".join(cut) == text and len(cut) > 15 and max(map(len, cut)) < 500


def test_context_model_is_a_distribution(texts):
    grams, _ = compression.byte_grams([compression.text_words(t) for t in texts.values()])
    trie = compression.build_trie(*np.unique(grams, return_counts=True))
    for context in (b"\n\n\n\n\n", b" the ", b"qqqqq", b"xw12 "):
        following = np.arange(256) + (int.from_bytes(context) << 8)
        assert (10 ** compression.byte_scores(trie, following)).sum() == pytest.approx(1)


@pytest.mark.parametrize("frequent", [1 << 18, 50])
def test_scores_equal_those_of_the_whole_trie(docs, nothing, texts, frequent, monkeypatch):
    monkeypatch.setattr(compression, "FREQUENT_GRAMS", frequent)
    monkeypatch.setattr(compression, "FREQUENT_WORDS", frequent)
    training = [compression.text_words(t) for i, t in texts.items() if i % 5]
    trie = compression.build_trie(*np.unique(compression.byte_grams(training)[0], return_counts=True))
    train = Counter(w for words in training for w in [*words, None])
    n = sum(train.values())
    total = n + 0.5 * (len(train) + 1)
    rows = compression.score_documents(docs, F.col("doc_id") % 5 == 0).collect()
    assert len(rows) == len(texts)
    for r in rows:
        tokens = [*compression.text_words(texts[r.doc_id]), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in train for w in tokens), n)
        assert r.base_score == pytest.approx(sum(math.log10((train[w] + 0.5) / total) for w in tokens))
        assert r.score == pytest.approx(compression.byte_scores(trie, compression.byte_grams([tokens[:-1]])[0]).sum())
    assert compression.score_documents(nothing, F.lit(False)).count() == 0


def test_quality_counts(docs, texts):
    for r in quality.measure(docs.select("doc_id", "text")).collect():
        w = [x.decode() for x in words(texts[r.doc_id])]
        windows = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        covered = {j for i in range(len(w) - 4) if windows[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in (texts[r.doc_id] or "").split("\n") if words(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered))


def test_cutoffs_need_enough_labels(spark):
    junk, good = "word## " * 3 + " ".join(f"a{i}" for i in range(12)), " ".join(f"b{i}" for i in range(15))
    rows = [(i, junk if i % 10 == 0 else good, "en" if i < 6000 else None) for i in range(6100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.select("doc_id", F.when(F.col("text") == good, 1).otherwise(0).alias("quality"))
    kept = {(r.lang, r.good): r.kept for r in quality.judge_documents(docs, labels).join(docs, "doc_id").select(
        "lang", (F.col("text") == good).alias("good"), "kept").distinct().collect()}
    assert kept == {("en", True): True, ("en", False): False, (None, True): True, (None, False): True}


def test_cutoffs_of_a_rule_share_their_error(spark):
    # 1,227 labelled good documents are enough for one stratum and three rules
    good, bad = F.lit(0), F.lit(5)
    measured = spark.range(1500).select(
        F.col("id").alias("doc_id"), F.lit("en").alias("stratum"), F.when(F.col("id") < 1300, good).otherwise(bad).alias("n_symbols"),
        F.lit(100).alias("word_chars"), F.lit(0).alias("n_dup_lines"), F.lit(0).alias("n_repeat_words"), F.lit(20).alias("n_words"))
    labels = measured.select("doc_id", (F.col("n_symbols") == 0).cast("int").alias("quality"))
    assert [tuple(r) for r in quality.certified_cutoffs(measured, labels).collect()] == [("en", "symbols", 0.03)]
    few = labels.where("doc_id >= 100")
    assert quality.certified_cutoffs(measured, few).count() == 0


@pytest.mark.parametrize("shard_keys", [line_dedup.SHARD_KEYS, 1])
def test_line_dedup_is_reversible(docs, texts, shard_keys, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", shard_keys)

    def expected(held):
        holders = defaultdict(set)
        for i, t in held.items():
            for line in (t or "").encode().split(b"\n"):
                holders[line_dedup.line_key(line, 10)].add(i)
        return {i: b"\n".join(x for x in (t or "").encode().split(b"\n") if (k := line_dedup.line_key(x, 10)) is None
                              or min(holders[k]) == i).decode() for i, t in held.items()}

    index = line_dedup.LineIndex.empty(docs.sparkSession)
    for part in range(2):
        index = index.insert(docs.where(F.col("doc_id") % 2 == part))
    assert {r.doc_id: r.text for r in index.clean(docs).collect()} == expected(texts)
    left = docs.where("doc_id % 3 != 0")
    after = {r.doc_id: r.text for r in index.delete(docs.where("doc_id % 3 = 0")).clean(left).collect()}
    assert after == expected({i: t for i, t in texts.items() if i % 3})


@pytest.mark.parametrize("too_full", [False, True])
def test_filters_decide_which_lines_are_looked_up(spark, too_full):
    def pages(start, end):
        return spark.range(start, end).select(F.col("id").alias("doc_id"), F.format_string(
            "a line of its own %d\nshared by ten pages %d", "id", (F.col("id") / 10).cast("long")).alias("text"))

    index = line_dedup.LineIndex.empty(spark).insert(pages(0, 1005))
    if too_full:  # such a filter is stored as null
        index = replace(index, filters=index.filters.withColumn("filter", F.lit(None).cast("binary")))
    keys = line_dedup.line_references(pages(1005, 2000), 10).select("key").distinct()
    looked_up = index.may_hold(keys).count()
    assert looked_up == keys.count() if too_full else 1 <= looked_up < 20
    grown = index.insert(pages(1005, 2000))
    kept = grown.clean(pages(0, 2000)).where("n_dropped = 0").select("doc_id")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 2000, 10))


def test_line_dedup_of_an_empty_table(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string, n_lines string")
    assert line_dedup.remove_repeated_lines(nothing).collect() == []


def test_cuckoo_filter_forgets_only_what_is_deleted():
    hashes = np.random.default_rng(0).integers(0, 1 << 63, 40_000).astype(np.uint64)
    known = line_dedup.CuckooFilter.empty(len(hashes))
    assert known.insert(hashes) and known.contains(hashes).all()
    known.delete(hashes[:500])
    assert known.contains(hashes[500:]).all() and known.contains(hashes[:500]).mean() < 0.1


def test_group_names_do_not_make_a_text_toxic(spark):
    rows = [(i, f"{'muslims' if i % 2 else 'people'} are {'stupid scum' if i % 2 else 'kind'} {i % 7}", i % 2) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    neutral = spark.createDataFrame([(1, "muslims are kind"), (2, "what stupid scum"), (3, None)], "doc_id long, text string")

    def scores(indifference):
        model = toxicity.train(labelled, labelled, indifference=indifference)
        return {r.doc_id: r.score for r in toxicity.score_toxicity(neutral, *model).collect()}

    plain, fair = scores(0.0), scores(10.0)
    assert fair[1] < plain[1] and fair[1] < 0.5 < fair[2] and 0 <= fair[3] <= 1
    model = toxicity.train(labelled, labelled.where("false"))
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(neutral, *model).collect())


def test_a_sample_of_labels_is_bounded(spark):
    docs = spark.range(5000).withColumnRenamed("id", "doc_id")
    labels = docs.union(docs).withColumn("toxic", F.when(F.col("doc_id") % 7 > 0, F.col("doc_id") % 2)).union(
        spark.createDataFrame([(9999, 1)], "doc_id long, toxic long"))
    chosen = toxicity.sample_labels(docs, labels, 300).collect()
    assert len({r.doc_id for r in chosen}) == len(chosen) == 300 and all(r.doc_id % 7 and r.toxic == r.doc_id % 2 for r in chosen)
    assert toxicity.sample_labels(docs, labels.where("doc_id < 70"), 300).count() == 60


def test_largest_products_are_exact(spark):
    draw = np.random.default_rng(3)
    vectors = np.round(draw.normal(size=(300, 6)) * draw.choice([1, 5, 40], size=(300, 1)))
    vectors[50:60] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None]), (902, [float("nan")])]
    found = top_products.largest_products(
        spark.createDataFrame(rows, "vec_id long, vector array<double>"), F.col("vec_id") % 10 == 0, k=4)
    expected = set()
    for q in range(0, 300, 10):
        scores = vectors @ vectors[q]
        best = sorted((-s, i) for i, s in enumerate(scores) if i != q)[:4]
        expected |= {(q, rank + 1, i, int(-s)) for rank, (s, i) in enumerate(best)}
    assert {tuple(r) for r in found.collect()} == expected


def test_repeated_vectors_count_once(spark):
    # Made-up rows: query 50 is there twice, and so is its best partner
    rows = [(50, [1.0, 2.0])] * 2 + [(1, [9.0, 9.0])] * 2 + [(2, [3.0, 3.0]), (3, [1.0, 1.0]), (3, [0.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = top_products.largest_products(table, F.col("vec_id") % 50 == 0, k=5).collect()
    assert sorted(tuple(r) for r in found) == [(50, 1, 1, 27), (50, 2, 2, 9), (50, 3, 3, 2)]
    assert top_products.largest_products(table.where("false"), F.col("vec_id") % 50 == 0, k=5).count() == 0


def test_buckets_may_join_files_in_any_order():
    short, long = np.array([[3.0, 0.0], [2.0, 0.0]]), np.array([[90.0, 10.0], [80.0, 0.0]])
    best = top_products.Best(np.array([[1.0, 0.0]]), np.array([9]), k=2, floor=np.array([50.0]))
    best.search(np.concatenate([short, long]), np.arange(4))
    assert [x.tolist() for x in best.found[0]] == [[90.0, 80.0], [2, 3]]


@pytest.mark.parametrize("text, runs", [("", 0), ("two words", 1), ("only three words", 1), ("a b c d e f", 2)])
def test_a_batch_may_be_shorter_than_a_run(text, runs):
    sets = near_dedup.shingle_sets(pa.record_batch({"text": [text]}), size=5)
    assert [len(s) for s in sets] == [runs]


def test_near_duplicates_reach_over_links(docs, nothing, texts):
    def shingles(t):
        w = tuple((t or "").encode().lower().split())
        return frozenset(zip(w, w[1:])) if len(w) > 1 else frozenset([w] if w else [])

    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
        if all(group[group[i]] == group[i] for i in group):
            break
    rows = near_dedup.near_duplicates(docs, size=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_hot_buckets_are_compared_in_small_cells(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 20)
    # Runs 0 to 9 of each set name its group of three; 200 members are in the main component
    sets = {i: sorted({*range(i // 3 * 100, i // 3 * 100 + 9), i % 3 + 10_000_000}) for i in range(600)}
    component = {i: 0 if i < 200 else i for i in sets}
    apart = spark.createDataFrame([(1, i, c, 0, 600, 400) for i, c in component.items()],
                                  "bucket long, rep long, component long, main long, members long, outside long")
    held = near_dedup.block_pairs(apart).groupBy("cell").count().agg(F.max("count")).first()[0]
    assert held <= 4 * 20
    table = spark.createDataFrame(list(sets.items()), "doc_id long, set array<long>")
    found = {(component[r.a], component[r.b]) for r in near_dedup.links_across(apart, table, 80).collect()}
    expected = {frozenset((component[i], component[j])) for i in sets for j in range(i // 3 * 3, i // 3 * 3 + 3)
                if component[i] != component.get(j, component[i])}
    assert set(map(frozenset, found)) == expected


def test_every_node_finds_its_root_at_any_depth(spark):
    # One chain of 300 nodes, many of three and a pair
    parent = {i: i - 1 for i in range(1, 300)} | {i: i - i % 3 for i in range(300, 600) if i % 3} | {701: 700}
    roots = {}
    for node in sorted(parent):
        roots[node] = roots.get(parent[node], parent[node])
    found = components.follow_parents(spark.createDataFrame(list(parent.items()), "node long, parent long"))
    assert sorted(tuple(r) for r in found.collect()) == sorted(roots.items())
    assert components.follow_parents(found.limit(0)).collect() == []


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components.components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, 101: 100}


@pytest.mark.parametrize("limit", [repeated_spans.SHARD_LIMIT, 1])
def test_repeated_spans(docs, texts, limit, monkeypatch):
    monkeypatch.setattr(repeated_spans, "SHARD_LIMIT", limit)
    counts = Counter(tuple(w[i:i + 12]) for t in texts.values() for w in [words(t)] for i in range(len(w) - 11))
    for r in repeated_spans.remove_repeated_spans(docs, window=12, spacing=False).collect():
        w = words(texts[r.doc_id])
        gone = {j for i in range(len(w) - 11) if counts[tuple(w[i:i + 12])] > 1 for j in range(i, i + 12)}
        assert (r.n_words, r.n_removed) == (len(w), len(gone))
        assert r.text == b" ".join(x for i, x in enumerate(w) if i not in gone).decode()


def test_repeated_spans_of_rows_without_an_id_of_their_own(spark):
    shared = " ".join(f"s{i}" for i in range(20))
    rows = [(1, f"a {shared}"), (1, f"b c {shared} d"), (None, f"{shared} e"), (None, "only here " * 5), (None, None), (2, "kept"), (2, "kept")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_spans.remove_repeated_spans(table, window=15, spacing=False).collect()
    assert sorted((r.doc_id or 0, r.text, r.n_removed) for r in found) == sorted(
        [(1, "a", 20), (1, "b c d", 20), (0, "e", 20), (0, ("only here " * 5).strip(), 0), (0, "", 0), (2, "kept", 0), (2, "kept", 0)])
    assert repeated_spans.remove_repeated_spans(table.where("false")).count() == 0


def test_conversations_from_quotes(spark):
    rows = [(1, "Shall we meet on Monday?\nThe room is free."), (2, "> Shall we meet\n> on Monday? The room is free.\nYes, gladly."),
            (3, "Ann wrote:\n> > The room is free.\n> Yes, gladly.\n\nSee you then."), (4, "An unrelated note."), (5, None),
            (6, "> words nobody wrote\nHm."), (7, "> The room is free.\nNot any more.")]
    found = {r.message_id: r for r in quotes.link_quotes(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert {i: r.parent_id for i, r in found.items()} == {1: None, 2: 1, 3: 2, 4: None, 5: None, 6: None, 7: 1}
    assert [(found[i].conversation_id, found[i].position) for i in (1, 2, 3, 7)] == [(1, 1), (1, 2), (1, 3), (1, 4)]
    assert found[3].text == "See you then." and found[5].text == ""


def test_equal_messages_stay_in_their_conversations(spark):
    # Made-up messages: two threads with the same short answer, then two copies
    rows = [(1, "Lunch on Friday?"), (2, "The report is done."), (3, "> Lunch on Friday?\nThanks!"), (4, "> The report is done.\nThanks!"),
            (5, "> > Lunch on Friday?\n> Thanks!\nSee you."), (6, "> > The report is done.\n> Thanks!\nGood."),
            (7, "Hello all."), (8, "Hello all."), (9, "> Hello all.\nHi.")]
    found = quotes.link_quotes(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r.message_id: r.parent_id for r in found} == {1: None, 2: None, 3: 1, 4: 2, 5: 3, 6: 4, 7: None, 8: None, 9: 8}


def test_documents_without_an_id_are_judged_too(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    one, two, three = (" ".join(f"{c}{i}" for i in range(20)) for c in "abc")
    docs = spark.createDataFrame([(5, one), (None, two), (None, three), (None, "too short")], "doc_id long, text string").withColumn("lang", F.lit("en"))
    kept = corpus_pipeline.near_dedup(spark, corpus_pipeline.quality_rules(spark, docs, str(tmp_path)), str(tmp_path)).collect()
    assert {r.text for r in kept} == {one, two, three} and len({r.doc_id for r in kept} - {None}) == 3


def test_all_stages_keep_one_copy_of_every_text(spark, tmp_path):
    """Repeated rows leave one document; different texts under one id both stay."""
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    draw = random.Random(8)
    own = [" ".join(f"{c}{draw.randrange(10 ** 6)}" for _ in range(120)) for c in "abcd"]
    rows = [(1, own[0]), (1, own[0]), (2, own[1]), (2, own[2]), (None, own[3]), (None, own[3]), (7, own[1]), (8, "too short"), (9, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit("en"))
    table.write.parquet(str(tmp_path / "documents.parquet"))
    docs = table
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == table.columns, name
    kept = docs.collect()
    # The copy under another id has lost its only line
    assert sorted(r.text for r in kept) == ["", *sorted(own)] and len({r.doc_id for r in kept}) == 5
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    full = Tokenizer.from_file(WORD_BPE)
    assert sum(r.length for r in packed) == sum(len(full.encode(t, add_special_tokens=False).ids) + 1 for t in ["", *own])


def test_repeated_labels_are_no_new_evidence(spark):
    rows = [(i, "en", 100, 100, 0 if i else 50, 0, 0) for i in range(210)]
    measured = spark.createDataFrame(rows, "doc_id long, stratum string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long")
    labels = spark.createDataFrame([(i, int(i > 0)) for i in range(210)] * 10, "doc_id long, quality int")
    assert quality.certified_cutoffs(measured, labels).count() == 0
