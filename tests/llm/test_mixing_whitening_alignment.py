"""Source mixing, whitening and token alignment against plain computations on
small rows, all made up here: nulls, empty texts, ties, repeats, clashing columns."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kelpie.llm import mixing, spectrum, token_alignment, whitening

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sources_table(spark, sizes):
    """``sizes`` words in each text; the columns size and target clash."""
    rows = [(i, source, None if n is None else "w " * n, "x", "y") for i, (source, n) in enumerate(sizes)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string, size string, target string")


def test_a_mix_comes_near_its_targets(spark):
    draw = random.Random(2)
    sizes = [(s, draw.choice([0, 3, 10, 40, 40, 400])) for s in ["b", "a", None] for _ in range(300)] + [("tiny", 7), ("void", None)]
    docs = sources_table(spark, sizes)
    rows = mixing.mix_sources(docs, block=100).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(sizes)))
    own, taken = Counter(), Counter()
    for r in rows:
        source, size = sizes[r.doc_id]
        assert (r.source, r.size) == (source, size or 0) and r.taken in [k * r.size for k in range(4)]
        own[source] += r.size
        taken[source] += r.taken
    # Weights in code point order: a 5, b 2, tiny 1, void 5, null 2; tiny and void are full
    rest = sum(own.values()) - 3 * 7
    expected = {"tiny": 21.0, "void": 0.0, "a": min(3 * own["a"], rest * 5 / 9)}
    expected |= {s: (rest - expected["a"]) / 2 for s in ("b", None)}
    for r in rows:
        assert r.source_size == own[r.source] and r.target == pytest.approx(expected[r.source])
        assert abs(taken[r.source] - r.target) <= 40
    again = mixing.mix_sources(docs.repartition(7), block=100).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_mixing_an_empty_table(spark):
    assert mixing.mix_sources(sources_table(spark, []).where("false")).count() == 0
    assert [r.taken for r in mixing.mix_sources(sources_table(spark, [("a", 0)])).collect()] == [0]


@pytest.mark.parametrize("sizes", [[5, 5, 5], [9, 5, 5], [0, 0, 0], [7, 3, 2, 2, 900]])
def test_moves_keep_words_and_documents(sizes):
    sizes, chances, draw = np.array(sizes, float), np.full(len(sizes), 0.3), random.Random(0)
    means = np.mean([mixing.move(chances, mixing.free_direction(sizes), draw) for _ in range(4000)], axis=0)
    assert np.abs(means - 0.3).max() < 0.05
    moved = mixing.move(chances, mixing.free_direction(sizes), draw)
    assert moved.sum() == pytest.approx(chances.sum()) and moved @ sizes == pytest.approx(chances @ sizes)
    assert ((moved == 0) | (moved == 1)).any()


def test_eigenvalues_keep_their_numbers():
    draw = np.random.default_rng(4)
    basis, _ = np.linalg.qr(draw.normal(size=(12, 12)))
    for spread in ([9.0] * 5 + [2.0] * 7, np.arange(12.0), 1 + 1e-13 * np.arange(12), [0.0] * 12, [1e8, *[1.0] * 11]):
        matrix = basis * spread @ basis.T
        matrix = (matrix + matrix.T) / 2
        values, vectors = spectrum.leading_eigenpairs(matrix, 8)
        scale = max(1.0, np.abs(spread).max())
        assert np.abs(values - np.sort(spread)[::-1][:8]).max() < 1e-12 * scale
        assert np.abs(vectors.T @ vectors - np.eye(8)).max() < 1e-12
        assert np.abs(matrix @ vectors - vectors * values).max() < 1e-11 * scale


def test_whitened_vectors(spark):
    draw = np.random.default_rng(1)
    x = 1_000_000 + np.round(draw.normal(size=(200, 6)) * [90, 50, 30, 9, 5, 2]).astype(int)
    x[:, 5] = 7  # a direction without variance
    x[150:] = x[3]  # copies count once
    rows = [(i, v) for i, v in enumerate(x.tolist())] + [(900, None), (901, [1, None, 3, 4, 5, 6]), (902, []), (903, [1, 2])]
    table = spark.createDataFrame(rows, "id long, vector array<long>").withColumn("n", F.lit("clash"))
    found = whitening.whiten(table, components=6).toPandas()
    kept = np.unique(x, axis=0)
    n, sums = len(kept), kept.sum(axis=0)
    assert set(found.id) == set(range(200)) and set(found.component) == {1, 2, 3, 4, 5} and set(found.n) == {n}
    white = found.pivot(index="id", columns="component", values="whitened").to_numpy()
    assert np.abs(np.cov(white[np.unique(x, axis=0, return_index=True)[1]].T, bias=True) - np.eye(5)).max() < 1e-9
    assert found.identity_error.max() < 1e-9
    values = np.linalg.eigvalsh(np.cov(kept.T, bias=True))[::-1]
    assert np.allclose(found.explained[:5], values[:5] / values.sum(), rtol=1e-9)
    assert found.groupby("id").deviation.first().tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert whitening.whiten(table.where("id = 902")).count() == 0
    assert whitening.whiten(table.where("id = 3")).count() == 0  # one vector has no variance


def test_large_entries_stay_exact(spark):
    table = spark.createDataFrame([(1, [2 ** 40, 0]), (2, [0, 5]), (3, [3, 2 ** 31])], "id long, vector array<long>")
    found = whitening.whiten(table).toPandas()
    assert found.identity_error.max() < 1e-6 and found.deviation.isna().all()


def test_shared_values_of_two_lists():
    draw = np.random.default_rng(7)
    for _ in range(200):
        a, b = (np.unique(draw.integers(0, 300, draw.integers(0, n))) for n in (40, 200))
        for one, other in ((a, b), (b, a)):
            at, to = token_alignment.common_ends(one, other)
            assert one[at].tolist() == other[to].tolist() == np.intersect1d(a, b).tolist()


def aligned_plainly(aligner, tokenizer, text):
    """Both tokenizers on the whole text, and the places where tokens end."""
    a = tokenizer.encode(" " + text, add_special_tokens=False).ids if text else []
    b = aligner.b.encode(text or "")
    parts_a, parts_b = [aligner.bytes_a[i] for i in a], [aligner.bytes_b[i] for i in b]
    if not text or not b"".join(parts_a) == b"".join(parts_b) == f" {text}".encode():
        return 0, 0, 0, "", []
    ends_a, ends_b = (np.cumsum([*map(len, parts)]).tolist() for parts in (parts_a, parts_b))
    groups, links, i, j = [], [], 0, 0
    for end in sorted({*ends_a} & {*ends_b}):
        m, n = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append(",".join(map(str, a[i:m])) + "|" + ",".join(map(str, b[j:n])))
        links.append(a[m - 1] << 32 | b[n - 1])
        i, j = m, n
    return len(a), len(b), len(groups), ";".join(groups), links


def test_alignment_by_pieces_equals_whole_texts(spark):
    draw = random.Random(3)
    texts = [None, "", " ", "  ", "end ", "a  b\n c　 x  ", "▁ is not a space", "né à  l'été", "日本 語",
             "<|endoftext|> <s> <0x41>", "\0 x\x1cy", "ab" * 3000, "é\u0085 b", "the same text", "the same text"]
    texts += ["".join(draw.choices("ab é日\n   .'s1\U0001F600 ", k=30)) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, links string")
    aligner = token_alignment.Aligner(BYTE_BPE, PIECES)
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    tokenizer.encode_special_tokens = True
    expected = {i: aligned_plainly(aligner, tokenizer, t) for i, t in enumerate(texts)}
    aligned = token_alignment.align_tokens(docs, BYTE_BPE, PIECES)
    assert {r[0]: tuple(r[1:]) for r in aligned.collect()} == expected
    counts = Counter(link for *_, links in expected.values() for link in links)
    most = Counter()
    for link, n in counts.items():
        most[link & 0xFFFFFFFF] = max(most[link & 0xFFFFFFFF], n)
    for r in token_alignment.weigh_links(aligned).collect():
        links = expected[r.doc_id][4]
        assert r.count_sum == sum(counts[x] for x in links)
        assert r.n_best == sum(counts[x] == most[x & 0xFFFFFFFF] for x in links)
    assert token_alignment.weigh_links(aligned.where("false")).count() == 0


def test_a_column_may_be_an_offset_slice():
    aligner = token_alignment.Aligner(BYTE_BPE, PIECES)
    texts = pa.array(["one two", "three", None, "four five"])
    assert aligner.align(texts.slice(1))["groups"].to_pylist() == aligner.align(texts)["groups"].to_pylist()[1:]
