"""Token counts, centroid clusters and word runs against direct versions, on small invented tables."""

import hashlib
import os
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from wardflow.llm import clusters, periodic, token_counts

VECTORS = "vec_id bigint, embedding array<float>, cluster string"


def vector_rows(n, seed=3):
    rng = np.random.default_rng(seed)
    rows = [(i, [float(x) for x in rng.integers(-9, 9, 64) / 8], "x") for i in range(n)]
    rows[5] = (5, rows[4][1], None)
    odd = [(1000, None, "x"), (1001, [1.0] * 63, "x"), (1002, [None] * 64, "x"), (1003, [float("nan")] * 64, "x"), (1004, [], "x"), (1005, [float("inf")] * 64, "x")]
    return rows + odd


def direct_clusters(rows, count=16, rounds=3):
    kept = [(i, [int(np.floor(64 * float(np.float32(x)))) for x in v]) for i, v, _ in rows
            if v and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:count]]
    away = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    near = lambda v: min((away(v, c), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        held = {}
        for _, v in kept:
            held.setdefault(near(v)[1], []).append(v)
        centroids = [[sum(x) // len(held[k]) for x in zip(*held[k])] if k in held else c for k, c in enumerate(centroids)]
    found = {i: near(v) for i, v in kept}
    out = {}
    for i, (distance, k) in found.items():
        out[i] = (k, distance, sum(d for d, other in found.values() if other == k), sum(d for d, _ in found.values()),
                  hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
    return out


def test_clusters_equal_direct_rounds(spark, tmp_path):
    rows = vector_rows(300)
    spark.createDataFrame(rows, VECTORS).repartition(3).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = clusters.embedding_clusters(spark, str(tmp_path)).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == direct_clusters(rows)
    assert len(got) == 300


def test_few_no_and_extreme_vectors(spark):
    few = spark.createDataFrame([(1, [0.5] * 64, ""), (1, [0.5] * 64, ""), (None, [3e38] * 64, "")], VECTORS)
    rows = clusters.cluster_vectors(few).collect()
    assert sorted((r["vec_id"] or 0, r["distance"]) for r in rows) == [(0, 0), (1, 0), (1, 0)]
    assert clusters.cluster_vectors(spark.createDataFrame([], VECTORS)).collect() == []


def test_list_walk_finds_ties_and_far_centroids():
    rng = np.random.default_rng(1)
    centroids, points = rng.integers(-3, 3, (40, 3)), rng.integers(-5, 5, (500, 3))
    which, distance = clusters.CentroidLists(centroids).nearest(points)
    exact = ((points[:, None] - centroids) ** 2).sum(2)
    assert (which == exact.argmin(1)).all() and (distance == exact.min(1)).all()


def direct_runs(said, least_words=6, least_periods=4):
    found = {}
    for q in range(1, len(said) // least_periods + 1):
        i = 0
        while i + q < len(said):
            j = i
            while j + q < len(said) and said[j] == said[j + q]:
                j += 1
            if j > i and j + q - i >= max(least_words, least_periods * q):
                found.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    return sorted((i, n, q) for (i, n), q in found.items())


def run_texts():
    rng = np.random.default_rng(8)
    texts = [None, "", " \n ", "a a a a a", "a a a a a a", "a b " * 4, "x " + "a b c " * 5 + "a y", "a\x00 a\x00 a\x00 a\x00 a\x00 a\x00", "é é " * 9]
    for size, letters in ((40, 2), (90, 2), (200, 3), (500, 2), (900, 5)):
        texts += [" ".join("abcde"[i] for i in rng.integers(0, letters, size)) for _ in range(12)]
    loop = [f"w{i}" for i in rng.integers(0, 900, 700)]
    return texts + [" ".join((loop * 6)[:3777]), " ".join(loop[:50] + loop[50:90] * 5 + loop[10:300])] * 2


def test_runs_equal_direct_search(spark):
    texts = run_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: r for r in periodic.collapse_runs(docs, ["doc_id"]).selectExpr("row.doc_id", "n_words", "runs", "collapsed").collect()}
    report = {r["doc_id"]: r for r in periodic.repetition_report(docs).collect()}
    assert len(got) == len(report) == len(texts)
    for i, text in enumerate(texts):
        said = [w.decode() for w in (text or "").encode().split()]
        runs = direct_runs(said)
        gone = {j for s, n, q in runs for j in range(s + q, s + n)}
        kept = " ".join(w for j, w in enumerate(said) if j not in gone)
        assert got[i]["n_words"] == len(said)
        assert [tuple(r) for r in got[i]["runs"]] == runs
        assert got[i]["collapsed"] == kept
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None, None, None))
        milli = None if best[0] is None else 1000 * best[1] // best[2]
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in ("".join(f"{s},{n},{q}\n" for s, n, q in runs), kept)]
        assert tuple(report[i])[1:] == (len(runs), *best, milli, *digests)


def test_runs_of_no_documents(spark):
    assert periodic.repetition_report(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_extensions_equal_direct_comparison():
    rng = np.random.default_rng(2)
    for size in (2, 5, 14, 60, 400):
        symbols = np.append(np.tile(rng.integers(0, 3, max(1, size // 4)), 4)[:size - 1], 9)
        found = periodic.Extensions(symbols)
        i, j = (x.ravel() for x in np.meshgrid(np.arange(len(symbols)), np.arange(len(symbols))))
        i, j = i[i != j], j[i != j]
        direct = [next(n for n in range(size) if max(a, b) + n == len(symbols) or symbols[a + n] != symbols[b + n]) for a, b in zip(i, j)]
        assert found.of(i, j).tolist() == direct


@pytest.fixture(scope="module")
def counter():
    return token_counts.TokenCounter(token_counts.vocabulary_path(), chunk_chars=64, overlap_chars=8)


def token_texts():
    """Odd white space, marks, scripts and special strings, long words, and chunks that end inside any of them."""
    rng = np.random.default_rng(4)
    parts = ["word", " word", "  ", "\n", "\n\n ", "\t", "'s", "'ll", "!?", "é", " ", "　 ", "漢字", "😀", "<|endoftext|>", "<|end", "oftext|>", "12345", " 7", "<|", "|>", "\x00", "\x1f ", "x" * 90, " " * 30]
    return [None, "", " ", "a", *("".join(parts[i] for i in rng.integers(0, len(parts), n)) for n in [3, 9, 40, 200] * 12)]


def test_token_counts_equal_whole_encodings(counter):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(token_counts.vocabulary_path())
    texts = token_texts()
    want = [len(whole.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert counter.splits
    assert counter.counts(pa.array(texts)).tolist() == want
    assert [counter.count_long(t) for t in texts if t] == [n for t, n in zip(texts, want) if t]
    assert token_counts.TokenCounter(token_counts.vocabulary_path()).counts(pa.array(texts)).tolist() == want


def test_vocabularies_without_certain_splits_are_encoded_whole():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    other, text = token_counts.TokenCounter(path, chunk_chars=64), "Some Words, again. " * 30
    assert not other.splits
    assert other.counts(pa.array([text, None])).tolist() == [len(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids), 0]


def test_token_count_report(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "é a", "y"), (2, "é a", "y"), (3, "word " * 600, "z")], "doc_id bigint, text string, n_tokens string")
    got = sorted(tuple(r) for r in token_counts.count_tokens(docs, ["doc_id"]).selectExpr("row.doc_id", "n_bytes", "n_tokens > 0", "over_limit").collect())
    assert got == [(1, 0, False, False), (2, 4, True, False), (2, 4, True, False), (3, 3000, True, True)]
    assert token_counts.count_tokens(docs.limit(0), ["doc_id"]).collect() == []
