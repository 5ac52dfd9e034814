"""The queries over whole document tables against direct versions of what they promise.

All texts are invented, and so are the addresses and numbers in them.
"""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from wardflow.llm import contamination, neighbours, phrases, private_data, quality, repeats, simhash, token_counts, token_files

WORD = rb"[^\x20\x09-\x0D]+"


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def said(n, seed):
    return " ".join(f"w{i}" for i in np.random.default_rng(seed).integers(0, 300, n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of small tables; the texts by id."""
    folder, passage = str(tmp_path_factory.mktemp("tables")), said(70, 1)
    texts = [None, "", " \t\n", "One", "two Words here", said(200, 2), said(200, 2), said(200, 2) + " more", f"{said(30, 3)} {passage}", f"{passage.upper()}\n{said(9, 4)}",
             f"{passage} {said(60, 5)} {passage}", "é 漢字 😀 " * 40, "a.b@mail.example.org or +49 (30) 1234-5678, 10.0.0.1 and 300.1.1.1",
             "card 4111 1111 1111 1111, not 4111 1111 1111 1112; x@y, +12", f"{said(400, 6)} {said(13, 7)}", said(13, 7)]
    texts += [said(60 + i, 100 + i) if i % 2 else "!! ".join(said(60 + i, 100 + i).upper().split()) for i in range(120)]
    by_id = {(7 * i) % 1009: t for i, t in enumerate(texts)}
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}", None if t is None else len(t)) for i, t in by_id.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(t is not None and "!!" not in t), 0) for i, t in by_id.items()]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [("q1", passage), ("q2", said(13, 7)), ("q3", "two words"), ("q4", None), ("q5", "absent " * 20)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    vectors = np.random.default_rng(9).normal(size=(160, 8)).round(3)
    spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    return folder, by_id, dict(items), vectors.astype(np.float32)


def compared(df, want):
    got = {r["doc_id"]: tuple(r)[1:] for r in df.collect()}
    assert got == want


def test_tokens_and_their_counts(spark, tables):
    from tokenizers import Tokenizer

    folder, texts, *_ = tables
    words, whole = (Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name)) for name in (token_files.VOCABULARY, token_counts.VOCABULARY))
    start, want, counts = 0, {}, {}
    for i in sorted(texts):
        ids = np.array([*words.encode(texts[i] or "", add_special_tokens=False).ids, 1], "<u4")
        want[i] = start, len(ids), zlib.crc32(ids.tobytes())
        start += len(ids)
        n = len(whole.encode(texts[i] or "", add_special_tokens=False).ids)
        counts[i] = len((texts[i] or "").encode()), n, n > 512
    compared(token_files.document_tokens(spark, folder), want)
    compared(token_counts.document_token_counts(spark, folder), counts)


def runs(marks):
    return sum(1 for i, m in enumerate(marks) if m and not (i and marks[i - 1]))


def test_repeated_strings_and_phrases(spark, tables):
    folder, texts, *_ = tables
    raw = {i: (t or "").encode() for i, t in texts.items()}
    strings = Counter(t[j:j + 200] for t in raw.values() for j in range(len(t) - 199))
    first, want, phrased = {}, {}, {}
    for i in sorted(raw):
        words = re.findall(WORD, raw[i])
        for j in range(len(words) - 12):
            first.setdefault(tuple(words[j:j + 13]), i)
    for i, t in raw.items():
        gone = [False] * len(t)
        for j in range(len(t) - 199):
            if strings[t[j:j + 200]] > 1:
                gone[j:j + 200] = [True] * 200
        want[i] = len(t), sum(gone), runs(gone), sha(bytes(b for b, g in zip(t, gone) if not g))
        words = re.findall(WORD, t)
        gone = [False] * len(words)
        for j in range(len(words) - 12):
            if first[tuple(words[j:j + 13])] < i:
                gone[j:j + 13] = [True] * 13
        phrased[i] = len(words), sum(gone), sha(b" ".join(w for w, g in zip(words, gone) if not g))
    compared(repeats.document_repeated_bytes(spark, folder), want)
    compared(phrases.document_repeated_phrases(spark, folder), phrased)


def test_near_duplicate_groups(spark, tables):
    folder, texts, *_ = tables
    marks = {}
    for i, t in texts.items():
        words = re.findall(WORD, bytes(b + 32 if 65 <= b <= 90 else b for b in (t or "").encode()))
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[j:j + 3]), seed=42) for j in range(max(1, len(words) - 2))] if words else []
        marks[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in marks}
    for _ in marks:
        group = {i: min(group[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 2) for i in marks}
    compared(simhash.document_near_duplicates(spark, folder).select("doc_id", "fingerprint", "component_id"), {i: (f"{marks[i]:016x}", group[i]) for i in marks})


def test_benchmark_passages(spark, tables):
    folder, texts, items, _ = tables
    split = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", bytes(b + 32 if 65 <= b <= 90 else b for b in (t or "").encode()))
    windows = {}
    for item, t in items.items():
        words = split(t)
        for j in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[j:j + 13]), set()).add(item)
    want = {}
    for i, t in texts.items():
        words, found = split(t), set()
        hit = [False] * len(words)
        for window, named in windows.items():
            for j in range(len(words) - len(window) + 1):
                if tuple(words[j:j + len(window)]) == window:
                    hit[j:j + len(window)] = [True] * len(window)
                    found |= named
        want[i] = len(words), sum(hit), len(found), sha(",".join(sorted(found))), sum(hit) > 0 and 20 * sum(hit) >= len(words)
    assert sum(w[-1] for w in want.values()) >= 4
    compared(contamination.document_contamination(spark, folder), want)


def luhn(digits):
    return sum(sum(divmod(int(d) * 2, 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data(spark, tables):
    folder, texts, *_ = tables
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    want = {}
    for i, t in texts.items():
        found = sorted((m.start(), list(kinds).index(k), k, m.end()) for k, (pattern, fits) in kinds.items() for m in re.finditer(pattern, t or "") if fits(m[0]))
        count = Counter(f[2] for f in found)
        want[i] = *(count[k] for k in kinds), sha(",".join(f"{k}:{a}:{b}" for a, _, k, b in found))
    assert [sum(w[k] for w in want.values()) for k in range(4)] == [1, 1, 1, 1]
    found = private_data.document_private_data(spark, folder)
    compared(found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256"), want)


def test_quality_scores_and_nearest_vectors(spark, tables):
    folder, texts, _, vectors = tables
    rows = quality.document_quality(spark, folder).collect()
    assert {r["doc_id"] for r in rows} == set(texts) and all(0 <= r["score"] <= 1 for r in rows)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) and r["predicted"] == (r["score"] >= 0.3) for r in rows)
    whole = np.floor(256 * vectors.astype(np.float64)).astype(int)
    want = []
    for q in range(0, len(whole), 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in enumerate(whole) if i != q)[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in neighbours.embedding_neighbours(spark, folder).collect()) == want


def test_pipeline_stages_take_effect(spark, tables):
    folder, texts, *_ = tables
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, folder).checkpoint()
        kept.append({r["doc_id"] for r in docs.select("doc_id").collect()})
        assert name == corpus_pipeline.STAGES[-1][0] or docs.columns == before.columns
    good, single, clean, mixed, stored = kept
    assert set(texts) > good > single > clean >= mixed == stored
    assert docs.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert corpus_pipeline.run(spark, folder).count() == docs.count()
