"""The text operators against brute-force versions, on small tables made for the tests.

All texts, addresses and numbers here are invented.
"""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from wardflow.llm import contamination, dialogues, mixing, neighbours, phrases, private_data, quality, repeats, shards, simhash, token_files

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, hits string, fingerprint int"


def prose(n, seed, vocabulary=400):
    rng = np.random.default_rng(seed)
    return " ".join(f"w{int(i)}" for i in rng.integers(0, vocabulary, n))


@pytest.fixture(scope="module")
def texts():
    """Null, empty, blank, tiny and long texts, copies, near copies and shared passages."""
    base, shared = prose(300, 1), prose(40, 2)
    near = base.replace(base.split()[150], "changed", 1)
    return [None, "", " \n\t ", "one", "Two words", base, base, near, f"{prose(60, 3)} {shared} {prose(60, 4)}", f"{shared} {prose(30, 5)}",
            "ab " * 400, "x" * 5000, f"é {shared}\n{shared} 😀", prose(20_000, 6)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with ids out of order, nulls in other columns, and extra columns with clashing names."""
    rows = [((3 * i) % 14 + 1, t, None if i % 5 == 0 else "en", f"s{i % 2}", None if t is None else len(t), "extra", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def lowered(text):
    return bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode())


def test_simhash_components_equal_pairwise_comparison(docs, texts):
    def fingerprint(text):
        words = lowered(text).split()
        runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, seed=42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = by_id(simhash.near_duplicates(docs))
    prints = {r["doc_id"]: fingerprint(r["text"]) for r in docs.collect()}
    assert {i: r["fingerprint"] % 2**64 for i, r in found.items()} == prints
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: r["component_id"] for i, r in found.items()} == group
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_close_links_connect_chains_of_close_fingerprints(spark, max_bits):
    from wardflow.llm.components import connected_components

    rng = np.random.default_rng(max_bits)
    values = [0]
    for _ in range(30):
        values.append(values[-1] ^ sum(1 << int(b) for b in rng.choice(63, max_bits, replace=False)))
    far = [v ^ 0x0F0F0F0F0F0F0F0F for v in values[:3]]
    links = simhash.close_links(spark.createDataFrame([(v,) for v in {*values, *far}], "fingerprint bigint"), max_bits)
    parts = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert {parts[v] for v in values} == {min(values)}
    assert len({parts[v] for v in far}) == 1 and parts[far[0]] != parts[0]


def test_repeated_bytes_equal_brute_force(docs):
    def windows(text):
        return [text[i:i + repeats.LENGTH] for i in range(len(text) - repeats.LENGTH + 1)]

    held = {r["doc_id"]: (r["text"] or "").encode() for r in docs.collect()}
    counts = Counter(w for t in held.values() for w in windows(t))
    for i, row in by_id(repeats.remove_repeated_bytes(docs)).items():
        gone = np.zeros(len(held[i]), bool)
        for at, w in enumerate(windows(held[i])):
            if counts[w] > 1:
                gone[at:at + repeats.LENGTH] = True
        kept = np.frombuffer(held[i], np.uint8)[~gone].tobytes()
        spans = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        assert (row["n_bytes"], row["n_removed"], row["n_spans"], bytes(row["kept"])) == (len(gone), int(gone.sum()), spans, kept)


def test_repeated_phrases_equal_brute_force(spark, docs):
    # Made-up texts with NUL within words and as a word; taken as a separator, it would shift the phrase.
    docs = docs.select("doc_id", "text").union(spark.createDataFrame([(20 + i, f"a\0b\0c {prose(20, 9)} \0 {i}") for i in range(3)], "doc_id bigint, text string"))
    n, held = phrases.WINDOW, {r["doc_id"]: (r["text"] or "").encode().split() for r in docs.collect()}
    first = {}
    for i in sorted(held, reverse=True):
        first.update({tuple(held[i][a:a + n]): i for a in range(len(held[i]) - n + 1)})
    for i, row in by_id(phrases.remove_repeated_phrases(docs)).items():
        gone = [False] * len(held[i])
        for a in range(len(held[i]) - n + 1):
            if first[tuple(held[i][a:a + n])] < i:
                gone[a:a + n] = [True] * n
        left = b" ".join(w for w, g in zip(held[i], gone) if not g).decode()
        assert (row["n_words"], row["n_removed"], row["kept"]) == (len(gone), sum(gone), left)


def test_identical_rows_are_spread_and_all_come_back(spark):
    same, other = prose(300, 7), prose(300, 8)
    rows = [(5, same)] * 3000 + [(None, other)] * 2 + [(6, f"{prose(60, 9)} {same[:400]}"), (7, "alone")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    dealt = [r["n"] for r in shards.sharded(docs).groupBy("shard").agg(F.count("*").alias("n")).collect()]
    assert len(dealt) > 1 and max(dealt) < 100
    left = Counter((r["doc_id"], r["n_removed"]) for r in repeats.remove_repeated_bytes(docs).collect())
    assert left == {(5, len(same)): 3000, (None, len(other)): 2, (6, 400): 1, (7, 0): 1}
    left = Counter((r["doc_id"], r["n_removed"] > 0) for r in phrases.remove_repeated_phrases(docs).collect())
    assert left == {(5, False): 3000, (None, False): 2, (6, True): 1, (7, False): 1}


@pytest.mark.parametrize("slots", [contamination.FILTER_SLOTS, 8])
def test_benchmark_hits_equal_brute_force(spark, docs, texts, slots):
    items = [(1, texts[9]), (2, "TWO, words!"), (3, None), (4, "..."), (None, texts[5][:400]), (1, "one"), (10, texts[8])]
    speak = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))
    known = {}
    for item, text in items:
        words = speak(text)
        size = min(13, len(words))
        for a in range(len(words) - size + 1 if size else 0):
            known.setdefault(tuple(words[a:a + size]), set()).add(item)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = contamination.contamination_report(docs, benchmark, docs.columns, slots)
    for r in found.collect():
        words, hit, which = speak(r["row"]["text"]), set(), set()
        for size in {len(k) for k in known}:
            for a in range(len(words) - size + 1):
                if tuple(words[a:a + size]) in known:
                    hit.update(range(a, a + size))
                    which |= known[tuple(words[a:a + size])]
        assert (r["n_words"], r["n_hit"], r["item_ids"]) == (len(words), len(hit), sorted(str(i) for i in which if i))
        assert r["contaminated"] == (bool(hit) and 20 * len(hit) >= len(words))
    clean = contamination.drop_contaminated(docs, benchmark.limit(0))
    assert clean.columns == docs.columns and clean.count() == docs.count()


def test_elias_fano_selects_every_value():
    rng = np.random.default_rng(0)
    for values in ([], [0], [5], [0, 0, 0], [1 << 40], np.cumsum(rng.integers(0, 3000, 1000)), np.cumsum(rng.integers(0, 2, 500))):
        packed = token_files.EliasFano.of(np.array(values, np.int64))
        assert packed.values().tolist() == list(values) == [packed.select(i) for i in range(len(values))]


@pytest.fixture(scope="module")
def vocabulary():
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), token_files.VOCABULARY)
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR has no vocabulary")
    return path


def test_words_have_the_ids_of_whole_texts(vocabulary):
    encoder = token_files.WordEncoder(vocabulary)
    said = ["", None, " ", "...", "Hi, HI. hi Hi,, (hi.) don't 12,5", "\u00dcn\u00ef. \u0391\u03a3 \u0391\u03a3. \u0130x", "H\u0331a a\u0301 \u0958 \ufb1d", "a\n\tb\u00a0c\r\n", "\u4f60\u597d, \U0001f600"]
    for texts in (said, said[:1], said[1:2]):
        found = encoder.encode(pa.array(texts, pa.string()))
        assert [x.tolist() for x in found] == [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_token_store_round_trip(spark, docs, tmp_path, vocabulary):
    from tokenizers import Tokenizer

    tokenizer, path = Tokenizer.from_file(vocabulary), str(tmp_path / "store")
    token_files.write_tokens(docs, path, vocabulary, block_ids=500)
    found, start = by_id(token_files.read_tokens(spark, path)), 0
    for r in docs.orderBy("doc_id").collect():
        ids = np.array([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(found[r["doc_id"]])[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_budgets_go_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "x", 1000), ("b", None, 1000)], "top string, leaf string, tokens bigint")
    plan = mixing.leaf_budgets(leaves, ["top", "leaf"], 400, [{"a": 1.0, "b": 1.0}, {}], max_epochs=2)
    assert {(r["top"], r["leaf"]): r["budget"] for r in plan.collect()} == {("a", "x"): 20, ("a", "y"): 180, ("b", "x"): 100, ("b", None): 100}
    plan = mixing.leaf_budgets(leaves.where("top = 'b' or leaf = 'x'"), ["top", "leaf"], 400, [{}, {}], max_epochs=2)
    assert {(r["top"], r["leaf"]): r["budget"] for r in plan.collect()} == {("a", "x"): 20, ("b", "x"): 190, ("b", None): 190}


def test_mix_takes_whole_epochs_and_a_prefix(spark):
    rows = [(i, prose(50, i), "a" if i < 4 else "b") for i in range(44)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = mixing.mix(docs, [F.col("source")], [{"a": 1.0, "b": 2.0}], budget_share=0.2, max_epochs=4).collect()
    taken = {s: sum(r["taken"] for r in found if r["level_0"] == s) for s in "ab"}
    assert taken == {"a": 147, "b": 293}
    assert all(r["taken"] == r["tokens"] for r in found if r["taken"] != min(x["taken"] for x in found if x["level_0"] == r["level_0"]))


def test_mix_counts_each_repeated_row(spark):
    # Ten identical rows of 50 words, and other documents that the budget also takes from.
    rows = [(1, "word " * 50, "a")] * 10 + [(i, "word " * (i % 9), "b") for i in range(2, 60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(4)
    total = sum(len(r[1].split()) for r in rows)
    for budget in (120, 333, 700):
        found = mixing.mix(docs, [F.col("source")], [{"a": 1.0, "b": 0.0}], budget_share=budget / total, max_epochs=2).collect()
        assert sum(r["taken"] for r in found) == budget
        assert len(found) == -(-budget // 50) and {r["row"]["doc_id"] for r in found} == {1}


@pytest.mark.parametrize("tile_queries", [neighbours.TILE_QUERIES, 3])
def test_top_inner_products_equal_brute_force(spark, tile_queries):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(np.float32(x)) for x in rng.normal(size=5)]) for i in range(120)]
    vectors += [(200 + i, vectors[7][1]) for i in range(20)] + [(300, None), (301, [None] * 5), (302, [float("nan")] * 5), (303, [float("inf")] * 5), (None, [1.0] * 5)]
    df = spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>")
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors if i is not None and i < 300}
    found = {}
    for r in neighbours.top_inner_products(df, F.col("vec_id") % 10 == 0, pivots=8, tile_queries=tile_queries).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert found == {q: sorted(((i, int(v @ whole[q])) for i, v in whole.items() if i != q), key=lambda x: (-x[1], x[0]))[:5] for q in whole if q % 10 == 0}
    assert neighbours.top_inner_products(df.limit(0), F.lit(True)).count() == 0


def test_rows_with_the_id_of_a_query_hide_no_neighbours(spark):
    # The query's id stands on 30 vectors around its own; the others lie in cells further off.
    rng = np.random.default_rng(4)
    near = [(0, [float(x) for x in 4 + rng.normal(size=3) / 50]) for _ in range(30)]
    vectors = near + [(i, [float(x) for x in rng.normal(size=3)]) for i in range(1, 60)]
    df = spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>").where("vec_id > 0")
    df = df.union(spark.createDataFrame(near, df.schema))
    whole = [(i, np.floor(256 * np.array(v)).astype(int)) for i, v in vectors]
    is_query = F.col("embedding")[0] == near[0][1][0]
    found = [(r["vec_id"], r["score"]) for r in neighbours.top_inner_products(df, is_query, pivots=16).orderBy("rank").collect()]
    assert found == sorted(((i, int(v @ whole[0][1])) for i, v in whole if i), key=lambda x: (-x[1], x[0]))[:5]


def test_private_data_rules_and_places(spark):
    text = 'é😀 a.b@c-d.org, +49 (0) 123 456-78; 1.2.3.4; 999.1.1.1; 4111 1111 1111 1111; token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" end'
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "1" * 60_000 + "a" * 60_000), (5, "only 12 34 and 999.1.1.1"),
                                  (6, "10.0.0.1, 127.0.0.1, 192.168.0.5, 0.0.0.0, 010.000.00.001, 256.0.0.1")], "doc_id bigint, text string")
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in private_data.find_private_data(docs).collect()}
    spoken = [(k, text[a:b]) for k, a, b in found.pop(1)]
    assert spoken[:4] == [("email", "a.b@c-d.org"), ("phone", "+49 (0) 123 456-78"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111")]
    assert found[2] == found[3] == found[5] == []
    assert found[6] == [("ip", 0, 8), ("ip", 10, 19), ("ip", 21, 32), ("ip", 34, 41), ("ip", 43, 57)]


def test_labelers_are_weighed_by_their_agreement():
    votes = np.array([[1, 1, 1], [1, 1, 0], [0, 0, 1], [0, 0, 0], [-1, 1, -1]])
    right, rates = private_data.reliabilities(votes, np.array([50, 50, 50, 50, 1]))
    assert (right > 0.5).tolist() == [True, True, False, False, True]
    assert rates[1, 0] - rates[0, 0] > rates[1, 2] - rates[0, 2]


TURNS = "conv_id bigint, turn bigint, role string, text string"


def rendered(turns, participant):
    """A whole dialogue as one text, and what of it is trained on."""
    clean = lambda x: x.replace("<|", "< |")
    said = sorted({(t is not None, t or 0, clean(who or "unknown"), clean(text or "")) for t, who, text in turns})
    mark = lambda who: "assistant" if who == participant else who if who == "system" else f"user:{who}"
    return "".join(f"<|{mark(who)}|>\n{text}<|end|>\n" for *_, who, text in said), [f"{text}<|end|>" for *_, who, text in said if who == participant]


@pytest.mark.parametrize("chunk_chars", [40, 1000, 1 << 17])
def test_joined_chunks_are_the_whole_view(spark, chunk_chars):
    # Made-up dialogues: short, long, with crowded turns, many system messages, and messages without a turn.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|end|>"), (1, 2, "bob", None), (1, 3, "ann", "Bye"), (1, 3, "ann", "Bye"), (2, None, None, "alone")]
    turns += [(3, 0, "system", "nobody"), (4, None, "cat", "early"), (4, 7, "system", "Answer.")]
    turns += [(4, i // 10, who, f"{i:03} {who}" * (i % 7)) for i in range(300) for who in ("ann", "bob", "system")]
    turns += [(5, 0, f"guest {i}", f"text {i}") for i in range(40)] + [(0, 1, "ann", "zero")]
    rows = dialogues.rotate_perspectives(spark.createDataFrame(turns, TURNS).repartition(5), chunk_chars).collect()
    views = {}
    for r in sorted(rows, key=lambda r: r["chunk"]):
        text, trained = views.setdefault((r["conv_id"], r["participant"]), ([], []))
        text.append(r["text"])
        trained += [r["text"][s["start"]:s["end"]] for s in r["trained"]]
    people = {(c, who or "unknown") for c, _, who, _ in turns if who != "system"}
    assert views.keys() == people
    for (conv_id, who), (text, trained) in views.items():
        assert ("".join(text), trained) == rendered([t[1:] for t in turns if t[0] == conv_id], who)
    assert max(len(text) for text, _ in views.values()) > 1 or chunk_chars > 1000


def test_messages_without_a_dialogue_stand_alone(spark):
    turns = [(None, 0, "bob", f"lost {i}") for i in range(50)] * 2 + [(None, 0, "system", "nobody")]
    rows = dialogues.rotate_perspectives(spark.createDataFrame(turns, TURNS)).collect()
    assert sorted(r["text"] for r in rows) == sorted(f"<|assistant|>\nlost {i}<|end|>\n" for i in range(50))
    assert {(r["conv_id"], r["chunk"], r["n_turns"]) for r in rows} == {(None, 0, 1)}
    assert dialogues.rotate_perspectives(spark.createDataFrame([], TURNS)).collect() == []


def test_quality_model_separates_held_out_documents(spark, docs):
    good = [(i, prose(80, i), 500, 1) for i in range(150)]
    bad = [(i, "!! ".join(prose(80, i).upper().split()), 500, 0) for i in range(150, 300)]
    rows = spark.createDataFrame(good + bad, "doc_id bigint, text string, n_chars bigint, quality int")
    model = quality.fit_quality(rows, rows.select("doc_id", "quality"))
    scores = quality.score_quality(rows, model, ["doc_id", "quality"]).where(quality.held_out(F.col("row.doc_id"))).collect()
    assert scores and all((r["score"] >= 0.5) == (r["row"]["quality"] == 1) for r in scores)
    odd = quality.score_quality(docs, model, docs.columns).collect()
    assert len(odd) == docs.count() and all(0 <= r["score"] <= 1 for r in odd)
    assert quality.fit_quality(rows, rows.select("doc_id", "quality").limit(0)).scores(np.ones((1, quality.SIZE))).tolist() == [0.5]


def test_pair_interactions_use_the_sum_of_squares():
    rng = np.random.default_rng(5)
    x, model = rng.normal(size=(3, 6)), quality.FactorisationMachine(0.3, rng.normal(size=6), rng.normal(size=(6, 2)))
    pairs = [sum(model.factors[i] @ model.factors[j] * r[i] * r[j] for i in range(6) for j in range(i)) for r in x]
    assert np.allclose(model.logits(x), 0.3 + x @ model.weights + pairs)


def test_empty_tables_give_empty_results(empty, spark):
    for run in (simhash.near_duplicates, simhash.keep_one_of_each, repeats.remove_repeated_bytes, phrases.remove_repeated_phrases,
                private_data.find_private_data, mixing.mixed_documents):
        assert run(empty).count() == 0
    assert contamination.drop_contaminated(empty, spark.createDataFrame([], "item_id bigint, text string")).count() == 0
