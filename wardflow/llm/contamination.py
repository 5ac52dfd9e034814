"""Benchmark passages in training documents, found by winnowing.

Of every window of WINDOW words the k-gram with the least hash is kept as a
fingerprint. Two texts that share a whole window share its fingerprint, so only
windows whose fingerprint the benchmark may have go on. Spark joins those with the
benchmark's windows by a digest of their words, and hits grow to runs of words.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import arrays
from wardflow.llm.common import column, read_table, saved, with_report

WINDOW = 13
GRAM = 5
# Slots of the filter of fingerprints that every task holds: 16 MB, however large the benchmark is.
FILTER_SLOTS = 1 << 27
_BUCKET = 1 << 15  # slots in one of Spark's bitmaps
_WORDS = arrays.word_table(bytes(range(48)) + bytes(range(58, 65)) + bytes(range(91, 97)) + bytes(range(123, 128)), lower=True)
_WINDOW_TYPE = pa.struct([("place", pa.int64()), ("size", pa.int32()), ("mark", pa.int64()), ("key", pa.binary())])
_REPORT = "n_words bigint, windows array<struct<place: bigint, size: int, mark: bigint, `key`: binary>>"


def _chosen_windows(texts: pa.Array, sizes: list[int], choose: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> list[pa.Array]:
    """Each text's word count and its windows of the given sizes that `choose` picks.

    `choose` gets a size, the words of each window's text and the windows' fingerprints.
    """
    data, offsets = arrays.text_bytes(texts)
    n_words = np.zeros(len(texts), np.int64)
    found = [[np.zeros(0, np.int64)] * 4]
    keys: list[bytes] = []
    for first, last in arrays.pieces(offsets):
        part = data[offsets[first]:offsets[last]]
        codes, start, end, before = arrays.words(part, offsets[first:last + 1] - offsets[first], _WORDS)
        n_words[first:last] = np.diff(before)
        packed = None
        for size in sizes:
            at = np.flatnonzero(arrays.whole_windows(before, size))
            if not len(at):
                continue
            gram = GRAM if size == WINDOW else size
            grams = arrays.window_codes(codes, gram)
            marks = grams[arrays.lowest(grams, size - gram + 1)[at]]
            text = np.searchsorted(before, at, "right") - 1
            some = choose(size, n_words[first + text], marks)
            at, marks, text = at[some], marks[some], text[some]
            if len(at) and packed is None:
                packed, moved = _single_spaced(part)
            found.append([first + text, at - before[text], np.full(len(at), size), marks.view(np.int64)])
            keys += [xxhash.xxh3_128_digest(packed[a:b]) for a, b in zip(moved[start[at]].tolist(), (moved[end[at + size - 1] - 1] + 1).tolist())] if len(at) else []
    text, place, size, marks = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(text, kind="stable")
    held = pa.StructArray.from_arrays([pa.array(place[order]), pa.array(size[order].astype(np.int32)), pa.array(marks[order]),
                                       pa.array(keys, pa.binary()).take(pa.array(order))], fields=list(_WINDOW_TYPE))
    limits = np.searchsorted(text[order], np.arange(len(texts) + 1)).astype(np.int32)
    return [pa.array(n_words), pa.ListArray.from_arrays(pa.array(limits), held)]


def _single_spaced(data: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The words as compared, with one zero byte between them, and the new place of each byte."""
    lower = _WORDS[data]
    kept = lower != 0
    kept[1:] |= lower[:-1] != 0
    return lower[kept].tobytes(), np.cumsum(kept) - 1


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """item_id as text, and size, mark and key of every window of an item.

    An item with fewer words than a window, but some, is one window of its own length.
    """
    whole = lambda size, n, marks: np.minimum(n, WINDOW) == size
    found = with_report(benchmark, ["text"], ["item_id"], _REPORT, lambda columns: _chosen_windows(columns[0], list(range(1, WINDOW + 1)), whole))
    return found.select(F.col("row.item_id").cast("string").alias("item_id"), F.inline("windows")).drop("place")


def fingerprint_filter(windows: DataFrame, slots: int = FILTER_SLOTS) -> np.ndarray:
    """A bitmap of the slots that the windows' fingerprints take, of the same size for any benchmark."""
    slot = F.pmod("mark", F.lit(slots))
    rows = (windows.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / _BUCKET).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.col("slot") % _BUCKET).alias("bits")).collect())
    bits = np.zeros((-(-slots // _BUCKET), _BUCKET // 8), np.uint8)
    for r in rows:
        bits[r["bucket"]] = np.frombuffer(r["bits"], np.uint8)
    return bits.reshape(-1)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, carry: list[str], slots: int = FILTER_SLOTS) -> DataFrame:
    """Each document's word count, hit words and items, beside the struct `row` of its carried columns.

    `hits` holds the starts and ends of maximal runs of words that lie in a
    benchmark window, `item_ids` the items with such windows, sorted as text. Null
    and empty texts have no words; repeated rows are judged alike; without a
    benchmark nothing is hit. Items without an id hit words but aren't listed.

    Tasks hold only a filter of `slots` fingerprints. A fuller filter lets more
    windows through to the join, which decides. Documents without such windows
    aren't shuffled; Spark splits windows that very many documents share.
    """
    known = saved(benchmark_windows(benchmark), "benchmark")
    sizes = sorted(r["size"] for r in known.select("size").distinct().collect())
    bits = docs.sparkSession.sparkContext.broadcast(fingerprint_filter(known, slots))

    def maybe_known(size: int, n: np.ndarray, marks: np.ndarray) -> np.ndarray:
        slot = marks & np.uint64(slots - 1)
        return (bits.value[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    read = with_report(docs, ["text"], carry, _REPORT, lambda columns: _chosen_windows(columns[0], sizes or [WINDOW], maybe_known))
    # Written once, so that the numbers of rows stay as they are.
    suspects = saved(read.where(F.size("windows") > 0).withColumn("nth", F.monotonically_increasing_id()), "suspects")
    met = suspects.select("nth", F.inline("windows")).join(known.select("item_id", "key"), "key")
    met = met.groupBy("nth").agg(F.collect_set(F.struct("place", "size")).alias("spans"), F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    met = with_report(met, ["spans"], ["nth", "item_ids"], "hits array<bigint>", _merged_spans).select("row.*", "hits")
    none = {"hits": F.array().cast("array<bigint>"), "item_ids": F.array().cast("array<string>")}
    hit = suspects.join(met, "nth", "left").select("row", "n_words", *(F.coalesce(c, empty).alias(c) for c, empty in none.items()))
    return hit.unionByName(read.where(F.size("windows") == 0).select("row", "n_words", *(empty.alias(c) for c, empty in none.items())))


def _merged_spans(columns: list[pa.Array]) -> list[pa.Array]:
    spans = [_merged([(s["place"], s["place"] + s["size"]) for s in found]) for found in columns[0].to_pylist()]
    return [pa.array(spans, pa.list_(pa.int64()))]


def _merged(spans: list[tuple[int, int]]) -> list[int]:
    """Starts and ends of the union of half-open spans."""
    out: list[int] = []
    for lo, hi in sorted(spans):
        if out and lo <= out[-1]:
            out[-1] = max(out[-1], hi)
        else:
            out += [lo, hi]
    return out


def contamination_report(docs: DataFrame, benchmark: DataFrame, carry: list[str], slots: int = FILTER_SLOTS) -> DataFrame:
    """benchmark_hits with the count of hit words and the verdict: hit, and in at least a twentieth of the words."""
    length = F.aggregate(F.transform("hits", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)), F.lit(0).cast("bigint"), lambda a, b: a + b)
    return (benchmark_hits(docs, benchmark, carry, slots).withColumn("n_hit", length)
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all documents: hit words, items and the verdict for each document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination_report(docs, read_table(spark, tables_dir, "benchmark"), ["doc_id"])
    return found.select("row.doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    found = contamination_report(docs, benchmark, docs.columns)
    return found.where(~F.col("contaminated")).select(*(F.col("row").getField(c).alias(c) for c in docs.columns))
