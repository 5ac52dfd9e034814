"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each tells whether most shingle hashes of a text have
that bit. Fingerprints are cut into blocks. Two that differ in few bits agree in
several whole blocks, so only fingerprints that share blocks are compared.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.common import read_table, saved, with_report
from wardflow.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """XXH64 of each run of `size` lower-case words, or of all words where there are fewer."""
    words = text.translate(_LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    runs = map(b" ".join, zip(*(words[i:] for i in range(size)))) if len(words) > size else [b" ".join(words)]
    return np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(SEED)), np.uint64)


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each group of hashes, the bits set in over half of them; zero for no hashes.

    Bits are added in byte lanes over blocks of at most 255 hashes, then over blocks.
    """
    out = np.zeros(len(counts), np.uint64)
    some = np.flatnonzero(counts)
    if not len(some):
        return out
    sizes = counts[some]
    begin = np.cumsum(sizes) - sizes
    blocks = -(-sizes // 255)
    first = np.cumsum(blocks) - blocks
    starts = np.repeat(begin, blocks) + 255 * (np.arange(blocks.sum()) - np.repeat(first, blocks))
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, starts).astype("<u8").view(np.uint8).reshape(-1, 8)
        held = np.add.reduceat(lanes.astype(np.int64), first, axis=0)
        most = (2 * held > sizes[:, None]).astype(np.uint64)
        for byte in range(8):
            out[some] |= most[:, byte] << np.uint64(8 * byte + bit)
    return out


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The fingerprint of each whole text as a signed long, beside the struct `row`; zero for null or no words."""
    def computed(columns: list[pa.Array]) -> list[pa.Array]:
        found = []
        for at in range(0, len(columns[0]), 256):
            texts = columns[0].slice(at, 256).cast(pa.binary()).to_pylist()
            hashes = [shingle_hashes(t or b"", shingle_words) for t in texts]
            found.append(majority_bits(np.concatenate(hashes), np.array([len(h) for h in hashes])))
        return [pa.array(np.concatenate(found).view(np.int64))]

    return with_report(docs, ["text"], carry, "fingerprint bigint", computed)


def _bits(value: int) -> int:
    """The 64 bits of a number as a signed long."""
    return value - (1 << 64) if value >= 1 << 63 else value


def block_keys(fingerprint: Column, max_bits: int) -> Column:
    """Keys of which two fingerprints at most `max_bits` apart share one or more.

    There are max_bits + 3 blocks; a close pair agrees in at least three, and each
    choice of three blocks gives a key.
    """
    edges = np.linspace(0, 64, max_bits + 4).round().astype(int)
    masks = [sum(1 << int(b) for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    return F.array(*(F.struct(F.lit(i).alias("blocks"), fingerprint.bitwiseAND(F.lit(_bits(sum(chosen)))).alias("bits"))
                     for i, chosen in enumerate(combinations(masks, 3))))


def _changed(fingerprint: Column, bits: int) -> list[Column]:
    """The fingerprint with each choice of at most `bits` bits turned over."""
    return [fingerprint.bitwiseXOR(F.lit(_bits(sum(1 << b for b in chosen))))
            for n in range(bits + 1) for chosen in combinations(range(64), n)]


def close_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between fingerprints at most `max_bits` apart, enough to connect every such pair.

    `distinct` has one row for each fingerprint. Those that share no block with
    another drop out. The rest are verified without listing the pairs of a block:
    two fingerprints are at most `max_bits` apart just if turning over half the
    allowed bits in each can make them equal, so both are tied to one of those
    that reach the same value. The work is in proportion to the fingerprints, also
    where thousands lie close together.
    """
    blocks = distinct.select("fingerprint", F.explode(block_keys(F.col("fingerprint"), max_bits)).alias("key"))
    shared = (blocks.groupBy("key").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
              .where("low <> high").select("key"))
    near = saved(blocks.join(shared, "key", "left_semi").select("fingerprint").distinct(), "near")
    less = max_bits // 2
    fingerprint = F.col("fingerprint")
    reached = near.select(fingerprint, F.explode(F.array(*_changed(fingerprint, max_bits - less))).alias("value"))
    own = F.when(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("value"))) <= less, F.col("fingerprint"))
    hubs = (reached.groupBy("value").agg(F.min(own).alias("hub"), F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
            .where("hub is not null and low <> high").select("value", "hub"))
    apart = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("hub")))
    return (reached.join(hubs, "value").where((F.col("fingerprint") != F.col("hub")) & (apart <= max_bits))
            .select(fingerprint.alias("a"), F.col("hub").alias("b")).distinct())


def near_duplicate_classes(marked: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(fingerprint, component, component_id) for each fingerprint of `marked` (doc_id, fingerprint).

    `component` is one fingerprint of all that are reachable over close ones,
    `component_id` the least doc_id among their documents.
    """
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    parts = connected_components(close_links(distinct.select("fingerprint"), max_bits))
    held = (distinct.join(parts, F.col("fingerprint") == F.col("node"), "left")
            .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    least = held.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return saved(held.join(least, "component").select("fingerprint", "component", "component_id"), "classes")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each document's fingerprint and its component: the least doc_id reachable over close fingerprints.

    Columns doc_id, fingerprint (long), component_id. Null texts and texts without
    words have fingerprint zero and are linked like others. Repeated rows come back
    as often as they are given; where a whole component has null ids, so is its id.
    """
    marked = saved(fingerprints(docs, shingle_words).select("row.doc_id", "fingerprint"), "fingerprints")
    classes = near_duplicate_classes(marked, max_bits).drop("component")
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents, with fingerprints as 16 hex digits."""
    found = near_duplicates(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each near-duplicate component, the one with the least doc_id, with all its columns.

    Where several rows have that id and the same fingerprint, one of them stays; a
    document without an id stays only where no document of its component has one.
    """
    doc_id = F.coalesce(F.col("row.doc_id"), F.lit(2**63 - 1))
    marked = saved(fingerprints(docs, shingle_words).select(doc_id.alias("doc_id"), "fingerprint"), "fingerprints")
    chosen = (marked.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
              .join(near_duplicate_classes(marked, max_bits), "fingerprint").groupBy("component")
              .agg(F.min(F.struct("doc_id", "fingerprint")).alias("kept")).select("kept.doc_id", "kept.fingerprint"))
    rows = fingerprints(docs, shingle_words, docs.columns).select(doc_id.alias("doc_id"), "fingerprint", "row")
    kept = rows.join(chosen, ["doc_id", "fingerprint"], "left_semi").dropDuplicates(["doc_id", "fingerprint"])
    return kept.select(*(F.col("row").getField(c).alias(c) for c in docs.columns))
