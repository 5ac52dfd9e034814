"""Repeated byte strings of the whole corpus, found by window minimizers.

Of each window of LENGTH bytes, the string of half that length with the least hash
is its anchor. Equal windows have equal anchors, so only windows whose anchor
recurs are looked at further: first all the text around an anchor at once, then,
where that differs, window by window. Codes come from prefix sums.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm import arrays
from wardflow.llm.common import read_table
from wardflow.llm.shards import Anchors, codes_of, each_shard, each_shard_with, expanded, find, parts, sharded, summed, table

LENGTH = 200
GRAM = LENGTH // 2

# What is known of a rank when it comes back to a shard.
WHOLE, OPEN, LEADS = 1, 2, 4


def _anchors(docs: pa.Table):
    for first, last, data, offsets in parts(docs):
        yield first, last, data, offsets, Anchors.of(arrays.byte_codes(data), offsets, LENGTH, GRAM)


def _shard(docs: pa.Table, n: int) -> np.ndarray:
    return np.full(n, docs["shard"][0].as_py() if len(docs) else 0)


def _joined(found: list[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    return [np.concatenate(x) for x in zip(*found)]


def _first_ranks(docs: pa.Table) -> pa.Table:
    """The shard's anchors: how often each occurs, and whether always in the same context."""
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
    for *_, anchors in _anchors(docs):
        found.append((anchors.code, anchors.contexts(LENGTH)))
    code, context = _joined(found)
    context = context.view(np.int64)
    code, n, low, high = summed(code, (np.add, np.ones(len(code), np.int64)), (np.minimum, context), (np.maximum, context))
    return table(code=code, shard=_shard(docs, len(code)), n=n, low=low, high=high)


def _context_ranks(docs: pa.Table, known: pa.Table) -> pa.Table:
    """The contexts of anchors that occur in several, and how often the shard has each."""
    several = np.sort(codes_of(known, "code")[known["state"].to_numpy() == OPEN])
    found = [np.zeros(0, np.uint64)]
    for *_, anchors in _anchors(docs):
        found.append(anchors.contexts(LENGTH)[find(anchors.code, several) >= 0])
    code = np.concatenate(found)
    code, n = summed(code, (np.add, np.ones(len(code), np.int64)))
    return table(code=code, shard=_shard(docs, len(code)), n=n)


def _window_ranks(docs: pa.Table, known: pa.Table) -> pa.Table:
    """All windows of the contexts that this shard speaks for, each context once."""
    leads = np.sort(codes_of(known, "code")[known["state"].to_numpy() & LEADS > 0])
    done = np.zeros(len(leads) + 1, bool)  # the last is for contexts of other shards
    found = [np.zeros(0, np.uint64)]
    for *_, anchors in _anchors(docs):
        which = find(anchors.contexts(LENGTH), leads)
        new, place = np.unique(which, return_index=True)
        place = place[(new >= 0) & ~done[new]]
        done[which[place]] = True
        chosen = np.zeros(len(which), bool)
        chosen[place] = True
        found.append(anchors.windows.codes(anchors.members(chosen)[0], LENGTH))
    code = np.concatenate(found)
    code, n = summed(code, (np.add, np.ones(len(code), np.int64)))
    return table(code=code, shard=_shard(docs, len(code)), n=n)


def _without(docs: pa.Table, known: pa.Table) -> pa.Table:
    """Removes all bytes in repeated windows."""
    level, codes = known["level"].to_numpy(), codes_of(known, "code")
    anchor_codes, contexts, windows = (np.sort(codes[level == i]) for i in range(3))
    n_bytes, n_removed, n_spans, kept = [], [], [], []
    for _, _, data, offsets, anchors in _anchors(docs):
        context = anchors.contexts(LENGTH)
        whole = (find(anchors.code, anchor_codes) >= 0) | (find(context, contexts) >= 0)
        at, _ = anchors.members(~whole) if len(windows) else (np.zeros(0, np.int64), None)
        at = at[find(anchors.windows.codes(at, LENGTH), windows) >= 0]
        cover = np.zeros(len(data) + 1, np.int64)
        np.add.at(cover, np.concatenate([anchors.first[whole], at]), 1)
        np.add.at(cover, np.concatenate([anchors.last[whole], at]) + LENGTH, -1)
        gone = np.cumsum(cover[:-1]) > 0
        for lo, hi in zip(offsets[:-1], offsets[1:]):
            own = gone[lo:hi]
            n_bytes.append(hi - lo)
            n_removed.append(int(own.sum()))
            n_spans.append(int(own[:1].sum() + (own[1:] & ~own[:-1]).sum()))
            kept.append(data[lo:hi][~own].tobytes())
    return pa.table({"doc_id": docs["doc_id"].cast(pa.int64()), "n_bytes": pa.array(n_bytes, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
                     "n_spans": pa.array(n_spans, pa.int64()), "kept": pa.array(kept, pa.binary()), "copies": docs["copies"]})


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and `kept`, the UTF-8 bytes outside repeated strings.

    A byte goes if a string of LENGTH bytes that covers it also begins anywhere else,
    in the same text or another; strings don't cross texts and are judged on the
    texts as given. n_spans counts maximal removed runs. Null and empty texts have no
    bytes. Repeated rows repeat each other, so texts of LENGTH bytes or more vanish from all.
    What is kept can begin or end within a character and so is binary.
    """
    shards, same = sharded(docs), Window.partitionBy("code")
    ranks = (each_shard(shards, _first_ranks, "code bigint, shard bigint, n bigint, low bigint, high bigint")
             .withColumn("n", F.sum("n").over(same)).where("n > 1")
             .withColumn("state", F.when(F.min("low").over(same) == F.max("high").over(same), WHOLE).otherwise(OPEN)).select("shard", "code", "state"))
    contexts = (each_shard_with(shards, ranks, _context_ranks, "code bigint, shard bigint, n bigint")
                .withColumn("state", F.when(F.sum("n").over(same) > 1, WHOLE).otherwise(0) + F.when(F.col("shard") == F.min("shard").over(same), LEADS).otherwise(0))
                .select("shard", "code", "state"))
    windows = (each_shard_with(shards, contexts, _window_ranks, "code bigint, shard bigint, n bigint")
               .withColumn("n", F.sum("n").over(same)).where("n > 1").select("shard", "code"))
    level = lambda rows, n: rows.select("shard", "code", F.lit(n).alias("level"))
    known = level(ranks.where(F.col("state") == WHOLE), 0).union(level(contexts.where(F.col("state").bitwiseAND(WHOLE) > 0), 1)).union(level(windows, 2))
    return expanded(each_shard_with(shards, known, _without, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, copies int"))


def document_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all documents without repeated strings, as counts and a digest."""
    found = remove_repeated_bytes(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
