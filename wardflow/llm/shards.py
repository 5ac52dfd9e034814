"""Documents dealt to shards, and windows that recur across them.

Comparing every window of every text with all others would shuffle many times the
corpus. Instead each window is known by its anchor, the run of K symbols in it
with the least hash. Equal windows have equal anchors, so only windows whose
anchor recurs are looked at further. A shard sends each anchor or window once,
however often it holds it: a passage of a third of all documents makes no more
rows than there are shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm import arrays
from wardflow.llm.common import saved

# Text bytes of a shard; it grows with the corpus between these, towards a fixed number of shards.
LEAST_BYTES, MOST_BYTES, SHARDS = 1 << 20, 1 << 25, 4096
# Identical rows that one row stands for at most.
COPIES = 64


def sharded(docs: DataFrame) -> DataFrame:
    """doc_id, text and `copies` with a shard number that spreads documents, copies included.

    Each row stands for `copies` identical ones, and `expanded` makes them rows again.
    Identical rows come as two rows at least, so that they still repeat each other.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + total // min(MOST_BYTES, max(LEAST_BYTES, total // SHARDS))
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("mark"))
    repeated = saved(docs.groupBy("mark").count().where("count > 1").select("mark"), "repeated")
    rows = docs.select("doc_id", "text", F.lit(1).alias("copies"), F.lit(0).alias("nth"))
    if not repeated.isEmpty():
        n, among = F.col("n"), F.greatest(F.least("n", F.lit(2)), F.ceil(F.col("n") / COPIES)).cast("int")
        groups = docs.join(repeated, "mark", "left_semi").groupBy("doc_id", "text").agg(F.count("*").alias("n")).withColumn("among", among)
        groups = groups.withColumn("nth", F.explode(F.sequence(F.lit(0), F.col("among") - 1)))
        share = F.floor((n + F.col("among") - 1 - F.col("nth")) / F.col("among")).cast("int")
        rows = (docs.join(repeated, "mark", "left_anti").select("doc_id", "text", F.lit(1).alias("copies"), F.lit(0).alias("nth"))
                .unionByName(groups.select("doc_id", "text", share.alias("copies"), "nth")))
    return rows.select("doc_id", "text", "copies", F.pmod(F.xxhash64("doc_id", "text", "nth"), F.lit(shards)).alias("shard"))


def expanded(found: DataFrame) -> DataFrame:
    """Each row as often as its `copies` says, without that column."""
    return found.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).drop("copy", "copies")


def each_shard(shards: DataFrame, run: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """`run` over the documents of each shard."""
    return shards.groupBy("shard").applyInArrow(run, schema)


def each_shard_with(shards: DataFrame, known: DataFrame, run: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """`run` over the documents of each shard and the rows of `known` for it.

    Spark reuses the shuffled documents for all such steps of a query.
    """
    return shards.groupBy("shard").cogroup(known.groupBy("shard")).applyInArrow(run, schema)


def ids(table: pa.Table) -> np.ndarray:
    """The documents' ids; a missing id counts as the largest."""
    return table["doc_id"].combine_chunks().cast(pa.int64()).fill_null(2**63 - 1).to_numpy(zero_copy_only=False)


class Windows:
    """Codes of all windows of some symbols, from prefix sums."""

    def __init__(self, codes: np.ndarray):
        power, self.inverse = arrays.powers(len(codes) + 1)
        self.total = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * power[:-1], out=self.total[1:])

    def codes(self, at: np.ndarray | slice, length: int) -> np.ndarray:
        """Codes of the windows of `length` symbols that begin at the places `at`."""
        if isinstance(at, slice):
            return arrays.mixed((self.total[length:] - self.total[:-length]) * self.inverse[:-length])
        return arrays.mixed((self.total[at + length] - self.total[at]) * self.inverse[at])


@dataclass
class Anchors:
    """Maximal runs of windows with one anchor: first and last window, the anchor's code and place."""

    windows: Windows
    first: np.ndarray
    last: np.ndarray
    code: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray, before: np.ndarray, length: int, gram: int) -> Anchors:
        """The anchors of all windows that lie in one text; `before`: symbols before each text."""
        windows = Windows(codes)
        at = np.flatnonzero(arrays.whole_windows(before, length))
        if not len(at):
            none = np.zeros(0, np.int64)
            return cls(windows, none, none, none.astype(np.uint64), none)
        grams = windows.codes(slice(None), gram)
        least = arrays.lowest(grams, length - gram + 1)[at]
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) > 1) | (np.diff(least) != 0)
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], len(at)) - 1
        return cls(windows, at[begin], at[end], grams[least[begin]], least[begin])

    def contexts(self, length: int) -> np.ndarray:
        """A code for all the text that the windows of each anchor cover, and the anchor's place in it."""
        shape = ((self.last - self.first) << 20 | (self.place - self.first)).astype(np.uint64)
        return arrays.joined(arrays.joined(self.windows.codes(self.first, length), self.windows.codes(self.last, length)), shape)

    def members(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All windows of the chosen anchors, and the anchor of each."""
        counts = (self.last - self.first + 1)[chosen]
        which = np.repeat(np.flatnonzero(chosen), counts)
        return self.first[which] + np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts), which


def summed(keys: np.ndarray, *columns: tuple[np.ufunc, np.ndarray]) -> list[np.ndarray]:
    """Distinct keys, and each column reduced over the rows of a key."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return [keys[first], *(f.reduceat(x[order], first) if len(keys) else x[:0] for f, x in columns)]


def find(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The place of each value in the sorted array `known`, or -1."""
    if not len(known):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[at] == values, at, -1)


def table(**columns: np.ndarray) -> pa.Table:
    """An Arrow table of longs; unsigned codes keep their bits."""
    return pa.table({k: pa.array(v.view(np.int64) if v.dtype == np.uint64 else v.astype(np.int64)) for k, v in columns.items()})


def codes_of(known: pa.Table, name: str) -> np.ndarray:
    """A column of codes as they were before `table`."""
    return known[name].to_numpy().astype(np.int64).view(np.uint64)


def parts(texts: pa.Table) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of a shard's texts: first, last, their bytes and offsets."""
    data, offsets = arrays.text_bytes(texts["text"].combine_chunks())
    for first, last in arrays.pieces(offsets):
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
