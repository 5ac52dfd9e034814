"""Runs of repeated words, such as stuck headers or looping generated text.

A run of period q holds equal words q apart. Every run that is long for its period
crosses a point of a grid whose steps grow with the period, so few places are tried:
about n log n over all periods. How far a run reaches from there is a question of
longest common extensions. For these only the suffixes at the places of a difference
cover are sorted: any two places have such places at the same small distance, so a
few words are compared directly and the rest is a range minimum over the sorted ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.arrays import pieces, text_bytes, word_table, words
from wardflow.llm.common import with_report

LEAST_WORDS = 6
LEAST_PERIODS = 4
PIECE_BYTES = 1 << 20
# Every distance modulo 13 is a difference of two of these.
MODULUS, COVER = 13, np.array([0, 1, 3, 9])
_HITS = 1 << 17
_WORDS = word_table(b" \t\n\v\f\r", lower=False)


class Extensions:
    """Longest common extensions to the right of any two places of a sequence.

    `symbols` are whole numbers from 0; its last one occurs nowhere else.
    """

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.symbols = np.concatenate([symbols.astype(np.int64), np.full(MODULUS, -1)])
        in_cover = np.full(MODULUS, -1)
        in_cover[COVER] = np.arange(len(COVER))
        # The sample at place i stands at (i // MODULUS) * len(COVER) + in_cover[i % MODULUS].
        self.in_cover = in_cover
        self.shift = np.array([next(c for c in COVER if in_cover[(c + d) % MODULUS] >= 0) for d in range(MODULUS)])
        places = (np.arange(0, n, MODULUS)[:, None] + COVER).ravel()
        places = places[places < n]
        # Ranks by the first MODULUS symbols, then by twice as many, until no two samples are alike.
        ranks, step = [self._first_ranks(places)], len(COVER)
        while ranks[-1].max() + 1 < len(places):
            now = ranks[-1]
            later = np.full(len(now), -1)
            later[:-step] = now[step:]
            ranks.append(np.unique(now * (len(now) + 1) + later + 1, return_inverse=True)[1])
            step *= 2
        self.rank = ranks[-1]
        order = np.argsort(self.rank)
        self.table = [self._neighbour_extensions(order[:-1], order[1:], ranks, places)]
        while 2 << len(self.table) - 1 <= len(self.table[0]):
            last, half = self.table[-1], 1 << len(self.table) - 1
            self.table.append(np.minimum(last[:-half], last[half:]))

    def _first_ranks(self, places: np.ndarray) -> np.ndarray:
        """The order of the samples by their first MODULUS symbols."""
        base = int(self.symbols.max()) + 2
        per_key = max(1, int(62 // np.log2(base)))
        keys = []
        for at in range(0, MODULUS, per_key):
            key = np.zeros(len(places), np.int64)
            for i in range(at, min(at + per_key, MODULUS)):
                key = key * base + self.symbols[places + i] + 1
            keys.append(key)
        order = np.lexsort(keys[::-1])
        new = np.zeros(len(order), bool)
        for key in keys:
            new[1:] |= key[order[1:]] != key[order[:-1]]
        ranks = np.empty(len(order), np.int64)
        ranks[order] = np.cumsum(new)
        return ranks

    def _neighbour_extensions(self, a: np.ndarray, b: np.ndarray, ranks: list[np.ndarray], places: np.ndarray) -> np.ndarray:
        """The common extension of samples that follow each other in order: whole blocks by their ranks, then single symbols."""
        out, a, b = np.zeros(len(a), np.int64), a.copy(), b.copy()
        for level in range(len(ranks) - 1, -1, -1):
            same = ranks[level][a] == ranks[level][b]
            out += same * (MODULUS << level)
            a += same * (len(COVER) << level)
            b += same * (len(COVER) << level)
        return out + self._compared(places[a], places[b])

    def _compared(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Equal symbols from i and j on, up to MODULUS."""
        out, active = np.zeros(len(i), np.int64), np.arange(len(i))
        for step in range(MODULUS):
            active = active[self.symbols[i[active] + step] == self.symbols[j[active] + step]]
            out[active] += 1
        return out

    def of(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many symbols from i on equal those from j on, for different places i and j."""
        out = self._compared(i, j)
        shift = (self.shift[(j - i) % MODULUS] - i) % MODULUS
        open_ = np.flatnonzero(out == MODULUS)
        at = [(x + shift)[open_] for x in (i, j)]
        first, last = np.sort([self.rank[x // MODULUS * len(COVER) + self.in_cover[x % MODULUS]] for x in at], axis=0)
        level = np.frexp((last - first).astype(np.float64))[1] - 1
        least = np.zeros(len(first), np.int64)
        for k in np.unique(level):
            some, held = level == k, self.table[k]
            least[some] = np.minimum(held[first[some]], held[last[some] - (1 << k)])
        out[open_] = shift[open_] + least
        return out


def find_runs(codes: np.ndarray, before: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """All runs of some texts as rows of text, start, length and period, in this order.

    `codes` are the words of all texts, and `before` the words before each text. Starts count from the text's first word.
    """
    n_texts, none = len(before) - 1, np.zeros((0, 4), np.int64)
    longest = int(np.diff(before).max(initial=0))
    if longest < least_words:
        return none
    _, known = np.unique(codes, return_inverse=True)
    # A mark of its own stands before, between and behind the texts.
    marks = before + np.arange(n_texts + 1)
    symbols = np.empty(len(codes) + n_texts + 1, np.int64)
    own = np.ones(len(symbols), bool)
    own[marks] = False
    symbols[own] = known
    symbols[marks] = len(codes) + np.arange(n_texts + 1)

    n, ahead, behind, found, hits, held = len(symbols), None, None, none[:, :3], [], 0
    for period in range(1, longest // least_periods + 1):
        step = period * (least_periods - 1)
        at = np.flatnonzero(symbols[:n - period:step] == symbols[period::step]) * step
        if len(at):
            hits.append((at, np.full(len(at), period)))
            held += len(at)
        if hits and (held >= _HITS or period == longest // least_periods):
            if ahead is None:
                ahead, behind = Extensions(symbols), Extensions(symbols[::-1])
            i, q = (np.concatenate(x) for x in zip(*hits))
            start = i - behind.of(n - i - q, n - i)
            length = i + q + ahead.of(i, i + q) - start
            keep = length >= np.maximum(least_words, least_periods * q)
            found = np.concatenate([found, np.stack([start, length, q], 1)[keep]])
            # The same stretch under a multiple of its period comes later in this order.
            found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
            found = found[np.append(True, (found[1:, :2] != found[:-1, :2]).any(1))] if len(found) else found
            hits, held = [], 0
    text = np.searchsorted(marks, found[:, 0], "right") - 1
    runs = np.column_stack([text, found[:, 0] - marks[text] - 1, found[:, 1:]])
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


_REPORT = "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


def collapse_runs(docs: DataFrame, carry: list[str], least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """Each text's runs of repeated words, and the text with each run cut to its first period.

    Returns n_words, `runs` (start, length and period in words, by start and period)
    and `collapsed`, the kept words joined by single spaces, beside the struct `row`
    of the carried columns. Words stand between ASCII white space. A run has at least
    `least_words` words and `least_periods` times its smallest period, and can't be
    extended. Null and empty texts have no words; repeated rows are judged alike. One
    task holds a whole text, with some 200 bytes for each of its words.
    """
    def report(columns: list[pa.Array]) -> list[pa.Array]:
        data, offsets = text_bytes(columns[0])
        n_words, collapsed, runs, counts = [], [], [np.zeros((0, 4), np.int64)], [np.zeros(1, np.int64)]
        for first, last in pieces(offsets, PIECE_BYTES):
            part, bounds = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
            codes, _, _, before = words(part, bounds, _WORDS)
            found = find_runs(codes, before, least_words, least_periods)
            cover = np.zeros(len(codes) + 1, np.int64)
            begin = before[found[:, 0]] + found[:, 1]
            np.add.at(cover, begin + found[:, 3], 1)
            np.add.at(cover, begin + found[:, 2], -1)
            kept = np.cumsum(cover[:-1]) == 0
            repeated = np.bincount(found[:, 0], minlength=last - first)
            raw = part.tobytes()
            for i in range(last - first):
                said = raw[bounds[i]:bounds[i + 1]].split()
                if repeated[i]:
                    said = [w for w, k in zip(said, kept[before[i]:before[i + 1]].tolist()) if k]
                collapsed.append(b" ".join(said).decode())
            n_words.append(np.diff(before))
            runs.append(found)
            counts.append(repeated)
        runs = np.concatenate(runs)
        values = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)], names=["start", "length", "period"])
        ends = np.cumsum(np.concatenate(counts)).astype(np.int32)
        return [pa.array(np.concatenate(n_words)), pa.ListArray.from_arrays(pa.array(ends), values), pa.array(collapsed, pa.string())]

    return with_report(docs, ["text"], carry, _REPORT, report)


def repetition_report(docs: DataFrame) -> DataFrame:
    """For each document its number of runs, the run with most periods, and digests of all runs and of the collapsed text.

    `docs` has doc_id and text. Of runs with equally many periods the first one is
    reported, then the one with the smaller period; without runs its columns are null.
    """
    more = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    nothing = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    best = F.aggregate("runs", nothing, lambda best, run: F.when(more(best, run), run).otherwise(best))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))), "")
    found = collapse_runs(docs, ["doc_id"]).withColumn("best", best)
    return found.select(
        "row.doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
