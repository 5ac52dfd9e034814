"""Passages repeated from earlier documents, located by Aho-Corasick automata.

Recurring passages are confirmed first: windows of words that occur in more than
one document, each with its first document. Every shard of documents then compiles
an automaton of the confirmed windows that it holds, and streams all its documents
through it to locate each occurrence.
"""

from __future__ import annotations

from math import isqrt

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm import arrays
from wardflow.llm.common import read_table
from wardflow.llm.shards import Anchors, codes_of, each_shard, each_shard_with, expanded, find, ids, parts, sharded, summed, table

WINDOW = 13
GRAM = 4
_FIRST_LETTER = 256
_WORDS = arrays.word_table(b" \t\n\v\f\r", lower=False)


def _anchors(docs: pa.Table):
    """For each run of a shard's texts: the first text, words before each, word codes, and anchors."""
    for first, last, data, offsets in parts(docs):
        codes, _, _, before = arrays.words(data, offsets, _WORDS)
        yield first, before, codes, Anchors.of(codes, before, WINDOW, GRAM)


def _owner(before: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.searchsorted(before, at, "right") - 1


def _shard_anchors(docs: pa.Table) -> pa.Table:
    """Each anchor of a shard once, and whether several of its documents have it."""
    code, low, high = _spread(docs, lambda anchors: (anchors.code, anchors.first))
    return table(code=code, shard=_shard(docs, len(code)), several=(low < high).astype(np.int64))


def _shard_windows(docs: pa.Table, known: pa.Table) -> pa.Table:
    """Each window whose anchor recurs once, with its first document in the shard, and whether several have it."""
    recurring = np.sort(codes_of(known, "code"))

    def chosen(anchors: Anchors) -> tuple[np.ndarray, np.ndarray]:
        at, _ = anchors.members(find(anchors.code, recurring) >= 0)
        return anchors.windows.codes(at, WINDOW), at

    code, low, high = _spread(docs, chosen)
    return table(code=code, shard=_shard(docs, len(code)), low=low, several=(low < high).astype(np.int64))


def _shard(docs: pa.Table, n: int) -> np.ndarray:
    return np.full(n, docs["shard"][0].as_py() if len(docs) else 0)


def _spread(docs: pa.Table, codes_and_places) -> list[np.ndarray]:
    """Distinct codes, with the least and the greatest id of the documents that have them."""
    names, found = ids(docs), [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for first, before, _, anchors in _anchors(docs):
        code, at = codes_and_places(anchors)
        found.append((code, names[first + _owner(before, at)]))
    code, name = (np.concatenate(x) for x in zip(*found))
    return summed(code, (np.minimum, name), (np.maximum, name))


def _spelled(numbers: np.ndarray, greatest: int) -> str:
    """Word numbers up to `greatest` as two letters each, with a set of letters for either place.

    Few letters keep the automaton's nodes small, and no phrase can be found to begin within a word.
    """
    base = isqrt(greatest) + 1
    letters = np.stack([numbers // base, base + numbers % base], 1) + _FIRST_LETTER
    return letters.astype("<u4").tobytes().decode("utf-32-le")


def _automaton(docs: pa.Table, known: pa.Table):
    """The automaton of the shard's confirmed windows, each one's first id, and the codes of their words."""
    order = np.argsort(codes_of(known, "code"))
    confirmed, here = codes_of(known, "code")[order], known["here"].to_numpy()[order]
    names, automaton = ids(docs), ahocorasick.Automaton(ahocorasick.STORE_INTS)
    # Where the first document lies in another shard, all occurrences here are later ones.
    firsts = np.where(here > 0, np.iinfo(np.int64).max, np.iinfo(np.int64).min)
    compiled, found = np.zeros(len(confirmed), bool), []
    for first, before, codes, anchors in _anchors(docs) if len(confirmed) else ():
        at, _ = anchors.members(np.ones(len(anchors.first), bool))
        which = find(anchors.windows.codes(at, WINDOW), confirmed)
        at, which = at[which >= 0], which[which >= 0]
        np.minimum.at(firsts, which, names[first + _owner(before, at)])
        new, place = np.unique(which, return_index=True)
        place = at[place[~compiled[new]]]
        new = new[~compiled[new]]
        compiled[new] = True
        found.append((new, codes[place[:, None] + np.arange(WINDOW)]))
    letters = np.unique(np.concatenate([x[1].ravel() for x in found])) if found else np.zeros(0, np.uint64)
    for new, said in found:
        phrases = _spelled(np.searchsorted(letters, said).ravel(), len(letters))
        for i, pattern in enumerate(new.tolist()):
            automaton.add_word(phrases[2 * WINDOW * i:2 * WINDOW * (i + 1)], pattern)
    if len(automaton):
        automaton.make_automaton()
    return automaton, firsts, letters


def _located(docs: pa.Table, known: pa.Table) -> pa.Table:
    """Streams all documents of a shard through its automaton and removes what it finds in later documents."""
    automaton, firsts, letters = _automaton(docs, known)
    names, texts = ids(docs), docs["text"].combine_chunks().cast(pa.large_binary())
    n_words, n_removed, kept = [], [], []
    for first, last, data, offsets in parts(docs):
        codes, _, _, before = arrays.words(data, offsets, _WORDS)
        spoken = find(codes, letters)
        spoken[spoken < 0] = len(letters)  # a word of no phrase
        spoken = _spelled(spoken, len(letters))
        for i in range(last - first):
            words = (texts[first + i].as_py() or b"").split()
            left = words
            if len(letters) and len(words) >= WINDOW:
                hits = np.array(list(automaton.iter(spoken[2 * before[i]:2 * before[i + 1]])), np.int64).reshape(-1, 2)
                ends = hits[firsts[hits[:, 1]] < names[first + i], 0] // 2
                if len(ends):
                    cover = np.zeros(len(words) + 1, np.int64)
                    cover[ends + 1 - WINDOW] += 1
                    cover[ends + 1] -= 1
                    left = [w for w, c in zip(words, np.cumsum(cover).tolist()) if not c]
            n_words.append(len(words))
            n_removed.append(len(words) - len(left))
            kept.append(b" ".join(left).decode())
    return pa.table({"doc_id": docs["doc_id"].cast(pa.int64()), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
                     "kept": pa.array(kept, pa.string()), "copies": docs["copies"]})


def remove_repeated_phrases(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and `kept`, the text without phrases of earlier documents.

    Words stand between ASCII white space. A word goes if it lies in WINDOW
    consecutive words that also occur in a document with a smaller id, judged on
    the texts as given; kept words are joined by single spaces. Null and empty
    texts have no words. Rows with the same id don't count as earlier than each
    other, and a missing id counts as the largest.
    """
    shards, same = sharded(docs), Window.partitionBy("code")
    anchors = (each_shard(shards, _shard_anchors, "code bigint, shard bigint, several bigint")
               .withColumn("shards", F.count("*").over(same)).where("shards > 1 or several > 0").select("shard", "code"))
    windows = (each_shard_with(shards, anchors, _shard_windows, "code bigint, shard bigint, low bigint, several bigint")
               .withColumn("here", (F.col("low") == F.min("low").over(same)).cast("bigint"))
               .where("here = 0 or several > 0").select("shard", "code", "here"))
    return expanded(each_shard_with(shards, windows, _located, "doc_id bigint, n_words bigint, n_removed bigint, kept string, copies int"))


def document_repeated_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all documents without phrases of earlier ones, as counts and a digest."""
    found = remove_repeated_phrases(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
