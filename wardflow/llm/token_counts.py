"""Token counts of texts of any length.

Byte-level vocabularies split a text from left to right before they merge bytes, and
each split depends only on what follows. Two encodings of overlapping chunks that
both split at the same place therefore agree from there on. Huge texts are encoded
in such chunks and counted up to a common split in each overlap, so that memory
follows the chunk and not the text. Shorter texts are cut where a split is certain,
before a space behind a visible letter or mark, and each distinct word is encoded once.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.arrays import pieces, text_bytes
from wardflow.llm.common import read_table, with_report

VOCABULARY = "byte_bpe_50k.json"
LIMIT = 512
# Texts of more characters are encoded in chunks of this size.
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 8
PIECE_BYTES = 4 << 20
_LINE_WORDS = 256


@dataclass
class Chunk:
    """An encoded part of a text: where its words begin, and how many of its tokens stand before each."""

    end: int
    starts: np.ndarray
    before: np.ndarray
    tokens: int

    def count(self, start: int, end: int | None = None) -> int:
        """Tokens between two word starts, or from one to the end."""
        last = self.tokens if end is None else self.before[np.searchsorted(self.starts, end)]
        return int(last - self.before[np.searchsorted(self.starts, start)])


class TokenCounter:
    """Counts tokens as the whole text's encoding has them, without begin or end tokens.

    Special strings within a text count as their token. Vocabularies that change
    texts before splitting, split by other rules, or have added tokens that take in
    white space or can overlap each other have no certain splits; their texts are
    encoded whole.
    """

    def __init__(self, vocabulary: str, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS):
        from tokenizers import Tokenizer, pre_tokenizers, processors

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap = chunk_chars, overlap_chars
        added = list(self.tokenizer.get_added_tokens_decoder().values())
        words = [a.content for a in added]
        apart = not any(a[i:] == b[:len(a) - i] for a in words for b in words for i in range(1, len(a)))
        plain = all(not (a.lstrip or a.rstrip or a.single_word) and not any(c.isspace() for c in a.content) for a in added)
        splitter = self.tokenizer.pre_tokenizer
        self.splits = (apart and plain and self.tokenizer.normalizer is None and isinstance(splitter, pre_tokenizers.ByteLevel)
                       and splitter.use_regex and not splitter.add_prefix_space)
        if self.splits:
            self.tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
        # A chunk's end can change how the last few characters before it are split.
        self.guard = 4 + max(map(len, words), default=0)
        known = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(known.values()) + 1, bool)
        self.spaced[[i for token, i in known.items() if token.startswith("Ġ")]] = True

    def counts(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text; null has none."""
        texts = texts.cast(pa.large_string())
        if not self.splits:
            return self._lengths(texts.fill_null("").to_pylist())
        data, offsets = text_bytes(texts)
        out = np.zeros(len(texts), np.int64)
        for first, last in pieces(offsets, PIECE_BYTES):
            if last == first + 1 and offsets[last] - offsets[first] > self.chunk:
                out[first] = self.count_long(bytes(data[offsets[first]:offsets[last]]).decode())
                continue
            long = np.flatnonzero(np.diff(offsets[first:last + 1]) > self.chunk) + first
            for i in long:
                out[i] = self.count_long(bytes(data[offsets[i]:offsets[i + 1]]).decode())
            runs = np.concatenate([[first - 1], long, [last]])
            for begin, end in zip(runs[:-1] + 1, runs[1:]):
                out[begin:end] = self._by_words(data[offsets[begin]:offsets[end]], offsets[begin:end + 1] - offsets[begin])
        return out

    def count_long(self, text: str) -> int:
        """Tokens of one text, encoded in overlapping chunks that are spliced at common splits."""
        done, total = 0, 0  # tokens of text[:done] are counted
        left = self._chunk(text, 0, self.chunk)
        while left.end < len(text):
            overlap = self.overlap
            while True:
                first = max(done, left.end - overlap)
                right = self._chunk(text, first, left.end + max(self.chunk, overlap))
                sure = left.starts[(left.starts >= first) & (left.starts <= left.end - self.guard)]
                common = np.intersect1d(sure, right.starts, assume_unique=True)
                # Back at the last splice, the wider chunk takes the place of the left one.
                if len(common) or first == done:
                    break
                overlap *= 4
            splice = int(common[-1]) if len(common) else done
            total += left.count(done, splice)
            left, done = right, splice
        return total + left.count(done) if text else 0

    def _chunk(self, text: str, first: int, last: int) -> Chunk:
        found = self.tokenizer.encode(text[first:last], add_special_tokens=False)
        words = np.array(found.word_ids, np.int64)
        new = np.flatnonzero(np.diff(words, prepend=-1))
        starts = np.array([x[0] for x in found.offsets], np.int64)[new] + first
        return Chunk(min(last, len(text)), starts, new, len(words))

    def _by_words(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each text, from those of the distinct words of all."""
        if not len(data):
            return np.zeros(len(offsets) - 1, np.int64)
        cuts = np.flatnonzero((data[1:] == 32) & (data[:-1] > 32) & (data[:-1] < 127)) + 1
        starts = np.union1d(cuts, offsets)
        words = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(np.ascontiguousarray(data))])
        words = words.dictionary_encode()
        sizes = self._word_sizes(words.dictionary)[words.indices.to_numpy()]
        before = np.concatenate([[0], np.cumsum(sizes)])
        return np.diff(before[np.searchsorted(starts, offsets)])

    def _word_sizes(self, words: pa.Array) -> np.ndarray:
        """Tokens of each word.

        Words with one space, in front, and a visible end are encoded in lines: only their first tokens begin with a space.
        """
        data, offsets = text_bytes(words)
        spaces = np.concatenate([[0], np.cumsum(data == 32)])
        end = data[offsets[1:] - 1]
        simple = (np.diff(spaces[offsets]) == 1) & (data[offsets[:-1]] == 32) & (end > 32) & (end < 127)
        words = words.cast(pa.large_string())
        sizes = np.zeros(len(words), np.int64)
        sizes[~simple] = self._lengths(words.filter(pa.array(~simple)).to_pylist())
        lined = words.filter(pa.array(simple)).to_pylist()
        lines = ["".join(lined[i:i + _LINE_WORDS]) for i in range(0, len(lined), _LINE_WORDS)]
        ids = [np.zeros(0, np.int64)]
        for i in range(0, len(lines), 64):
            ids += [np.array(x.ids) for x in self.tokenizer.encode_batch_fast(lines[i:i + 64], add_special_tokens=False)]
        ids = np.concatenate(ids)
        sizes[simple] = np.diff(np.append(np.flatnonzero(self.spaced[ids]), len(ids)))
        return sizes

    def _lengths(self, texts: list[str]) -> np.ndarray:
        out = [len(x) for i in range(0, len(texts), 64) for x in self.tokenizer.encode_batch_fast(texts[i:i + 64], add_special_tokens=False)]
        return np.array(out, np.int64)


def vocabulary_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def count_tokens(docs: DataFrame, carry: list[str], vocabulary: str | None = None, limit: int = LIMIT) -> DataFrame:
    """n_bytes, n_tokens and over_limit (more tokens than `limit`), beside the struct `row` of the carried columns.

    Every row of `docs` gives one row. Null and empty texts have no bytes and no
    tokens; repeated rows count alike. A task holds the texts of one Arrow batch and
    the encoding of one chunk.
    """
    vocabulary, held = vocabulary or vocabulary_path(), []

    def counted(columns: list[pa.Array]) -> list[pa.Array]:
        if not held:
            held.append(TokenCounter(vocabulary))
        _, offsets = text_bytes(columns[0])
        return [pa.array(np.diff(offsets)), pa.array(held[0].counts(columns[0]))]

    return with_report(docs, ["text"], carry, "n_bytes bigint, n_tokens bigint", counted).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it passes the limit of a training sequence."""
    return count_tokens(read_table(spark, tables_dir, "documents"), ["doc_id"]).select("row.doc_id", "n_bytes", "n_tokens", "over_limit")
