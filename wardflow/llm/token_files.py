"""Token ids in files whose document boundaries are Elias-Fano encoded.

A token store is a Parquet dataset with one row for each block of whole documents:
the ids of all its documents in one little-endian array, and the ends of the
documents in that array. The ends rise, so each is kept as `low_bits` lower bits
in a packed array and its higher part as a gap in unary code: about 2 + log2(mean
length) bits for a document instead of 64. Samples of the unary code let a reader
find the i-th end without reading those before it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.arrays import pieces
from wardflow.llm.common import bound_batches, new_folder, read_table

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
# A block ends with the document that fills it.
BLOCK_IDS = 1 << 20
# Texts of about this size are encoded together.
PIECE_BYTES = 2 << 20
SAMPLE_EVERY = 64
# Latin letters that lower case and normal form leave single letters, with at most one closing mark.
_LINE_WORDS = 256
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"

_SCHEMA = ("shard bigint, block bigint, first_id bigint, n_ids bigint, id_bytes int, ids binary, doc_ids array<bigint>, "
           "low_bits int, low binary, high binary, samples binary")


@dataclass(frozen=True)
class EliasFano:
    """A rising sequence of numbers in near-minimal space."""

    count: int
    low_bits: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encodes rising non-negative numbers."""
        values = np.asarray(values, np.int64)
        n = len(values)
        low_bits = max(0, int((int(values[-1]) + 1) // n).bit_length() - 1) if n else 0
        places = (values >> low_bits) + np.arange(n)
        high = np.zeros((int(places[-1]) + 1 if n else 0), np.uint8)
        high[places] = 1
        low = (values[:, None] >> np.arange(low_bits)) & 1
        return cls(n, low_bits, np.packbits(low.astype(np.uint8), bitorder="little").tobytes(), np.packbits(high, bitorder="little").tobytes(),
                   places[::SAMPLE_EVERY].astype("<u4").tobytes())

    def select(self, i: int) -> int:
        """The i-th number, from the nearest sample before it."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        at = int(np.frombuffer(self.samples, "<u4", 1, 4 * (i // SAMPLE_EVERY))[0])
        left = i % SAMPLE_EVERY
        byte, held = at >> 3, self.high[at >> 3] >> (at & 7) << (at & 7)
        while left >= held.bit_count():
            left -= held.bit_count()
            byte += 1
            held = self.high[byte]
        for _ in range(left):
            held &= held - 1
        place = 8 * byte + (held & -held).bit_length() - 1
        bit = i * self.low_bits
        word = int.from_bytes(self.low[bit >> 3:(bit + self.low_bits + 7) >> 3], "little")
        return (place - i) << self.low_bits | word >> (bit & 7) & ((1 << self.low_bits) - 1)

    def values(self) -> np.ndarray:
        """All numbers."""
        places = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))[:self.count]
        out = (places - np.arange(self.count)) << self.low_bits
        if self.low_bits:
            bits = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little")[:self.count * self.low_bits]
            out |= bits.reshape(self.count, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return out


class WordEncoder:
    """Token ids of whole texts, each distinct word of a piece of texts encoded once.

    For vocabularies that mark the ends of words. These must be in lower case, with
    tokens that cross neither white space nor the border of letters and marks: a
    text's ids are then those of its words in turn. Texts of vocabularies without
    such marks are encoded as they are.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.id_bytes = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.id_type = np.dtype(f"<u{self.id_bytes}")
        self.word_end = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        if self.word_end:
            known = self.tokenizer.get_vocab()
            self.ends_word = np.zeros(max(known.values()) + 1, bool)
            self.ends_word[[i for token, i in known.items() if token.endswith(self.word_end)]] = True
            # Plain words are in normal form already, and need only be parted from their closing marks.
            self.plain = Tokenizer(self.tokenizer.model)
            self.plain.normalizer = normalizers.Sequence([])
            self.plain.pre_tokenizer = pre_tokenizers.Sequence(
                [pre_tokenizers.BertPreTokenizer(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; null has none."""
        texts = texts.fill_null("")
        if not self.word_end:
            ids, sizes = self._ids(self.tokenizer, texts.to_pylist())
            return np.split(ids, np.cumsum(sizes)[:-1])
        spoken = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = spoken.flatten().dictionary_encode()
        ids, sizes = self._word_ids(words.dictionary)
        which = words.indices.to_numpy()
        lengths = sizes[which]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        places = np.repeat((np.cumsum(sizes) - sizes)[which] - ends[:-1], lengths) + np.arange(ends[-1])
        last = np.cumsum(pc.list_value_length(spoken).to_numpy())
        return np.split(ids[places], ends[last[:-1]])

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in turn, and how many each word has."""
        plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(zero_copy_only=False)
        simple = words.filter(pa.array(plain))
        lines = [" ".join(simple.slice(i, _LINE_WORDS).to_pylist()).lower() for i in range(0, len(simple), _LINE_WORDS)]
        simple_ids = self._ids(self.plain, lines)[0]
        # A closing mark counts as a word of its own.
        spoken = 1 + pc.match_substring_regex(simple, "[.,]$").to_numpy(zero_copy_only=False)
        ends = np.flatnonzero(self.ends_word[simple_ids])[np.cumsum(spoken) - 1] + 1
        other_ids, other_sizes = self._ids(self.tokenizer, words.filter(pa.array(~plain)).to_pylist())
        sizes = np.zeros(len(words), np.int64)
        sizes[plain] = np.diff(ends, prepend=0)
        sizes[~plain] = other_sizes
        ids = np.empty(sizes.sum(), self.id_type)
        of_plain = np.repeat(plain, sizes)
        ids[of_plain] = simple_ids
        ids[~of_plain] = other_ids
        return ids, sizes

    def _ids(self, tokenizer, texts: list[str]) -> tuple[np.ndarray, list[int]]:
        """The ids of all texts in turn, and how many each has; few are held as Python numbers at a time."""
        ids, sizes = [np.zeros(0, self.id_type)], []
        for i in range(0, len(texts), 64):
            for found in tokenizer.encode_batch_fast(texts[i:i + 64], add_special_tokens=False):
                ids.append(np.array(found.ids, self.id_type))
                sizes.append(len(ids[-1]))
        return np.concatenate(ids), sizes


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID, block_ids: int = BLOCK_IDS) -> None:
    """Writes the ids of every whole text, each with `end_id` behind it, in ascending doc_id order.

    `docs` has doc_id and text. Null and empty texts are the end id alone. Null ids
    come first; rows with the same id follow each other in the order of a hash of
    their texts. An empty table makes a store without blocks.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(vocabulary)
        shard, block, first = TaskContext.get().partitionId(), 0, 0
        ids: list[np.ndarray] = []
        names: list[int | None] = []
        held = 0

        def packed() -> pa.RecordBatch:
            ends = EliasFano.of(np.cumsum([len(x) for x in ids]))
            row = (shard, block, first, held, encoder.id_bytes, np.concatenate(ids).tobytes(), names,
                   ends.low_bits, ends.low, ends.high, ends.samples)
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names=_NAMES)

        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy()
            for at, end in pieces(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), PIECE_BYTES):
                part = batch.slice(at, end - at)
                for name, found in zip(part.column(0).to_pylist(), encoder.encode(part.column(1))):
                    ids.append(np.append(found, found.dtype.type(end_id)))
                    names.append(name)
                    held += len(ids[-1])
                    if held >= block_ids:
                        yield packed()
                        block, first, ids, names, held = block + 1, first + held, [], [], 0
        if ids:
            yield packed()

    big, small, raw = pa.int64(), pa.int32(), pa.binary()
    types = (big, big, big, big, small, raw, pa.list_(big), small, raw, raw, raw)
    bound_batches(docs.sparkSession)
    ordered = docs.select("doc_id", "text").repartitionByRange(F.col("doc_id").asc_nulls_first())
    ordered = ordered.sortWithinPartitions(F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
    ordered.mapInArrow(blocks, _SCHEMA).write.option("compression", "zstd").parquet(path)


_NAMES = [field.split()[0] for field in _SCHEMA.split(", ")]


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    stored = spark.read.parquet(path)
    by_shard = stored.groupBy("shard").agg(F.sum("n_ids").alias("sum"))
    # One row for each file written, far fewer than the blocks.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_shard.select("shard", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("shard_start"))
    bits = stored.join(F.broadcast(starts), "shard")
    return bits.select(F.expr("shard_start + first_id").alias("start"), "id_bytes", "ids", "doc_ids", "low_bits", "low", "high", "samples").mapInArrow(
        _documents, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            start, names = row["start"].as_py(), row["doc_ids"].values
            ends = EliasFano(len(names), row["low_bits"].as_py(), *(row[c].as_py() for c in ("low", "high", "samples"))).values()
            begins = np.concatenate([[0], ends[:-1]])
            ids = np.frombuffer(row["ids"].as_buffer(), f"<u{row['id_bytes'].as_py()}").astype("<u4")
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(begins, ends)]
            yield pa.RecordBatch.from_arrays([names, pa.array(begins + start), pa.array(ends - begins), pa.array(sums, pa.int64())],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])


def tokenizer_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def stored_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Writes a token store of the documents to the shared folder and reads it back."""
    path = new_folder(docs.sparkSession, "tokens")
    write_tokens(docs, path, vocabulary or tokenizer_path())
    return read_tokens(docs.sparkSession, path)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token store of all documents, as read back."""
    return stored_tokens(read_table(spark, tables_dir, "documents"))
