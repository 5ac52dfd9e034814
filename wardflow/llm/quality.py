"""Text quality by a factorisation machine.

A text becomes a vector x of hashed word counts, structure statistics and its
length metadata. Beside a weight for each entry the model has a short factor
vector for each, and the product of two factor vectors weighs their pair:

    logit = b + sum_i w_i x_i + 1/2 sum_f ((sum_i v_if x_i)^2 - sum_i v_if^2 x_i^2)

The right-hand form needs time in proportion to the entries, not to their pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import arrays
from wardflow.llm.common import read_table, with_report

WORD_BUCKETS = 1024
FACTORS = 8
# The most labelled documents that a model is fitted on. They go to the driver as
# vectors of some 4 kB each; which ones is decided by a hash of their ids.
SAMPLE_ROWS = 8_000
ACCEPT_SCORE = 0.3

_WORDS = arrays.word_table(b" \t\n\v\f\r", lower=True)
# Byte classes whose shares describe a text: white space, line breaks, digits, upper case, lower case, sentence marks, other marks, non-ASCII.
_CLASSES = np.select(
    [np.isin(np.arange(256), list(b"\n\r")), np.isin(np.arange(256), list(b" \t\v\f")), np.isin(np.arange(256), list(b"0123456789")),
     (np.arange(256) >= 65) & (np.arange(256) <= 90), (np.arange(256) >= 97) & (np.arange(256) <= 122),
     np.isin(np.arange(256), list(b".,;:?'\"()-")), np.arange(256) < 128], range(7), 7).astype(np.uint8)
SIZE = WORD_BUCKETS + 8 + 5


@dataclass(frozen=True)
class FactorisationMachine:
    """bias, one weight and one factor vector for each entry of x."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probabilities of good quality."""
        return 1 / (1 + np.exp(-np.clip(self.logits(x), -30, 30)))

    def logits(self, x: np.ndarray) -> np.ndarray:
        pairs = ((x @ self.factors) ** 2).sum(1) - (x**2) @ (self.factors**2).sum(1)
        return self.bias + x @ self.weights + 0.5 * pairs


def vectors(texts: pa.Array, n_chars: pa.Array) -> np.ndarray:
    """One row x for each text. An empty or null text has zeros but for its metadata."""
    data, offsets = arrays.text_bytes(texts)
    n = len(texts)
    out = np.zeros((n, SIZE), np.float32)
    for first, last in arrays.pieces(offsets):
        at, rows = offsets[first:last + 1] - offsets[first], last - first
        part = data[offsets[first]:offsets[last]]
        codes, start, end, before = arrays.words(part, at, _WORDS)
        counts = np.diff(before)
        owner = np.repeat(np.arange(rows), counts)
        buckets = (codes >> np.uint64(54)).astype(np.int64)
        held = np.bincount(owner * WORD_BUCKETS + buckets, minlength=rows * WORD_BUCKETS).reshape(rows, WORD_BUCKETS)
        x = out[first:last]
        x[:, :WORD_BUCKETS] = np.log1p(held)
        x[:, :WORD_BUCKETS] /= np.maximum(np.linalg.norm(x[:, :WORD_BUCKETS], axis=1, keepdims=True), 1e-6)
        sizes = np.maximum(np.diff(at), 1)
        kinds = np.repeat(np.arange(rows), np.diff(at)) * 8 + _CLASSES[part]
        x[:, WORD_BUCKETS:WORD_BUCKETS + 8] = np.bincount(kinds, minlength=rows * 8).reshape(rows, 8) / sizes[:, None]
        again = np.zeros(len(codes), bool)
        again[1:] = (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])
        some = np.maximum(counts, 1)
        x[:, -5] = np.bincount(owner, again, rows) / some
        x[:, -4] = np.minimum(np.bincount(owner, end - start, rows) / some / 10, 3)
        x[:, -3] = (held > 0).sum(1) / np.minimum(some, WORD_BUCKETS)
        x[:, -2] = np.log1p(counts) / 10
    length = np.nan_to_num(n_chars.cast(pa.float64()).fill_null(0).to_numpy(zero_copy_only=False), posinf=0, neginf=0)
    out[:, -1] = np.log1p(np.maximum(length, 0)) / 15
    return out


def fit(x: np.ndarray, good: np.ndarray, epochs: int = 40, rate: float = 0.02, decay: float = 1e-4, seed: int = 1) -> FactorisationMachine:
    """Logistic loss by Adam over shuffled batches. Without rows every score is a half."""
    rng = np.random.default_rng(seed)
    size = x.shape[1]
    share = float(np.clip(good.mean(), 0.01, 0.99)) if len(good) else 0.5
    flat = np.concatenate([[np.log(share / (1 - share))], np.zeros(size), rng.normal(0, 0.02, size * FACTORS)]).astype(np.float32)
    if not len(good):
        flat[:] = 0
    slope, spread, step = np.zeros_like(flat), np.zeros_like(flat), 0
    for _ in range(epochs if len(good) else 0):
        order = rng.permutation(len(good))
        for rows in np.array_split(order, max(1, len(order) // 256)):
            part, model = x[rows], _unpacked(flat, size)
            off = ((model.scores(part) - good[rows]) / len(rows)).astype(np.float32)
            pairs = part.T @ (off[:, None] * (part @ model.factors)) - model.factors * ((part**2).T @ off)[:, None]
            grad = np.concatenate([[off.sum()], part.T @ off, pairs.ravel()]) + decay * flat
            step += 1
            slope = 0.9 * slope + 0.1 * grad
            spread = 0.999 * spread + 0.001 * grad**2
            flat = flat - rate * (slope / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return _unpacked(flat, size)


def _unpacked(flat: np.ndarray, size: int) -> FactorisationMachine:
    return FactorisationMachine(float(flat[0]), flat[1:size + 1], flat[size + 1:].reshape(size, FACTORS))


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, kept from fitting so that it can measure a model; a null id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """A model of labels.quality, fitted on at most `sample_rows` labelled documents that are not held out.

    Labels other than 0 and 1 are left out, and so are documents labelled both ways.
    """
    known = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.min("quality").alias("low"), F.max("quality").alias("high")).where("low = high")
             .select(F.col("doc_id").alias("labelled"), F.col("high").cast("double").alias("good"))
             .orderBy(F.xxhash64("labelled"), "labelled").limit(sample_rows))
    rows = docs.select("doc_id", "text", "n_chars").join(F.broadcast(known), F.col("doc_id") == F.col("labelled"))

    def packed(columns: list[pa.Array]) -> list[pa.Array]:
        return [pa.array([v.tobytes() for v in vectors(*columns)], pa.binary())]

    found = sorted((r["row"]["labelled"], r["x"], r["row"]["good"])
                   for r in with_report(rows, ["text", "n_chars"], ["labelled", "good"], "x binary", packed)
                   .orderBy("row.labelled", "x").limit(2 * sample_rows).collect())
    x = np.frombuffer(b"".join(r[1] for r in found), np.float32).reshape(len(found), SIZE)
    return fit(x, np.array([r[2] for r in found]))


def score_quality(docs: DataFrame, model: FactorisationMachine, carry: list[str]) -> DataFrame:
    """Each document's score in 0 to 1 beside the struct `row` of its carried columns.

    Every row gets a score: null and empty texts are scored by their metadata and
    the bias; repeated rows score alike.
    """
    def scored(columns: list[pa.Array]) -> list[pa.Array]:
        texts, n_chars = columns
        out = [model.scores(vectors(texts.slice(i, 512), n_chars.slice(i, 512))) for i in range(0, len(texts), 512)]
        return [pa.array(np.concatenate(out).astype(np.float64))]

    return with_report(docs, ["text", "n_chars"], carry, "score double", scored)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, from a model of the labelled ones that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    scores = score_quality(docs, fit_quality(docs, read_table(spark, tables_dir, "labels")), ["doc_id"])
    doc_id = F.col("row.doc_id")
    return scores.select(doc_id.alias("doc_id"), held_out(doc_id).alias("held_out"), "score",
                         (F.col("score") >= ACCEPT_SCORE).cast("int").alias("predicted"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the quality model accepts, with all their columns."""
    scores = score_quality(docs, fit_quality(docs, labels), docs.columns)
    return scores.where(F.col("score") >= ACCEPT_SCORE).select(*(F.col("row").getField(c).alias(c) for c in docs.columns))
