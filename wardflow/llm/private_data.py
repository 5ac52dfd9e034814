"""Personal data in texts, found by labelers that vote.

Patterns propose spans. Fixed rules decide on the base kinds (e-mail and IP
addresses, payment cards, phone numbers). Other candidates, such as credentials
and account numbers, are judged by labelers that may abstain: a pattern check, a
gazetteer of telling words and prefixes, the marks before the span, and how the
span stands in the text. Expectation-maximisation estimates how reliable each
labeler is, without labelled data, and the resulting probabilities train a small
logistic classifier of the spans' own features.

All work on texts is SQL expressions. Only counts of vote and feature patterns,
whose number is fixed by the code, are fitted outside.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.common import read_table, saved

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret", "account")

# Each begins where the last match ended or where no earlier character could have begun it; possessive parts keep matching linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]{0,60}+[0-9])[A-Za-z0-9+/_-]{20,}+={0,2}+",
}
# A character that every match has; texts without it aren't searched.
_NEEDED = {"email": "@", "phone": "+"}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# Words that name a credential, or a number that identifies someone, in English, German, French and Spanish.
CREDENTIAL_WORDS = ("token", "key", "secret", "password", "passwd", "passwort", "pwd", "bearer", "credential", "contraseña", "clave")
ACCOUNT_WORDS = ("account", "card", "iban", "konto", "karte", "compte", "carte", "cuenta", "tarjeta")
# How tokens of well-known services begin.
SECRET_PREFIXES = ("AKIA", "ghp_", "gho_", "github_pat_", "xoxb-", "xoxp-", "sk_live_", "eyJ")

LABELERS = ("pattern", "gazetteer", "context", "standing")
FEATURES = ("secret", "mixed", "long", "alone", "marked")


@dataclass(frozen=True)
class SpanClassifier:
    """A weight for each feature, and the bias."""

    bias: float
    weights: tuple[float, ...]

    def accepts(self) -> Column:
        """Whether a candidate is more likely personal data than not."""
        return sum((F.col(f).cast("double") * w for f, w in zip(FEATURES, self.weights)), F.lit(self.bias)) > 0


def _digits(said: Column) -> Column:
    return F.regexp_replace(said, "[^0-9]", "")


def candidate_spans(docs: DataFrame) -> DataFrame:
    """All pattern matches with their place in code points; a document without any has one row with a null kind.

    Columns: doc (a number for each row of `docs`), doc_id, kind, start, end, said,
    before (the 24 characters in front) and after (the next one).
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("doc"), "doc_id", text.alias("text"))

    def found(kind: str) -> Column:
        pattern = F.lit(PATTERNS[kind])
        gaps, said = F.split("text", PATTERNS[kind], -1), F.regexp_extract_all("text", pattern, 0)
        both = F.arrays_zip(gaps.alias("gap"), said.alias("said"), F.slice(gaps, 2, F.greatest(F.size(gaps) - 1, F.lit(0))).alias("next"))
        spans = F.transform(both, lambda x, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("n"), F.length(x["gap"]).alias("gap"), x["said"].alias("said"),
            F.right(x["gap"], F.lit(24)).alias("before"), F.left(x["next"], F.lit(1)).alias("after")))
        spans = F.filter(spans, lambda x: x["said"].isNotNull())
        possible = F.contains("text", F.lit(_NEEDED[kind])) if kind in _NEEDED else F.regexp_like("text", F.lit("[0-9]"))
        return F.when(possible, spans)

    parts = F.filter(F.flatten(F.filter(F.array(*(found(k) for k in PATTERNS)), lambda x: x.isNotNull())), lambda x: x.isNotNull())
    rows = rows.select("doc", "doc_id", F.explode_outer(parts).alias("span")).select("doc", "doc_id", "span.*")
    order = Window.partitionBy("doc", "kind").orderBy("n")
    end = F.sum(F.col("gap") + F.length("said")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("end", end).select(
        "doc", "doc_id", "kind", (F.col("end") - F.length("said")).alias("start"), "end", "said", "before", "after")


def judged(spans: DataFrame) -> DataFrame:
    """The candidates with `base`, whether the fixed rules accept them, the labelers' votes and the features.

    A match of a base kind that fails its rule is dropped, but for long digit runs
    that fail only the check digit: these become candidates of kind `account`.
    """
    said, kind = F.col("said"), F.col("kind")
    digits = F.length(_digits(said))
    card = digits.between(12, 19)
    base = (F.when(kind == "email", True).when(kind == "ip", F.regexp_like(said, F.lit(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")))
            .when(kind == "card", card & F.coalesce(F.call_function("luhn_check", _digits(said)), F.lit(False)))
            .when(kind == "phone", digits.between(9, 15)).otherwise(False))
    rows = spans.withColumn("base", base).withColumn("kind", F.when((kind == "card") & ~base & card, "account").otherwise(kind))
    # Dropped matches stay as rows without a kind, so that no document is lost with its last match.
    rows = rows.withColumn("kind", F.when(F.col("base") | F.col("kind").isin("secret", "account"), F.col("kind")))
    secret, before = F.col("kind") == "secret", F.lower("before")
    words = lambda names: F.regexp_like(before, F.lit(rf"(?:{'|'.join(names)})[^\p{{L}}]{{0,8}}$"))
    mixed = F.regexp_like(said, F.lit("[A-Za-z]")) & F.regexp_like(said, F.lit("[0-9].*[0-9].*[0-9]"))
    marked = F.regexp_like("before", F.lit(r"[=:]\s?[\"']?$"))
    alone = F.regexp_like("before", F.lit(r"(?:^|[\s\"'(|=:])$")) & F.regexp_like("after", F.lit(r"^(?:$|[\s\"').,;|])"))
    votes = {
        "pattern": F.when(secret, mixed.cast("int")).otherwise(F.regexp_like(said, F.lit("^(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){2,3})$")).cast("int")),
        "gazetteer": F.when(F.when(secret, words(CREDENTIAL_WORDS) | F.regexp_like(said, F.lit(f"^(?:{'|'.join(SECRET_PREFIXES)})")))
                            .otherwise(words(ACCOUNT_WORDS) | F.regexp_like(said, F.lit("^(?:4|5[1-5]|3[47]|6011)"))), 1).when(secret, F.lit(None)).otherwise(0),
        "context": F.when(marked, 1).when(secret, 0),
        "standing": alone.cast("int"),
    }
    features = {"secret": secret, "mixed": mixed, "long": F.length("said") >= 32, "alone": alone, "marked": marked}
    return rows.select("*", *(F.coalesce(v, F.lit(-1)).alias(f"vote_{k}") for k, v in votes.items()),
                       *(F.coalesce(v, F.lit(False)).alias(k) for k, v in features.items()))


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Each vote pattern's probability of being right, and each labeler's rates of voting 1 on wrong and right spans.

    `votes` has 1, 0 or -1 for abstaining. The start is the share of votes for 1; all
    counts carry a small prior in favour of labelers that are better than chance.
    """
    given = votes >= 0
    right = np.where(given, votes, 0).sum(1) / np.maximum(given.sum(1), 1)
    rates = np.array([[0.3], [0.7]]).repeat(votes.shape[1], 1)
    for _ in range(rounds if len(votes) else 0):
        weight = np.stack([(1 - right) * counts, right * counts])
        rates = (weight @ (votes == 1) + 4 * np.array([[0.3], [0.7]])) / (weight @ given + 4)
        prior = (weight.sum(1) + 1) / (weight.sum() + 2)
        log = np.log(prior)[:, None] + np.log(rates) @ (votes == 1).T + np.log(1 - rates) @ (votes == 0).T
        right = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
    return right, rates


def fit_classifier(candidates: DataFrame) -> SpanClassifier:
    """A logistic classifier of the span features, trained on the labelers' agreed probabilities."""
    names = [f"vote_{k}" for k in LABELERS]
    found = candidates.where("kind is not null and not base").groupBy(*names, *FEATURES).count().collect()
    if not found:
        return SpanClassifier(-1.0, (0.0,) * len(FEATURES))
    found = np.array(sorted([float(v) for v in r] for r in found))
    right, _ = reliabilities(found[:, :len(names)], found[:, -1])
    x = np.hstack([np.ones((len(found), 1)), found[:, len(names):-1]])
    share = found[:, -1] / found[:, -1].sum()
    weights = np.zeros(x.shape[1])
    for _ in range(50):  # Newton's method with a small ridge
        said = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (share * (said - right)) + 1e-3 * weights
        weights -= np.linalg.solve((x * (share * said * (1 - said))[:, None]).T @ x + 1e-3 * np.eye(len(weights)), slope)
    return SpanClassifier(float(weights[0]), tuple(map(float, weights[1:])))


def find_private_data(docs: DataFrame) -> DataFrame:
    """For each row of `docs` (doc_id, text): doc_id and `spans`, an array of (start, rank, kind, end, base).

    Spans are sorted by start, then by the order of KINDS; ends are exclusive, and
    both count code points. Accepted candidates that overlap a base span are left
    out. Null and empty texts have no spans; repeated rows are searched alike.
    """
    candidates = saved(judged(candidate_spans(docs)), "spans")
    accepted = candidates.withColumn("taken", F.col("kind").isNotNull() & (F.col("base") | fit_classifier(candidates).accepts()))
    row = Window.partitionBy("doc").orderBy("start")
    base_end = F.max(F.when(F.col("base"), F.col("end"))).over(row.rangeBetween(Window.unboundedPreceding, 0))
    base_start = F.min(F.when(F.col("base"), F.col("start"))).over(row.rangeBetween(0, Window.unboundedFollowing))
    accepted = accepted.withColumn("clear", (F.coalesce(base_end, F.lit(0)) <= F.col("start")) & (F.coalesce(base_start, F.col("end")) >= F.col("end")))
    rank = sum((F.when(F.col("kind") == k, i).otherwise(0) for i, k in enumerate(KINDS)), F.lit(0))
    span = F.when(F.col("base") | (F.col("taken") & F.col("clear")), F.struct("start", rank.alias("rank"), "kind", "end", "base"))
    return accepted.groupBy("doc").agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(span)).alias("spans")).drop("doc")


def document_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents: counts of the base kinds, a digest of the base spans, and all spans."""
    found = find_private_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    line = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    base = F.filter("spans", lambda x: x["base"])
    count = lambda kind: F.size(F.filter(base, lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(line(base).cast("binary"), 256).alias("base_sha256"), line("spans").alias("spans"))
