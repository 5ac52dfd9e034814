import math
from datetime import datetime, timezone
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wardflow.functions.rounding import div_round, pct_tenths, sample_std_rounded
from wardflow.functions.timeparse import parse_event_ts


def half_away(x: Fraction) -> int:
    return int((abs(x) * 2 + 1) // 2) * (1 if x >= 0 else -1)


def test_div_round_matches_exact(spark):
    pairs = [(n, d) for n in range(-25, 26) for d in (1, 2, 3, 4, 7, 10)]
    df = spark.createDataFrame(pairs, "n long, d long").select("n", "d", div_round("n", "d").alias("r"))
    for n, d, r in df.collect():
        assert r == half_away(Fraction(n, d)), (n, d, r)


def test_div_round_null_on_zero_denominator(spark):
    r = spark.createDataFrame([(5, 0)], "n long, d long").select(div_round("n", "d").alias("r")).first()
    assert r.r is None


def exact_std_round(vals, mult):
    n = len(vals)
    s, q = sum(vals), sum(v * v for v in vals)
    var = Fraction(n * q - s * s, n * (n - 1)) * mult * mult
    # largest k with (k - 1/2)^2 <= var
    k = math.isqrt(int(var))
    while Fraction(2 * k + 1, 2) ** 2 <= var:
        k += 1
    while k > 0 and Fraction(2 * k - 1, 2) ** 2 > var:
        k -= 1
    return k


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=1000), min_size=2, max_size=12))
def test_sample_std_rounded_is_exact(spark, vals):
    n, s, q = len(vals), sum(vals), sum(v * v for v in vals)
    got = spark.range(1).select(sample_std_rounded(F.lit(n), F.lit(s), F.lit(q), 10).alias("r")).first().r
    assert got == exact_std_round(vals, 10)


def test_pct_tenths_half_away(spark):
    # 13/20 = 65.0, 1/8 = 12.5, 1/16 = 6.25 -> 6.3, 2/3 = 66.666.. -> 66.7
    df = spark.createDataFrame([(13, 20), (1, 8), (1, 16), (2, 3)], "a long, b long")
    got = [r.t for r in df.select(pct_tenths("a", "b").alias("t")).collect()]
    assert got == [650, 125, 63, 667]


def test_parse_event_ts(spark):
    def us(text):
        return int(datetime.fromisoformat(text).replace(tzinfo=timezone.utc).timestamp() * 1_000_000)

    cases = [
        ("2025-11-03T14:05:09", us("2025-11-03 14:05:09")),
        ("2025-11-03T14:05:09.123456", us("2025-11-03 14:05:09") + 123456),
        ("2025-11-03 14:05:09", us("2025-11-03 14:05:09")),
        ("2025-11-03T14:05:09.5", us("2025-11-03 14:05:09") + 500000),
        ("2024-02-29T00:00:00", us("2024-02-29 00:00:00")),
        ("2025-02-30T10:00:00", None),
        ("31/12/2025 14:05", None),
        ("N/A", None),
        ("", None),
        (None, None),
        ("2025-11-03T24:00:00", None),
        ("2025-11-03T14:05:09.1234567", None),
        (" 2025-11-03T14:05:09", None),
        ("2025-11-03T14:05:09 ", None),
    ]
    df = spark.createDataFrame([(a,) for a, _ in cases], "t string").select(
        "t", F.unix_micros(parse_event_ts("t")).alias("p"))
    got = {r.t: r.p for r in df.collect()}
    for text, want in cases:
        assert got[text] == want, (text, got[text], want)
