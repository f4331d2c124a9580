"""Property tests of the exact percentage and bucket arithmetic."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.functions import ratio_pct_half_up
from marketlens.operators.scaling import ntile_of_rank


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**12), st.integers(0, 10**12)), min_size=50, max_size=200))
def test_percent_is_exact_half_up(spark, pairs):
    df = spark.createDataFrame([(a, b) for a, b in pairs] + [(125, 800), (1, 8), (5, 0)], "a long, b long")
    cents = df.select(F.col("a").cast("decimal(22,2)").alias("a"), F.col("b").cast("decimal(22,2)").alias("b"))
    got = [(r["a"], r["b"], r["p"]) for r in cents.select("a", "b", ratio_pct_half_up(F.col("a"), F.col("b")).alias("p")).collect()]
    for a, b, p in got:
        if b == 0:
            assert p is None
        else:
            # Exact rational arithmetic, then half up to two places.
            units = (Decimal(a) * 10000 / Decimal(b)).to_integral_value(ROUND_HALF_UP)
            assert p == float(units / 100)


def test_ntile_formula_matches_bucket_sizes(spark):
    rows = []
    for n in range(1, 60):
        for rank in range(n):
            rows.append((n, rank))
    df = spark.createDataFrame(rows, "n long, r long").select("n", "r", ntile_of_rank(F.col("r"), F.col("n"), 4).alias("b"))
    got = {}
    for row in df.collect():
        got.setdefault(row["n"], []).append((row["r"], row["b"]))
    for n, pairs in got.items():
        q, r = divmod(n, 4)
        sizes = [q + 1 if i < r else q for i in range(4)]
        expected = [b for b, size in enumerate(sizes) for _ in range(size)]
        assert [b for _, b in sorted(pairs)] == expected
