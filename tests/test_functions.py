"""Column helpers against plain-Python statements of the same rules, on many random inputs at once."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.functions.headers import normalise_header_name
from eventide.functions.numbers import exact_mean, rounded_mean


def _python_round(total, count, scale):
    if count == 0:
        return None
    return float((Decimal(total) / Decimal(count * scale)).quantize(Decimal(1), rounding=ROUND_HALF_UP))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(0, 10**6), st.sampled_from([1, 60])),
                min_size=1, max_size=300))
def test_rounded_mean_is_half_away_from_zero(spark, cases):
    df = spark.createDataFrame(cases, "total long, n long, scale int")
    got = df.select(*[rounded_mean(F.col("total"), F.col("n"), s).alias(f"r{s}") for s in (1, 60)],
                    "total", "n", "scale").collect()
    for row in got:
        assert row[f"r{row.scale}"] == _python_round(row.total, row.n, row.scale)


def test_exact_mean_divides_once(spark):
    row = spark.range(1).select(exact_mean(F.lit(7), F.lit(3), 60).alias("m"),
                                exact_mean(F.lit(7), F.lit(0), 60).alias("none")).first()
    assert row.m == 7 / 180 and row.none is None


def _python_header(name):
    return "-".join(p[:1].upper() + p[1:].lower() for p in name.replace("_", "-").split("-"))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="abcXYZ-_9é ", max_size=12), min_size=1, max_size=200))
def test_header_names_normalise_like_python(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    for row in df.select("name", normalise_header_name(F.col("name")).alias("norm")).collect():
        assert row.norm == _python_header(row.name)
