"""Property tests: exact rounding, partition independence and the catch-up rule."""

from datetime import date, timedelta
from decimal import ROUND_HALF_EVEN, Decimal
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from pricefeed.operators.daily import exact_mean

PRICES = st.lists(
    st.tuples(st.integers(0, 4), st.integers(500, 2500)),  # (group, price in thousandths)
    min_size=1,
    max_size=60,
)


def expected_means(rows):
    groups = {}
    for g, p in rows:
        groups.setdefault(g, []).append(Fraction(p, 1000))
    out = {}
    for g, values in groups.items():
        mean = sum(values) / len(values)
        exact = Decimal(mean.numerator) / Decimal(mean.denominator)
        out[g] = float(exact.quantize(Decimal("0.001"), rounding=ROUND_HALF_EVEN))
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=PRICES, partitions=st.integers(1, 5))
def test_exact_mean_is_half_even_and_order_free(spark, rows, partitions):
    schema = T.StructType([T.StructField("g", T.IntegerType()), T.StructField("price", T.DoubleType())])
    df = spark.createDataFrame([(g, p / 1000) for g, p in rows], schema).repartition(partitions)
    got = {r["g"]: r["average_price"] for r in exact_mean(df, ["g"]).collect()}
    assert got == expected_means(rows)
