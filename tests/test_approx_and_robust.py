"""Approximate and iterative queries checked against brute force over the same readings."""

import math

import numpy as np
import pandas as pd
import pytest

from pricefeed import batch
from pricefeed.operators.cleaning import price_readings
from pricefeed.sources import tables as S

from table_folders import data_folder

SCALES = ["sf0.001", "odd"]


def prices(spark, folder):
    priced = price_readings(S.year_readings(spark, folder), strict=True, keep_no_value=False)
    return priced.select("station_id", "nom", "day", "price", "maj").toPandas()


@pytest.mark.parametrize("scale", SCALES)
def test_quantiles_within_rank_tolerance(spark, scale):
    folder = data_folder(scale)
    got = batch.daily_quantiles_approx(spark, folder).toPandas()
    truth = prices(spark, folder).groupby(["nom", "day"])["price"].apply(lambda s: np.sort(s.to_numpy()))
    for row in got.itertuples(index=False):
        values = truth[(row.fuel_type, row.date)]
        n = len(values)
        assert row.n == n
        slack = max(1, math.floor(0.01 * n))
        for q, v in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            exact = max(1, math.ceil(q * n))
            ranks = np.nonzero(values == v)[0] + 1
            assert len(ranks) and min(abs(ranks - exact)) <= slack


@pytest.mark.parametrize("scale", SCALES)
def test_stations_reporting_approx_within_five_percent(spark, scale):
    folder = data_folder(scale)
    got = batch.stations_reporting_approx(spark, folder).toPandas()
    raw = S.year_readings(spark, folder).toPandas()
    ok = raw[["nom", "id", "maj", "valeur"]].notna().all(axis=1) & raw["maj"].fillna("").str.match(r"^[0-9]{4}-(0[1-9]|1[0-2])")
    raw = raw[ok].assign(month=lambda d: pd.to_datetime(d["maj"].str[:7] + "-01").dt.date)
    exact = raw.groupby(["nom", "month"])["station_id"].nunique()
    assert len(got) == len(exact)
    for row in got.itertuples(index=False):
        e = exact[(row.fuel_type, row.month)]
        assert row.stations == e if e <= 100 else abs(row.stations - e) <= 0.05 * e


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitters_meet_their_bounds(spark, scale):
    folder = data_folder(scale)
    got = batch.heavy_hitter_stations(spark, folder).toPandas()
    counts = S.year_readings(spark, folder).groupBy("station_id").count().toPandas().set_index("station_id")["count"]
    n = counts.sum()
    assert set(counts[counts > 0.01 * n].index) <= set(got.station_id)
    for row in got.itertuples(index=False):
        assert abs(row.est_readings - counts[row.station_id]) <= 0.001 * n
        assert counts[row.station_id] >= 0.005 * n


def brute_force_trim(values, k=3.0):
    kept = np.asarray(values, dtype=float)
    rounds = 0
    while True:
        rounds += 1
        m, s = kept.mean(), kept.std()
        keep = np.abs(kept - m) <= k * s
        if keep.all():
            return m, len(kept), rounds
        kept = kept[keep]


@pytest.mark.parametrize("scale", SCALES)
def test_robust_mean_matches_brute_force(spark, scale):
    folder = data_folder(scale)
    got = batch.robust_daily_mean(spark, folder).toPandas().set_index(["fuel_type", "date"])
    groups = prices(spark, folder).groupby(["nom", "day"])["price"]
    assert len(got) == groups.ngroups
    for key, values in groups:
        m, kept, rounds = brute_force_trim(values.to_numpy())
        row = got.loc[key]
        assert row.kept == kept and row.dropped == len(values) - kept and row.rounds == rounds
        assert math.isclose(row.robust_mean, m, rel_tol=1e-9)


def test_robust_mean_with_an_outlier(spark):
    from feed_rows import year_readings_frame
    from datetime import date

    from pricefeed.operators.stations import robust_daily_mean

    d = date(2022, 3, 1)
    # Invented readings: nineteen sensible prices and one typed in the wrong unit.
    rows = [(d, i, "E10", "5", f"2022-03-01T{8 + i % 10:02d}:00:00", f"1.{700 + i}") for i in range(19)]
    rows.append((d, 99, "E10", "5", "2022-03-01T12:00:00", "1719"))
    got = robust_daily_mean(year_readings_frame(spark, rows)).collect()[0]
    assert got["kept"] == 19 and got["dropped"] == 1 and got["rounds"] == 2
    assert math.isclose(got["robust_mean"], 1.709, rel_tol=1e-12)


def test_robust_mean_with_groups_split_across_batches(spark):
    folder = data_folder("sf0.001")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        small = batch.robust_daily_mean(spark, folder).toPandas().set_index(["fuel_type", "date"]).sort_index()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    whole = batch.robust_daily_mean(spark, folder).toPandas().set_index(["fuel_type", "date"]).sort_index()
    assert small.equals(whole)
