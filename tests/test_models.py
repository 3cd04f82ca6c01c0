"""Forecasts, anomaly scores and change points, checked on held-out data or a series with known breaks."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd

from pricefeed.operators import models
from pricefeed.operators.series import stored_series
from pricefeed.sources import tables as S
from pricefeed.sources.tables import TARGET_SCHEMA

from table_folders import data_folder


def test_forecast_beats_a_flat_long_run_mean_on_held_out_days(spark):
    target = S.daily_prices(spark, data_folder("sf0.01"))
    series = stored_series(target, valued_only=True).toPandas()
    cutoff = date(2022, 1, 20)
    train = target.where(target.date <= cutoff)
    fc = models.price_forecast(train, horizon=7).toPandas()
    actual = series[(series.date > cutoff) & (series.date <= cutoff + timedelta(days=7))]
    joined = fc.merge(actual, on=["fuel_type", "date"])
    assert len(joined) >= 20
    err = (joined.forecast - joined.average_price).abs().mean()
    means = series[series.date <= cutoff].groupby("fuel_type").average_price.mean()
    base = (joined.fuel_type.map(means) - joined.average_price).abs().mean()
    assert err < base and err < 0.05


def test_anomaly_scores_catch_injected_mistakes_on_held_out_readings(spark):
    readings = S.year_readings(spark, data_folder("sf0.01"))
    scored = models.reading_anomaly_scores(readings, "2022").toPandas()
    clean = scored[scored.price < 5]
    false_alarms = clean.suspect.mean()
    # Held-out 2022 readings re-entered with invented typing mistakes.
    sample = readings.where("period_key = '2022' AND nom = 'Gazole' AND valeur RLIKE '^[0-9]+\\\\.[0-9]+$'").limit(200).toPandas()
    wrong = pd.concat(
        [
            sample.assign(valeur=(sample.valeur.astype(float) * 10).map("{:.3f}".format)),
            sample.assign(valeur=(sample.valeur.astype(float) / 10).map("{:.4f}".format)),
            sample.assign(valeur=(sample.valeur.astype(float) + 0.5).map("{:.3f}".format)),
        ]
    ).assign(station_id=lambda d: d.station_id)
    mixed = readings.unionByName(spark.createDataFrame(wrong, readings.schema))
    rescored = models.reading_anomaly_scores(mixed, "2022").toPandas()
    key = ["station_id", "fuel_type", "maj", "price"]
    wrong_keys = set(map(tuple, wrong.assign(fuel_type=wrong.nom, maj=pd.to_datetime(wrong.maj.str.replace("T", " ")), price=wrong.valeur.astype(float))[key].itertuples(index=False)))
    hits = rescored[[tuple(r) in wrong_keys for r in rescored[key].itertuples(index=False)]]
    assert len(hits) >= 0.9 * len(wrong)
    assert hits.suspect.mean() >= 0.9
    assert false_alarms <= 0.01


def test_change_points_find_a_level_shift_and_a_trend_change(spark):
    start = date(2022, 1, 1)
    run = datetime(2022, 6, 1)
    prices = []
    for i in range(120):
        level = 1.5 if i < 40 else 1.7  # a level shift on day 40
        trend = 0.0 if i < 80 else 0.01 * (i - 80)  # a trend starting on day 80
        prices.append(level + trend + 0.002 * np.sin(i))
    rows = [("E10", start + timedelta(days=i), float(p), 4, run, run) for i, p in enumerate(prices)]
    found = models.price_change_points(spark.createDataFrame(rows, TARGET_SCHEMA)).toPandas()
    level = found[found.kind == "level"].date.tolist()
    trend = found[found.kind == "trend"].date.tolist()
    assert any(abs((d - (start + timedelta(days=40))).days) <= 1 for d in level)
    assert any(abs((d - (start + timedelta(days=80))).days) <= 2 for d in trend)
