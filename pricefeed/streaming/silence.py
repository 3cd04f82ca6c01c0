"""Alerts about stations that fall silent or report again, from the stream of daily archives."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from pricefeed.functions import readings as R
from pricefeed.session import ship_package
from pricefeed.sources.tables import DAY_FEED_SCHEMA, flatten_feed

ALERTS = "station_id long, date date, event string, last_report date"
# What a group of stations remembers: the newest day, and per station its last report and the days missed since.
STATE = "newest int, stations array<long>, last array<int>, missed array<int>"
ROCKS = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def follow(state: pd.DataFrame, newest: int, reports: pd.DataFrame, days: list[int], patience: int) -> tuple[pd.DataFrame, int, pd.DataFrame]:
    """The stations' state after some days, the newest day, and the alerts of these days.

    ``state`` has ``last`` (a station's last day with a report) and ``missed``
    (reporting days since), by station; ``reports`` has station_id and day.
    Days up to the newest one have been counted and are skipped.
    """
    alerts = []
    for day in sorted(d for d in days if d > newest):
        reporting = pd.Index(reports.loc[reports["day"] == day, "station_id"].unique())
        here = state.index.isin(reporting)
        back = state[here & (state["missed"] >= patience)]
        state["missed"] = np.where(here, 0, state["missed"] + 1)
        gone = state[state["missed"] == patience]
        for event, stations in (("silent", gone), ("returned", back)):
            alerts.append(pd.DataFrame({"station_id": stations.index, "date": day, "event": event, "last_report": stations["last"].to_numpy()}))
        state.loc[here, "last"] = day
        new = reporting.difference(state.index)
        state = pd.concat([state, pd.DataFrame({"last": day, "missed": 0}, index=new)])
        newest = day
    found = [a for a in alerts if len(a)]
    return state, newest, pd.concat(found) if found else pd.DataFrame(columns=["station_id", "date", "event", "last_report"])


class SilenceWatch(StatefulProcessor):
    """Keeps one group of stations' reporting days across triggers."""

    def __init__(self, patience: int):
        self.patience = patience

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.remembered = handle.getValueState("stations", STATE)

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        seen = pd.concat([r[["station_id", "day"]].drop_duplicates() for r in rows])
        newest, stations, last, missed = self.remembered.get() if self.remembered.exists() else (-1_000_000, [], [], [])
        state = pd.DataFrame({"last": np.array(last, int), "missed": np.array(missed, int)}, index=pd.Index(stations, dtype="int64"))
        reports = seen[seen["station_id"].notna()].astype("int64")
        state, newest, alerts = follow(state, newest, reports, seen["day"].unique().tolist(), self.patience)
        self.remembered.update((int(newest), state.index.tolist(), state["last"].tolist(), state["missed"].tolist()))
        for column in ("date", "last_report"):
            alerts[column] = pd.to_datetime(alerts[column].astype("int64"), unit="D").dt.date
        yield alerts

    def close(self) -> None:
        pass


def _dealt(groups: int):
    """Distinct reports by group of stations, and each day once for every group, without a station."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        announced: set[int] = set()
        for batch in batches:
            batch = batch.drop_duplicates()
            yield batch.assign(group=batch["station_id"] % groups)
            days = set(batch["day"].tolist()) - announced
            announced |= days
            every = pd.MultiIndex.from_product([range(groups), sorted(days)], names=["group", "day"]).to_frame(index=False)
            yield every.assign(station_id=pd.Series(None, index=every.index, dtype="Int64"))

    return deal


def start_silent_stations(
    spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str, patience: int = 3, groups: int = 32, available_now: bool = True
) -> StreamingQuery:
    """Alerts, appended to ``output_dir``, when a station falls silent and when it reports again.

    A station reports on a day if that day's archive holds a reading of it
    dated the same day.  Days without any report don't count, so an outage of
    the feed silences nobody.  On the ``patience``-th day in a row without a
    report the station is silent; the alert comes with that day's archive.

    Archives land in the order of their days, and all files of a day
    together; a trigger takes all that is new.  Each of the ``groups`` of
    stations keeps one small state, from which a restarted stream goes on.
    Read the alerts with :func:`silent_station_alerts`.
    """
    ship_package(spark)
    landed = spark.readStream.schema(DAY_FEED_SCHEMA).parquet(landing_dir)
    same_day = flatten_feed(landed).where(F.to_date(R.parse_timestamp()) == F.col("file_date"))
    reports = same_day.select("station_id", F.unix_date("file_date").alias("day"))
    dealt = reports.mapInPandas(_dealt(groups), "group long, station_id long, day int")
    alerts = dealt.groupBy("group").transformWithStateInPandas(SilenceWatch(patience), ALERTS, outputMode="Append", timeMode="None")

    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKS)  # a started query keeps the settings it began with
    try:
        writer = alerts.writeStream.format("parquet").outputMode("append").option("path", output_dir).option("checkpointLocation", checkpoint_dir)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
    finally:
        spark.conf.set(PROVIDER, before)


def silent_station_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """What :func:`start_silent_stations` has reported so far."""
    return spark.read.schema(ALERTS).parquet(output_dir)
