"""Small hand-made feed rows shared by the tests (all values invented for the tests)."""

from datetime import date

from pricefeed.sources.tables import DAY_FEED_SCHEMA, RAW_READING_SCHEMA

D1, D2 = date(2021, 12, 31), date(2022, 1, 1)


def prix(nom, id_, maj, valeur):
    return (nom, id_, maj, valeur)


# The golden example: twelve readings that separate the daily job from the
# backfill, cross the unit change, drop a reading with no fuel code and tie
# a rounding at 1.5625.
GOLDEN = [
    # file_date, station, nom, id, maj, valeur
    (D1, 1, "Gazole", "1", "2021-12-31T08:00:00", "1500"),
    (D1, 1, "Gazole", "1", "2021-12-31T23:59:59", "1600"),
    (D1, 2, "Gazole", "1", "2021-12-31 09:00:00", "1580"),
    (D1, 2, "E10", "5", "2021-12-30T10:00:00", "1620"),
    (D1, 3, None, None, None, None),
    (D2, 1, "Gazole", "1", "2021-12-31T23:59:59", "1600"),
    (D2, 1, "E10", "5", "2022-01-01T00:00:00", "1.650"),
    (D2, 2, "E10", "5", "2022-01-01T07:00:00", "1.661"),
    (D2, 3, "E10", "5", "2022-01-01T09:00:00", "1.670"),
    (D2, 4, "E10", None, "2022-01-01T09:00:00", "9.999"),
    (D2, 1, "SP98", "6", "2022-01-01T06:00:00", "1.500"),
    (D2, 2, "SP98", "6", "2022-01-01T06:30:00", "1.625"),
]


def day_feed_frame(spark, readings):
    """Station rows of a daily feed: readings grouped per (file_date, station)."""
    grouped = {}
    for fd, st, nom, id_, maj, val in readings:
        grouped.setdefault((fd, st), []).append(prix(nom, id_, maj, val))
    rows = [(fd.strftime("%Y%m%d"), fd, st, p) for (fd, st), p in grouped.items()]
    return spark.createDataFrame(rows, DAY_FEED_SCHEMA)


def year_readings_frame(spark, readings):
    """Annual readings: rows 1-5 of a list go to 2021's archive, the rest to 2022's."""
    rows = [(str(fd.year), st, nom, id_, maj, val) for fd, st, nom, id_, maj, val in readings]
    schema = RAW_READING_SCHEMA
    cols = ["period_key", "station_id", "nom", "id", "maj", "valeur"]
    fields = [f for f in schema.fields if f.name in cols]
    from pyspark.sql.types import StructType

    return spark.createDataFrame(rows, StructType(fields))
