"""Run gaps from a small ledger and target built by the test (runs and prices invented for the test)."""

from datetime import date, datetime

from pricefeed.operators.audit import ledger_run_gaps
from pricefeed.sources.tables import LEDGER_SCHEMA, TARGET_SCHEMA


def test_uncovered_days_and_failures_in_between(spark):
    def run(run_id, start, status, seq=1):
        return (run_id, seq, 4, start, start, datetime(1970, 1, 1) if status == "WIP" else start, status, 0, None, None)

    t1, t2, t3, t4 = (datetime(2022, 1, d, 6) for d in (2, 4, 6, 9))
    ledger = spark.createDataFrame(
        [run("a", t1, "WIP", 0), run("a", t1, "OK"), run("b", t2, "WIP", 0), run("b", t2, "FAILED"),
         run("c", t3, "WIP", 0), run("d", t4, "WIP", 0), run("d", t4, "OK")],
        LEDGER_SCHEMA,
    )
    target = spark.createDataFrame(
        [("E10", date(2022, 1, 1), 1.5, 4, t1, t1), ("E10", date(2022, 1, 8), 1.6, 4, t4, t4),
         ("E10", date(2022, 1, 5), 1.7, 4, t3, t3)],  # written by a run that never closed: not covered
        TARGET_SCHEMA,
    )
    got = sorted(tuple(r) for r in ledger_run_gaps(ledger, target).collect())
    gap = (date(2022, 1, 1), date(2022, 1, 8), 2)
    assert got == [(4, date(2022, 1, d), *gap) for d in range(2, 8)]
