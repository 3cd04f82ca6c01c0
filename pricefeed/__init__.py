"""Spark-native analytics for archived fuel-price feeds.

Reads station price readings (annual and daily archives), cleans them,
reconciles the 2022 change from thousandths to euros, and computes
reproducible daily means per fuel, as a backfill or as an incremental
catch-up with lineage columns and a run ledger.  Also offers audits of the
feed, the target table and the ledger, series analytics and streaming loads.
"""

__version__ = "0.1.0"
