"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from pricefeed import batch
from pricefeed.compare import diff_frames, run_duckdb
from pricefeed.reference_sql import all_reference_sql

from table_folders import data_folder

NAMES = sorted(all_reference_sql())


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_query_matches_reference_sql(spark, name, scale):
    folder = data_folder(scale)
    actual = getattr(batch, name)(spark, folder).toPandas()
    expected = run_duckdb(all_reference_sql()[name], folder)
    assert diff_frames(actual, expected) is None, diff_frames(actual, expected)
