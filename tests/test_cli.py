"""The command-line runner."""

from pricefeed.__main__ import available, main

from table_folders import data_folder


def test_list_names_every_query(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "daily_price_stats" in out and len(out.splitlines()) == len(available())


def test_run_prints_and_writes(spark, capsys, scratch):
    assert main(["run", "high_water_mark", "--tables", data_folder("sf0.001")]) == 0
    assert "latest_date" in capsys.readouterr().out
    out = f"{scratch}/cli-run"
    assert main(["run", "run_state", "--tables", data_folder("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["run", "no_such_query", "--tables", data_folder("sf0.001")]) == 2
