"""Tests for the command-line interface."""

from collections import Counter

import pytest

from playtrail import cli
from tests.builders import collect_multiset, put_files, ranges, record


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_queries_are_listed_and_run_by_name(spark, data_root, tmp_path, capsys):
    cli.main(["list"])
    assert "saturday_evening_gamers" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "pipe_health",
            str(data_root / "sf0.001"),
            "--output",
            str(tmp_path / "health"),
        ]
    )
    assert "is_running" in spark.read.parquet(str(tmp_path / "health")).columns


def test_load_maintenance_and_query_commands_end_to_end(
    spark, stage, warehouse, tmp_path, capsys
):
    locations_path = str(tmp_path / "locations")
    ranges(spark).write.parquet(locations_path)
    put_files(stage, {"1.json": [record("ann"), record("bob")]})
    cli.main(["refresh", stage.path, locations_path, warehouse.root])
    put_files(stage, {"2.json": [record("cy")]})
    cli.main(["stream", stage.path, locations_path, warehouse.root])
    cli.main(["erase", warehouse.root, "bob"])
    cli.main(["compact", warehouse.root])
    assert collect_multiset(warehouse.enhanced.read(), "gamer_name") == Counter(
        ["ann", "cy"]
    )
    cli.main(["archive", warehouse.root, "2999-01-01"])
    assert warehouse.landing.read().isEmpty() and warehouse.archive.read().count() == 2
    cli.main(["audit", stage.path, locations_path, warehouse.root])
    assert "missing_rows" in capsys.readouterr().out

    statement = """
        SELECT user_login, city FROM logs
        JOIN consumed_files USING (log_file_name)
        JOIN ip_locations ON ip_join_key(ip_address) = join_key
    """
    output_path = str(tmp_path / "answer")
    cli.main(
        [
            "sql",
            warehouse.root,
            statement,
            "--locations",
            locations_path,
            "--output",
            output_path,
        ]
    )
    assert collect_multiset(spark.read.parquet(output_path)) == Counter(
        [("ann", "Highpass")]
    )
