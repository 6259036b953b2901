"""Tests that CLI subcommands dispatch to their jobs. All file contents are synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tallyhouse import cli
from tests.plain_tables import HEADER, BASE_REFERENCES, make_submitted_row
from tests.support import make_arrow_table, write_files, write_tables


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "cluster_session", lambda: spark)

    def run(*args: str, **options: object) -> None:
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        cli.main([*args, *flags])

    return run


def test_submit_stops_after_requested_stage_and_derives_run_date_from_stamp(
    command, plain_dir, tmp_path
):
    inbox = write_files(tmp_path / "in", {"FY24Q4.csv": f"{HEADER}\na,b,c,d,e,1\n"})
    options = {
        "input": inbox,
        "output": tmp_path,
        "tables": plain_dir,
        "stamp": "2025-01-01 235959",
    }
    command("submit", **options, period="2024Q3", until="ingest")
    output_names = {path.name for path in (tmp_path / options["stamp"]).iterdir()}
    assert "records" in output_names and "checked" not in output_names

    command("submit", **options, period="2024Q3", run_date="2025-01-01", until="ingest")
    with pytest.raises(SystemExit, match="was started with"):
        command("submit", **options, period="2024Q3", run_date="2025-01-02")


def test_loaded_references_can_be_queried_with_sql(spark, command, tmp_path, capsys):
    exports = write_files(
        tmp_path / "in", {"FY24 - Levels.csv": "name3,country\nLand,3\n"}
    )
    command("load-references", "--reset", input=exports, warehouse=tmp_path / "stored")
    no_exports = write_files(tmp_path / "wrong folder", {"notes.txt": "none"})
    with pytest.raises(SystemExit, match="no exports"):
        command(
            "load-references",
            "--reset",
            input=no_exports,
            warehouse=tmp_path / "stored",
        )
    sql = "SELECT explode(sequence(country + 4000, 4102)) FROM levels"
    command("sql", sql, warehouse=tmp_path / "stored", save="many")
    assert "4003" in capsys.readouterr().out

    command("sql", "many", warehouse=tmp_path / "stored", csv=tmp_path / "result")
    assert spark.read.csv(str(tmp_path / "result"), header=True).count() == 100


def test_sql_reflects_correction_in_merged_cells_and_running_totals(
    command, plain_dir, tmp_path, capsys
):
    (tmp_path / "in").mkdir()
    warehouse_dir = tmp_path / "stored"
    for day, value in ((1, "5"), (2, "7")):
        batch = tmp_path / "in" / f"{day}.parquet"
        pq.write_table(
            make_arrow_table("flat_rows", [make_submitted_row(day, 1, value, day)]),
            batch,
        )
        command("merge", "cells", input=batch, warehouse=warehouse_dir)
    monitor_options = {
        "input": tmp_path / "in",
        "tables": plain_dir,
        "period": "2024Q3",
    }
    command("monitor", "totals", **monitor_options, warehouse=warehouse_dir)

    sql = "SELECT (SELECT sum(value) FROM cells) AS a, total AS b FROM running_totals"
    command("sql", sql, warehouse=warehouse_dir)
    assert "|7.0000|7.0000|" in capsys.readouterr().out


def test_query_writes_csv(spark, command, plain_dir, tmp_path):
    options = {"tables": plain_dir, "run_date": "2019-01-01"}
    command("query", "active_mechanisms", **options, csv=tmp_path / "result")
    assert spark.read.csv(str(tmp_path / "result"), header=True).count() == 4


def test_query_writes_outputs_and_validates_options(command, tmp_path):
    tables = write_tables(
        tmp_path, BASE_REFERENCES | {"flat_rows": [make_submitted_row(1, 1, "5")]}
    )
    command(
        "query",
        "partner_feedback",
        tables=tables,
        output=tmp_path,
        stamp="2026-03-04 a",
    )
    assert list((tmp_path / "2026-03-04 a" / "notices").glob("part-*"))
    for name, options, expected_error in [
        ("partner_feedback", {}, "needs --output"),
        ("inbox_structure_check", {}, "needs --period"),
        ("top_sites", {"country": "Land"}, "takes no --country"),
    ]:
        with pytest.raises(SystemExit, match=expected_error):
            command("query", name, tables=tables, **options)


def test_loads_releases_and_cohort_accepts_extra_columns(
    spark, command, tmp_path, capsys
):
    files = {
        "NAT_SUBNAT.txt": "country\ttargets\nLand\t4321\nOther\t1\n",
        "A_list.csv": "Site,Current Status\nclinic,Active\n",
    }
    landing_dir = write_files(tmp_path / "in", files)
    warehouse_dir = tmp_path / "stored"
    command(
        "load-releases", input=landing_dir, warehouse=warehouse_dir, countries="Land"
    )
    command("sql", "SELECT sum(targets) FROM natsubnat", warehouse=warehouse_dir)
    assert "4321.0" in capsys.readouterr().out

    output_dir = tmp_path / "out"
    command(
        "cohort",
        input=landing_dir,
        pattern=".*csv",
        output=output_dir,
        column="facility_uuid=x,site",
    )
    cohort_df = spark.read.csv(str(output_dir / "cohort"), header=True)
    assert cohort_df.first().facility_uuid == "clinic"
