"""End-to-end pipeline and CLI tests on two small synthetic deliveries with hand-computed results."""

import json
import os

import pytest

from starload import cli
from starload.analytics.reports import units_by_year_branch
from starload.model import BRANCH, DATE, DEALER, MODEL, SALE_ID_COLUMNS
from starload.scratch import unique_name
from starload.sources.database import embedded_database
from starload.warehouse.facts import FactTable
from starload.warehouse.landing import landing_table
from starload.warehouse.refresh import Audit, Warehouse
from tests.builders import HEADER, file_mtimes, write_csv
from tests.comparison import to_multiset

FIRST_BATCH = [
    'BR01,DLR01,Alp-M1,300,3,DT00001,30,12,2019,North,"Ames, Bell Cars",Alpha',
    "BR02,DLR02,Bet-M2,500,2,DT00001,31,12,2019,South,Cole Cars,Beta",
    "BR01,DLR02,Alp-M3,100,1,DT00002,2,1,2020,North,Cole Cars,Alpha",
]
# A branch rename, a row with new dimension members, and a late-arriving row skipped by the watermark.
SECOND_BATCH = [
    'BR01,DLR01,Alp-M1,800,4,DT00003,3,1,2020,North Hub,"Ames, Bell Cars",Alpha',
    "AA09,ZZ09,GAMM9,101,2,DT00004,4,1,2020,East,Dunn Cars,Gamma",
    "BR02,DLR02,Bet-M2,250,1,DT00002,2,1,2020,South,Cole Cars,Beta",
]
AUDIT_AFTER_FIRST_BATCH = Audit("DT00002", 3, 3, 3, 2, 2, 3, 2, 3, 900, 6)
AUDIT_AFTER_SECOND_BATCH = Audit("DT00004", 6, 5, 5, 3, 3, 4, 4, 5, 1801, 12)


@pytest.fixture
def deliver(tmp_path):
    def write_delivery(delivery_no, lines):
        write_csv(
            tmp_path / "inbox" / f"delivery_no={delivery_no}" / "sales.csv",
            [HEADER, *lines],
        )
        return str(tmp_path / "inbox")

    return write_delivery


def test_two_deliveries_build_expected_star_schema(spark, warehouse, deliver, tmp_path):
    assert warehouse.refresh(deliver(1, FIRST_BATCH)) == AUDIT_AFTER_FIRST_BATCH
    initial_partitions = warehouse.silver.partitions()
    inbox = deliver(2, SECOND_BATCH)
    assert warehouse.refresh(inbox) == AUDIT_AFTER_SECOND_BATCH
    assert initial_partitions.items() < warehouse.silver.partitions().items()

    expected_dimensions = {
        BRANCH: [("BR01", "North Hub", 1), ("BR02", "South", 2), ("AA09", "East", 3)],
        DEALER: [
            ("DLR01", "Ames, Bell Cars", 1),
            ("DLR02", "Cole Cars", 2),
            ("ZZ09", "Dunn Cars", 3),
        ],
        MODEL: [
            ("Alp-M1", "Alp", 1),
            ("Alp-M3", "Alp", 2),
            ("Bet-M2", "Bet", 3),
            ("GAMM9", "GAMM9", 4),
        ],
        DATE: [("DT00001", 1), ("DT00002", 2), ("DT00003", 3), ("DT00004", 4)],
    }
    for dimension, expected in expected_dimensions.items():
        assert to_multiset(warehouse.star.dimension(dimension)) == to_multiset(expected)
    assert to_multiset(warehouse.star.fact.read()) == to_multiset(
        [
            (300, 3, 100.0, 1, 1, 1, 1),
            (500, 2, 250.0, 2, 3, 2, 1),
            (100, 1, 100.0, 1, 2, 2, 2),
            (800, 4, 200.0, 1, 1, 1, 3),
            (101, 2, 50.5, 3, 4, 3, 4),
        ]
    )
    assert units_by_year_branch(spark.table(warehouse.silver.name)).collect() == [
        (2019, "North", 3),
        (2019, "South", 2),
        (2020, "North Hub", 4),
        (2020, "East", 2),
        (2020, "North", 1),
    ]

    mtimes_before = file_mtimes(tmp_path)
    assert warehouse.refresh(inbox) == AUDIT_AFTER_SECOND_BATCH
    assert file_mtimes(tmp_path) == mtimes_before
    assert warehouse.refresh(inbox, full=True) == AUDIT_AFTER_SECOND_BATCH


def test_refresh_supports_relative_paths_and_new_catalog_per_run(
    spark, deliver, tmp_path
):
    def open_warehouse():
        location = os.path.relpath(tmp_path / "dealer's warehouse")
        return Warehouse(spark, location, unique_name("silver"), unique_name("gold"))

    assert (
        open_warehouse().refresh(os.path.relpath(deliver(1, FIRST_BATCH)))
        == AUDIT_AFTER_FIRST_BATCH
    )
    assert (
        open_warehouse().refresh(os.path.relpath(deliver(2, SECOND_BATCH)))
        == AUDIT_AFTER_SECOND_BATCH
    )
    assert (
        open_warehouse()
        .star.described_facts()
        .filter("branch_name = 'North Hub'")
        .count()
        == 3
    )


def test_refresh_through_sql_landing_table(spark, warehouse, deliver):
    with embedded_database(spark) as database:
        table = landing_table(database, "landing")
        assert (
            warehouse.refresh(deliver(1, FIRST_BATCH), through=table)
            == AUDIT_AFTER_FIRST_BATCH
        )
        assert (
            warehouse.refresh(deliver(2, SECOND_BATCH), through=table)
            == AUDIT_AFTER_SECOND_BATCH
        )
        assert database.count("landing") == AUDIT_AFTER_SECOND_BATCH.landing_rows
        assert (
            warehouse.recover_late_rows(through=table).fact_rows
            == AUDIT_AFTER_SECOND_BATCH.landing_rows
        )


def test_refresh_resumes_after_fact_merge_failure(warehouse, deliver, monkeypatch):
    def failing_merge(*_):
        raise OSError("staged failure")

    warehouse.refresh(deliver(1, FIRST_BATCH))
    inbox = deliver(2, SECOND_BATCH)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FactTable, "merge", failing_merge)
        warehouse.refresh(inbox)
    assert warehouse.refresh(inbox) == AUDIT_AFTER_SECOND_BATCH


@pytest.mark.parametrize("token", ["DT00001", ""])
def test_late_row_recovery_loads_facts_without_reverting_rename(
    warehouse, deliver, token
):
    warehouse.refresh(deliver(1, FIRST_BATCH + SECOND_BATCH))
    warehouse.landing.load(deliver(2, [FIRST_BATCH[0].replace("DT00001", token)]))
    assert warehouse.recover_late_rows().fact_rows == 7
    facts_df = warehouse.star.described_facts()
    columns = [*SALE_ID_COLUMNS, "revenue"]
    assert to_multiset(facts_df.select(columns)) == to_multiset(
        warehouse.landing.read().select(columns)
    )
    assert {
        row.branch_name for row in facts_df.filter("branch_id = 'BR01'").collect()
    } == {"North Hub"}


def test_initial_refresh_handles_empty_inbox(warehouse, deliver, tmp_path):
    assert warehouse.refresh(str(tmp_path / "inbox")) == Audit("DT00000", *[0] * 10)
    assert warehouse.refresh(deliver(1, FIRST_BATCH)) == AUDIT_AFTER_FIRST_BATCH


def test_cli_runs_warehouse_maintenance_commands(spark, deliver, tmp_path, capsys):
    schema_options = [
        "--silver-schema",
        unique_name("silver"),
        "--gold-schema",
        unique_name("gold"),
    ]

    def run_cli(command, *args):
        cli.main([command, str(tmp_path / "warehouse"), *args, *schema_options])
        return capsys.readouterr().out

    assert (
        json.loads(run_cli("refresh", deliver(1, FIRST_BATCH)))
        == AUDIT_AFTER_FIRST_BATCH._asdict()
    )
    run_cli("compact")
    assert "/bronze/sales/" in run_cli("unused")
    assert json.loads(run_cli("recover")) == AUDIT_AFTER_FIRST_BATCH._asdict()


def test_cli_forwards_options_to_stream_and_withdraw(spark, tmp_path, monkeypatch):
    calls = []
    monkeypatch.setattr(cli, "load_warehouse", lambda *args: calls.append(args))
    monkeypatch.setattr(Warehouse, "withdraw", lambda *args: calls.append(args))
    options = [
        "--intake",
        "deliveries",
        "--clean",
        "--silver-schema",
        unique_name("silver"),
    ]
    options += ["--gold-schema", unique_name("gold")]
    cli.main(["stream", str(tmp_path), "inbox", "--crlf", *options])
    cli.main(["withdraw", str(tmp_path), "4", *options])
    assert [call[1:] for call in calls] == [("inbox", "\r\n"), (4,)]
    assert {(warehouse.intake, warehouse.clean) for warehouse, *_ in calls} == {
        ("deliveries", True)
    }


def test_cli_lists_and_runs_jobs(spark, small_dir, tmp_path, capsys):
    cli.main(["jobs"])
    assert "row_count_audit" in capsys.readouterr().out
    cli.main(
        ["run", "row_count_audit", small_dir, "--output", str(tmp_path / "counts")]
    )
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 7
