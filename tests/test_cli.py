from __future__ import annotations

import pytest

from martwright.cli import main
from martwright.plans.staging.datasets import stg_orders
from martwright.plans.warehouse import Warehouse
from tests.comparing import rows
from tests.shops import at, valid_tables, write_shop


@pytest.fixture
def command(spark, tidy_shop, target):
    def run_cli(command_line: str, source: str = tidy_shop) -> int:
        return main(
            [*command_line.split(), "--source", source, "--target", target], spark
        )

    return run_cli


def test_exits_nonzero_on_check_failure_but_not_on_warning(command, tmp_path):
    tables = valid_tables()
    tables["raw_events"].append((302, 1, "wave", "/", at(1)))
    assert command("check staging", write_shop(tmp_path / "warned", **tables)) == 0
    tables["raw_products"].append((6, "Gift", "soaps", 0))
    invalid_source = write_shop(tmp_path / "failing", **tables)
    assert command("check staging", invalid_source) == 1
    assert (
        command("gated-build --today 2026-07-02 --select dim_products", invalid_source)
        == 1
    )
    assert (
        command("gated-build --today 2026-07-02 --select fct_events", invalid_source)
        == 0
    )


def test_freshness_fails_only_past_error_threshold(command):
    assert command("freshness --now 2026-09-01T23:00:00") == 0
    assert command("freshness --now 2026-09-01T23:00:01") == 1


def test_load_rejects_gaps_and_output_is_usable_as_source(spark, command, target):
    assert command("load orders --through 1") == 0
    assert command("load orders --day 3") == 1
    assert command("load customers --day 1") == 0
    assert rows(stg_orders(spark, target), "status") == [("completed",), ("placed",)]


def test_builds_updates_checks_and_queries_warehouse(
    spark, command, tidy_shop, target, capsys
):
    assert command("build --today 2026-07-01") == 0
    assert command("backfill --start 2026-07-02 --end 2026-07-03") == 0
    assert Warehouse(spark, target).table("fct_events").read().count() == 2
    assert command("events --today 2026-07-04 --unfinished") == 0
    assert command("nightly --day 2") == 0
    assert command("check stored-marts") == 0
    capsys.readouterr()
    query = "select status, last_name from fct_orders join stg_customers using (customer_id)"
    assert main(["sql", query, "--target", target, "--source", tidy_shop], spark) == 0
    assert main(["tables", "--target", target], spark) == 0
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|cancelled|Kell|" in stdout and "|snap_order_status|2|" in stdout


def test_runs_job_by_name_with_typed_settings(spark, tidy_shop, tmp_path, capsys):
    output = str(tmp_path / "result")
    command_line = "run daily_revenue_calendar --set start=2026-07-01 end=2026-07-03"
    assert (
        main([*command_line.split(), "--source", tidy_shop, "--output", output], spark)
        == 0
    )
    assert rows(spark.read.parquet(output), "orders_count") == [(0,), (2,)]
    assert main(["jobs"]) == 0
    assert "daily_revenue_calendar" in capsys.readouterr().out


def test_checked_nightly_respects_severity_overrides(command, tmp_path):
    tables = valid_tables()
    tables["order_syncs"].append((3, 12, 1, "teleported", at(1), at(1)))
    invalid_source = write_shop(tmp_path / "faulty", **tables)
    assert command("checked-nightly --day 1", invalid_source) == 1
    assert (
        command("checked-nightly --day 1 --severity *.status.*=warn", invalid_source)
        == 0
    )


def test_try_change_validates_sql_against_production(
    spark, command, tidy_shop, target, tmp_path
):
    assert command("build --today 2026-07-02 --select dim_products") == 0
    args = f"try-change --today 2026-07-02 --source {tidy_shop} --production {target}".split()
    for copies, exit_code in ((1, 0), (2, 1)):
        change = "dim_products=" + " union all ".join(
            copies * ["select * from {released}"]
        )
        assert (
            main([*args, "--target", f"{tmp_path}/trial", "--define", change], spark)
            == exit_code
        )


def test_sql_command_writes_full_result_to_output(spark, command, tmp_path, target):
    assert command("load activity --through 2") == 0
    assert command("load activity --day 4") == 1
    query = "select explode(sequence(1, 150)) from fct_events"
    output = str(tmp_path / "result")
    assert main(["sql", query, "--target", target, "--output", output], spark) == 0
    assert spark.read.parquet(output).count() == 300
