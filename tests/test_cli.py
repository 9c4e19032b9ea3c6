import re
from pathlib import Path
from shutil import copytree, ignore_patterns

import pytest

from scenelake.cli import main
from scenelake.jobs.migration import schema_version
from scenelake.plans.index import all_plans, all_statements
from scenelake.schemas import FEED_PAGE, GRANULE
from scenelake.sources.feed import write_page_files
from scenelake.sources.ledger import Ledger
from scenelake.sources.tables import read_table
from tests.support import assert_same_rows, collect_dicts, run_duckdb_query


def test_list_prints_every_plan_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_plans())
    assert all(len(line.split()) > 4 for line in lines)


def test_documentation_lists_every_plan():
    documented_plans = re.findall(
        r"^\| `(\w+)` \|",
        (Path(__file__).parents[1] / "docs" / "plans.md").read_text(),
        re.MULTILINE,
    )
    assert documented_plans == list(all_plans())


def test_run_applies_settings_and_writes_output(spark, sample_dir, tmp_path):
    main(
        [
            "run",
            "admission_budget",
            "--data",
            sample_dir,
            "--set",
            "budget=2",
            "--out",
            str(tmp_path / "out"),
        ]
    )
    assert {
        row["fetch_rank"] for row in spark.read.parquet(str(tmp_path / "out")).collect()
    } == {1, 2}
    with pytest.raises(SystemExit, match="no setting 'budgets'; it has: budget"):
        main(["run", "admission_budget", "--data", sample_dir, "--set", "budgets=2"])


def test_ledger_commands_end_to_end(spark, odd_dir, tmp_path, capsys):
    ledger_args = ["--ledger", str(tmp_path / "ledger")]
    pages_dir = str(tmp_path / "pages")
    write_page_files(read_table(spark, odd_dir, FEED_PAGE), pages_dir)
    (tmp_path / "fix-1.csv").write_text("uuid,title\nby-hand,Added by hand\n")
    path_args = [
        "--pages",
        pages_dir,
        "--files",
        f"{odd_dir}/product_file.parquet",
        "--store",
        str(tmp_path / "store"),
    ]

    main(["init", *ledger_args, "--data", odd_dir])
    main(
        [
            "acquire",
            *ledger_args,
            *path_args,
            "--today",
            "2021-04-12",
            "--main-only",
            "--out",
            str(tmp_path / "totals"),
        ]
    )
    [totals] = spark.read.parquet(str(tmp_path / "totals")).collect()
    decisions = [
        row["decision"]
        for row in run_duckdb_query(odd_dir, all_statements()["acquire_default_day"])
    ]
    assert (totals["inserted"], totals["skipped"]) == (
        decisions.count("INSERT"),
        decisions.count("SKIP"),
    )

    main(["load-csv", str(tmp_path), *ledger_args])
    main(["migrate", *ledger_args, "--to", "3"])
    main(["compact", "job", *ledger_args])
    main(
        [
            "sql",
            "SELECT title FROM granule WHERE uuid = :uuid",
            *ledger_args,
            "--set",
            "uuid=by-hand",
        ]
    )
    assert "Added by hand" in capsys.readouterr().out
    assert schema_version(Ledger(spark, ledger_args[1])) == 3


def test_plans_read_source_ledger_and_modify_it_only_with_work_dir(
    spark, odd_dir, tmp_path
):
    data_dir = str(
        copytree(
            odd_dir,
            tmp_path / "archive",
            ignore=ignore_patterns("granule.*", "job.*", "job_log.*"),
        )
    )
    main(["init", "--ledger", f"{data_dir}/ledger", "--data", odd_dir])
    main(
        [
            "apply-changes",
            f"{data_dir}/granule_change.parquet",
            "--ledger",
            f"{data_dir}/ledger",
        ]
    )
    rows_after_changes = run_duckdb_query(
        odd_dir, all_statements()["apply_granule_changes"]
    )

    validate = all_plans()["validate_stored_granules"]
    dry_run_rows = collect_dicts(validate(spark, data_dir))
    assert_same_rows(read_table(spark, data_dir, GRANULE), rows_after_changes)
    validate(spark, data_dir, work_dir=data_dir)
    assert_same_rows(read_table(spark, data_dir, GRANULE), dry_run_rows)
    assert any(row not in rows_after_changes for row in dry_run_rows)
