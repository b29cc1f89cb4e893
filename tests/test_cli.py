"""End-to-end tests for the CLI commands."""

import re
from pathlib import Path

import pytest

from tests.samples import fact_row, write_tables
from tillhouse.cli import main
from tillhouse.plans.registry import JOBS


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_run_applies_job_options_and_writes_result(spark, run, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", fact_ventas=[fact_row("1", 1, price=10.0)]
    )
    assert "new_gross_profit" in run(
        "run",
        "restate_margin",
        data_dir,
        "--set",
        "margin=0.2",
        "--output-dir",
        tmp_path,
    )
    assert (
        spark.read.parquet(f"{tmp_path}/restate_margin_result.parquet")
        .first()
        .new_gross_profit
        == 2.0
    )


def test_every_job_is_listed_and_documented(run):
    assert [line.split()[0] for line in run("jobs").splitlines()] == list(JOBS)
    docs_path = Path(__file__).parent.parent / "docs" / "jobs.md"
    assert re.findall(r"^\| `(\w+)` \|", docs_path.read_text(), re.MULTILINE) == list(
        JOBS
    )


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("etl {0}/none.csv shop {0}/csv", "does not exist"),
        ("etl {0} shop {0}/csv --margin 40", "margin must lie between 0 and 1"),
        ("run star_join {0} --set margin=1", "has no option margin"),
        ("compact {0}", "no warehouse has been published"),
        ("roll-back {0} 3", "none numbered 3"),
        ("stream clean_lines {0} {0}/out", "needs the stored warehouse"),
    ],
)
def test_invalid_usage_exits_with_error_message(
    run, capsys, tmp_path, command, complaint
):
    with pytest.raises(SystemExit, match="1"):
        run(*command.format(tmp_path).split())
    assert complaint in capsys.readouterr().err
