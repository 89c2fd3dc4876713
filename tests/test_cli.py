"""Tests for the CLI, run against the shared test SparkSession."""

import re
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from orderflow.cli import build_parser, main
from orderflow.jobs import JOBS


def test_options_are_parsed_using_job_parameter_types():
    parser = build_parser()
    args = parser.parse_args(
        "generate_dataset in --mean-units 3 --now 2025-01-02T03:04 --flawed".split()
    )
    assert (args.mean_units, args.now, args.flawed) == (
        3,
        datetime(2025, 1, 2, 3, 4),
        True,
    )
    assert (args.source, args.target, args.orders) == ("in", None, None)
    assert parser.parse_args(
        ["find_double_orders", "in", "--within", "90"]
    ).within == timedelta(seconds=90)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert sorted(re.findall(r"^\| `(\w+)` \|", readme, re.MULTILINE)) == sorted(JOBS)


def test_output_option_writes_all_result_rows(spark, small_shop, tmp_path):
    main(
        [
            "top_fraction_of_orders",
            small_shop,
            "--fraction",
            "0.5",
            "--output",
            str(tmp_path / "result"),
        ]
    )
    expected_df = JOBS["top_fraction_of_orders"](spark, small_shop, fraction=0.5)
    assert (
        spark.read.parquet(str(tmp_path / "result")).count() == expected_df.count() > 20
    )


def test_sql_command_resolves_declared_table_names(spark, awkward_shop, capsys):
    main(["sql", awkward_shop, "SELECT count(*) AS accounts FROM Customer"])
    assert re.findall(r"\w+", capsys.readouterr().out) == ["accounts", "25"]
