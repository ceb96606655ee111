from datetime import date

import pytest

from hopfare import cli
from tests.support import JOBS, REFERENCE_SQL, assert_matches_sql


def test_options_are_parsed_using_job_parameter_types():
    parse_args = cli.build_parser().parse_args
    assert parse_args(
        ["settle_days", "tables", "--last-day", "2024-03-09"]
    ).last_day == date(2024, 3, 9)
    assert parse_args(["nearest_stores", "tables", "--count", "5"]).count == 5
    assert parse_args(["nearest_stores", "tables"]).count == 3


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert JOBS.keys() <= set(capsys.readouterr().out.split())


def test_save_option_writes_result_as_parquet(spark, sample, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    output_path = str(tmp_path / "edges")
    cli.main(["canonical_edges", sample, "--save", output_path])
    assert_matches_sql(
        spark.read.parquet(output_path), sample, REFERENCE_SQL["canonical_edges"]
    )
