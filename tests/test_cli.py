from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clickloom import cli
from clickloom.jobs import JOBS
from clickloom.settings import DATABASE_USER, get_setting
from tests.support import configured


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_cli_options_are_derived_from_job_signature():
    parse_args = cli.build_parser().parse_args
    assert parse_args("page_flow_depth --source s --flow 4 5".split()).flow == [4, 5]
    assert (
        parse_args(
            "scripted_session_pairs --source s --min-jaccard 0.9".split()
        ).min_jaccard
        == 0.9
    )
    assert parse_args("action_quarantine --source s --strict".split()).strict is True
    assert parse_args("action_quarantine --source s".split()).output is None


def test_every_job_has_help_and_readme_entry(capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    parser = cli.build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "--source" in capsys.readouterr().out
        assert f"`{name}`" in readme


def test_spark_property_overrides_environment_variable(spark, monkeypatch):
    assert get_setting(spark, DATABASE_USER, "nobody") == "nobody"
    monkeypatch.setenv("CLICKLOOM_DATABASE_USER", "from environment")
    assert get_setting(spark, DATABASE_USER) == "from environment"
    with configured(spark, {"spark.clickloom.database.user": "from property"}):
        assert get_setting(spark, DATABASE_USER) == "from property"
