"""Tests for the command-line interface."""

import pytest

from pressmark import cli, session
from tests.support import collect_tuples


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    """Let the CLI reuse the test SparkSession without changing its configuration."""
    monkeypatch.setattr(session, "SETTINGS", {})


def test_every_job_prints_help(capsys):
    for name, job in cli.discover_all_jobs().items():
        with pytest.raises(SystemExit) as exc_info:
            cli.main([name, "--help"])
        assert (
            exc_info.value.code == 0
            and job.__doc__.split()[0] in capsys.readouterr().out
        )


def test_passes_options_to_job_and_saves_result(spark, tables, tmp_path, capsys):
    folder = tables(
        tags=[
            {"tag_id": key, "tag_name": name}
            for key, name in enumerate(["Oak", "Elm", "Cork oak"])
        ]
    )
    options = [
        "--table",
        "tags",
        "--where",
        '[["tag_name", "contains", "oak"]]',
        "--cap",
        "1",
    ]
    assert (
        cli.main(["table_page", folder, *options, "--save", str(tmp_path / "page")])
        == 0
    )
    assert "Cork oak" in capsys.readouterr().out
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "page")), "tag_id", "n_matching"
    ) == [(2, 2)]


def test_expected_failure_prints_error_and_exits_nonzero(tmp_path, capsys):
    assert (
        cli.main(["search_pages_by_word", str(tmp_path), "--latest", "--word", "oak"])
        == 1
    )
    assert "no complete version" in capsys.readouterr().err
