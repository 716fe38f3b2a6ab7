"""The command line lists the jobs and runs one."""

from __future__ import annotations

from cardlens.__main__ import main
from cardlens.jobs import all_jobs
from tests.conftest import tables


def test_list_names_the_jobs(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "keyword_counts" in out and "price_model" in out and "drop_merge" in out
    assert "labelled_split" not in all_jobs()


def test_run_shows_rows(spark, capsys):
    assert main(["run", "vocabulary_sizing", tables("sf0.01"), "--show", "5"]) == 0
    assert "type_words" in capsys.readouterr().out


def test_unknown_job_is_refused(capsys):
    assert main(["run", "no_such_job", "/nowhere"]) == 2


def test_run_writes_parquet(spark, tmp_path):
    out = str(tmp_path / "sizing")
    assert main(["run", "vocabulary_sizing", tables("sf0.01"), "--out", out]) == 0
    assert sorted(r["vocabulary"] for r in spark.read.parquet(out).collect()) == ["keywords", "type_words"]
