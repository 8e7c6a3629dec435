"""Tests for the corpus job CLI. All secrets are dummy values."""

import pytest

from tests.llm.corpus import documents
from tests.support import settings
from tickloom.llm.cli import main, start_session
from tickloom.llm.queries import JOBS, SECRET_SETTING, surrogate_secret
from tickloom.sources.tables import SnapshotTable


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)


def test_job_writes_output_files_and_report(spark, tmp_path):
    documents(spark, ["one", "two"]).write.parquet(f"{tmp_path}/documents.parquet")
    main(
        ["hash_shards", "--data-dir", str(tmp_path), "--output-dir", f"{tmp_path}/out"]
    )
    report = SnapshotTable(spark, f"{tmp_path}/out", "hash_shards").read()
    assert sorted(report.collect()) == [(0, "b", 0, 4), (1, "b", 0, 4)]
    assert sorted(
        row.text for row in spark.read.parquet(f"{tmp_path}/out/shards").collect()
    ) == ["one", "two"]


def test_reads_secret_from_file_and_rejects_blank_file(spark, tmp_path):
    (tmp_path / "secret").write_text("made up\n")
    (tmp_path / "blank").write_text("\n")
    with settings(spark, {SECRET_SETTING: "earlier"}):
        assert surrogate_secret(start_session("test", tmp_path / "secret")) == "made up"
        with pytest.raises(ValueError):
            start_session("test", tmp_path / "blank")


def test_default_secret_logs_warning(spark, caplog):
    surrogate_secret(spark)
    assert SECRET_SETTING in caplog.text
