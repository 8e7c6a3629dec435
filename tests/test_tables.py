"""Tests that output table writes are atomic and idempotent."""

import shutil
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tickloom.sources.tables import (
    AppendTable,
    PartitionedTable,
    SnapshotTable,
    upsert_by_key,
)

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(
        rows, "key string, month date, value int"
    )


def read_sorted_rows(table) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()))


def test_replace_changes_data_and_schema_and_retains_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "t")
    table.replace(spark.range(2))
    table.replace(spark.sql("SELECT 'new' AS word"))
    assert read_sorted_rows(table) == [("new",)]
    assert table.read_commit(table.commits()[0]).count() == 2


def test_failed_write_is_not_committed_and_can_be_retried(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "t")
    table.replace(spark.range(1))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).where(assert_true(col("id") < 99).isNull()), "second"
        )
    assert read_sorted_rows(table) == [(0,)]
    table.replace(spark.range(5, 6), "second")
    assert read_sorted_rows(table) == [(5,)]


def test_labelled_append_is_idempotent(spark, tmp_path, frame):
    table = AppendTable(spark, str(tmp_path / "a folder"), "t")
    for _ in range(2):
        table.append(frame(("a", JANUARY, 1)), "run 7/*: {ç}=%")
    assert read_sorted_rows(table) == [("a", JANUARY, 1)]


def test_append_new_skips_existing_keys(spark, tmp_path, frame):
    table = AppendTable(spark, str(tmp_path), "t")
    table.append_new(frame(("a", JANUARY, 1)), ["key"])
    table.append_new(frame(("a", JANUARY, 2), ("b", JANUARY, 3)), ["key"])
    assert read_sorted_rows(table) == [("a", JANUARY, 1), ("b", JANUARY, 3)]


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path, frame):
    table = PartitionedTable(spark, str(tmp_path), "t", "month")
    merge = upsert_by_key("key", "month")
    table.upsert(frame(), merge)
    assert read_sorted_rows(table) == []
    table.upsert(
        frame(("a", JANUARY, 1), ("a", FEBRUARY, 2), ("b", FEBRUARY, 3)), merge
    )
    table.upsert(frame(("a", FEBRUARY, 4), ("c", FEBRUARY, 5)), merge)
    assert {row.month for row in table.read_commit(table.commits()[-1]).collect()} == {
        FEBRUARY
    }
    table.upsert(frame(), merge)
    assert read_sorted_rows(table) == [
        ("a", JANUARY, 1),
        ("a", FEBRUARY, 4),
        ("b", FEBRUARY, 3),
        ("c", FEBRUARY, 5),
    ]


def test_read_raises_when_table_has_no_commits(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        SnapshotTable(spark, str(tmp_path), "t").read()


class CountingFileSystem:
    """File system wrapper that counts calls and listed entries."""

    def __init__(self, file_system) -> None:
        self.files, self.cost = file_system, 0

    def __getattr__(self, name: str):
        def wrapper(*args):
            result = getattr(self.files, name)(*args)
            self.cost += 1 + (len(result or []) if name == "globStatus" else 0)
            return result

        return wrapper


def test_upsert_file_system_cost_is_independent_of_commit_count(spark, tmp_path, frame):
    table = PartitionedTable(spark, str(tmp_path), "t", "month")
    table._files = CountingFileSystem(table._files)

    def measure_upsert_cost(label: str) -> int:
        table._files.cost = 0
        table.upsert(frame((label, JANUARY, 1)), upsert_by_key("key"), label)
        return table._files.cost

    _ = measure_upsert_cost("first")
    baseline_cost = measure_upsert_cost("second")
    for commit_number in range(3, 1_001):
        shutil.copytree(
            tmp_path / "t/commit=000002", tmp_path / f"t/commit={commit_number:06d}"
        )
    # Finding another writer's latest commit, as after a restart, takes two probes per doubling of the commit count.
    assert measure_upsert_cost("catching up") <= baseline_cost + 2 * 10
    assert measure_upsert_cost("late") == baseline_cost
    assert len(read_sorted_rows(table)) == 4


def test_writer_deletes_only_its_own_superseded_partitions(spark, tmp_path, frame):
    PartitionedTable(spark, str(tmp_path), "t", "month").upsert(
        frame(("a", JANUARY, 0)), upsert_by_key("key")
    )
    table = PartitionedTable(spark, str(tmp_path), "t", "month", keep=2)
    for value in (1, 2, 3):
        table.upsert(frame(("b", JANUARY, value)), upsert_by_key("key"))
    assert sorted(
        int(path.parent.name[-6:]) for path in tmp_path.glob("t/*/month=*")
    ) == [1, 3, 4]
    assert read_sorted_rows(table) == [("a", JANUARY, 0), ("b", JANUARY, 3)]
    table.replace([str(JANUARY)], frame())
    assert read_sorted_rows(table) == []
