"""Output tables with atomic commits, safe against job failures and retries.

Overwriting plain files in place risks data loss on a crash. Instead, each write goes to the next numbered
directory, ``<table>/commit=<n>``, and is committed once Spark writes its ``_SUCCESS`` marker there. A write
may have a label, such as a batch id, which makes it idempotent. Writes never list earlier commits, so their
cost doesn't grow with the table's history. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import count
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class Commit:
    """Metadata for one write. ``inherited`` maps each unchanged partition to the commit that stores its data."""

    number: int
    path: str
    label: str
    schema: dict
    inherited: dict[str, int]


def upsert_by_key(*keys: str) -> MergeFunction:
    """Return a merge function that upserts incoming rows, replacing stored rows with the same ``keys``."""
    return lambda stored, incoming: stored.join(
        incoming, list(keys), "left_anti"
    ).unionByName(incoming)


def symbol_bucket() -> Column:
    """Hash ``symbol`` into one of 16 buckets, to partition tables that are updated per symbol."""
    return pmod(xxhash64("symbol"), lit(16))


class _Table:
    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        name: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
        **write_options: str,
    ) -> None:
        self.spark = spark
        self.partition_by = partition_by
        self.file_format = file_format
        self._options = write_options
        self._at = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._at(base_dir, name).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.path = self._files.makeQualified(self._at(base_dir, name)).toString()
        self._taken = 0

    def commits(self) -> list[Commit]:
        """Return the completed commits, oldest first."""
        return list(self._completed(range(1, self._next_number())))

    def latest(self) -> Commit | None:
        return next(self._completed(range(self._next_number() - 1, 0, -1)), None)

    def exists(self) -> bool:
        return self.latest() is not None

    def find(self, label: str) -> Commit | None:
        """Return the completed commit with this label, if any."""
        return (
            next(
                self._completed(map(int, self._names(f"{self._attempts(label)}/*"))),
                None,
            )
            if label
            else None
        )

    def read_commit(self, commit: Commit) -> DataFrame:
        """Read the rows written by ``commit``."""
        return self._load([commit.path], commit)

    def _current(self) -> Commit:
        if commit := self.latest():
            return commit
        raise FileNotFoundError(f"Nothing has been written to {self.path}")

    def _folder(self, number: int) -> str:
        return f"{self.path}/commit={number:06d}"

    def _attempts(self, label: str) -> str:
        return f"{self.path}/_labels/label={quote(label, safe='')}"

    def _next_number(self) -> int:
        """Find the next commit number by exponential search from the last one seen. Numbers are contiguous."""

        def is_unused(offset: int) -> bool:
            return not self._files.exists(self._at(self._folder(self._taken + offset)))

        upper_bound = next(
            1 << exponent for exponent in count() if is_unused(1 << exponent)
        )
        self._taken += (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_unused)
            - 1
        )
        return self._taken + 1

    def _completed(self, commit_numbers: Iterable[int]) -> Iterable[Commit]:
        for number in commit_numbers:
            if self._files.exists(self._at(self._folder(number), "_SUCCESS")):
                stream = self._files.open(
                    self._at(self._folder(number), "_commit.json")
                )
                metadata = json.loads(stream.readAllBytes())
                stream.close()
                yield Commit(number, self._folder(number), **metadata)

    def _write(
        self, df: DataFrame, label: str, inherited: dict[str, int] | None = None
    ) -> Commit:
        if existing_commit := self.find(label):
            return existing_commit
        number = self._next_number()
        # Store the schema so readers can skip schema inference and read empty commits.
        metadata = {
            "label": label,
            "schema": df.schema.jsonValue(),
            "inherited": inherited or {},
        }
        stream = self._files.create(
            self._at(self._folder(number), "_commit.json"), False
        )
        stream.write(json.dumps(metadata).encode())
        stream.close()
        if label:
            self._files.createNewFile(self._at(self._attempts(label), str(number)))
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(
            self._folder(number),
            self.file_format,
            "append",
            self.partition_by,
            **self._options,
        )
        return Commit(number, self._folder(number), **metadata)

    def _load(self, paths: Sequence[str], latest_commit: Commit) -> DataFrame:
        schema = StructType.fromJson(latest_commit.schema)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.load(
            list(paths), self.file_format, schema, basePath=self.path
        ).select(schema.names)

    def _names(self, pattern: str) -> list[str]:
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._at(pattern)) or []
        ]


class SnapshotTable(_Table):
    """A table where each commit is a full snapshot. Earlier snapshots remain readable."""

    def read(self) -> DataFrame:
        return self.read_commit(self._current())

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table's data and schema, and return the stored rows."""
        return self.read_commit(self._write(df, label))

    def upsert(
        self, df: DataFrame, merge_fn: MergeFunction, label: str = ""
    ) -> DataFrame:
        """Merge ``df`` into the stored rows using ``merge_fn``, and return the new snapshot."""
        return self.replace(merge_fn(self.read(), df) if self.exists() else df, label)


class AppendTable(_Table):
    """An append-only table."""

    def read(self) -> DataFrame:
        return self._load([commit.path for commit in self.commits()], self._current())

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append ``df`` and return the written rows."""
        return self.read_commit(self._write(df, label))

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Append only the rows whose ``keys`` are not already in the table, and return the written rows."""
        return self.append(
            df.join(self.read(), list(keys), "left_anti") if self.exists() else df
        )


class PartitionedTable(_Table):
    """A table with a small number of time or bucket partitions. Writes overwrite only the affected partitions.

    If ``keep`` is set, this instance retains the last ``keep`` versions it wrote of each partition and deletes
    its older ones. Versions written by other instances are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        name: str,
        partition_by: str,
        keep: int | None = None,
    ) -> None:
        super().__init__(spark, base_dir, name, partition_by)
        self._keep = keep
        self._written = defaultdict(deque)

    def partitions_of(self, df: DataFrame) -> list[str]:
        return df.agg(collect_set(col(self.partition_by).cast("string"))).first()[0]

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        commit = self._current()
        selected = [
            item
            for item in self._holders(commit).items()
            if partitions is None or item[0] in partitions
        ]
        return self._load(
            [
                f"{self._folder(number)}/{self.partition_by}={value}"
                for value, number in selected
            ],
            commit,
        )

    def replace(
        self, partitions: Sequence[str], df: DataFrame, label: str = ""
    ) -> None:
        """Overwrite ``partitions`` with ``df``."""
        if self.find(label):
            return
        commit_by_partition = self._holders(latest) if (latest := self.latest()) else {}
        inherited = {
            value: number
            for value, number in commit_by_partition.items()
            if value not in partitions
        }
        commit = self._write(df.hint("rebalance", self.partition_by), label, inherited)
        for value in partitions if self._keep else ():
            self._written[value].append(f"{commit.path}/{self.partition_by}={value}")
            if len(self._written[value]) > self._keep:
                self._files.delete(self._at(self._written[value].popleft()), True)

    def upsert(
        self, df: DataFrame, merge_fn: MergeFunction, label: str = ""
    ) -> list[str]:
        """Merge ``df`` into the affected partitions and return their partition values. Evaluates ``df`` twice."""
        affected_partitions = self.partitions_of(df)
        self.replace(
            affected_partitions,
            merge_fn(self.read(affected_partitions), df) if self.exists() else df,
            label,
        )
        return affected_partitions

    def _holders(self, commit: Commit) -> dict[str, int]:
        partition_dirs = self._names(f"{commit.path}/{self.partition_by}=*")
        return commit.inherited | {
            name.partition("=")[2]: commit.number for name in partition_dirs
        }
