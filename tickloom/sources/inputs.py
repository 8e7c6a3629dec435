"""Batch and streaming readers for the input tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, regexp_replace
from pyspark.sql.types import StructType

from tickloom.session import materialize
from tickloom.sources.schemas import INPUT_SCHEMAS
from tickloom.sources.tables import AppendTable

# A ``data_dir`` of the form ``catalog:<schema>`` makes a job read its tables from that catalog schema.
CATALOG_PREFIX = "catalog:"


@dataclass(frozen=True)
class Overlay:
    """A base input location with per-table overrides, each a catalog table name or a reader function."""

    base: DataDir
    tables: Mapping[str, str | Callable[[], DataFrame]]


DataDir = str | Overlay


def get_table_override(
    data_dir: DataDir, name: str
) -> str | Callable[[], DataFrame] | None:
    """Return the override for table ``name`` from the outermost overlay that defines one, or ``None``."""
    return (
        data_dir.tables.get(name) or get_table_override(data_dir.base, name)
        if isinstance(data_dir, Overlay)
        else None
    )


def _get_base_location(data_dir: DataDir) -> str:
    return (
        _get_base_location(data_dir.base)
        if isinstance(data_dir, Overlay)
        else str(data_dir)
    )


def _resolve_source(
    data_dir: DataDir, name: str
) -> str | Callable[[], DataFrame] | None:
    """Return a table's catalog name or reader function, or ``None`` if it is read from the base directory."""
    base = _get_base_location(data_dir)
    return get_table_override(data_dir, name) or (
        f"{base.removeprefix(CATALOG_PREFIX)}.{name}"
        if base.startswith(CATALOG_PREFIX)
        else None
    )


def _cast_to_schema(rows: DataFrame, name: str) -> DataFrame:
    return rows.select(
        *(
            col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(INPUT_SCHEMAS[name])
        )
    )


def read_input(
    spark: SparkSession, data_dir: DataDir, name: str, path: str | None = None
) -> DataFrame:
    """Read an input table with its declared schema, from ``path``, the catalog or ``<data_dir>/<name>.parquet``."""
    if path is None and (source := _resolve_source(data_dir, name)):
        return (
            _cast_to_schema(spark.table(source), name)
            if isinstance(source, str)
            else source()
        )
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        path or f"{_get_base_location(data_dir)}/{name}.parquet"
    )


def stream_input(
    spark: SparkSession,
    data_dir: DataDir,
    name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a stream that picks up new files as they arrive."""
    reader = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )
    if isinstance(source := _resolve_source(data_dir, name), str):
        return _cast_to_schema(reader.table(source), name)
    # The file source requires a directory or a glob. Using a glob also supports single-file tables.
    return reader.schema(INPUT_SCHEMAS[name]).parquet(
        f"{_get_base_location(data_dir)}/{{{name}.parquet}}"
    )


@contextmanager
def unseen_rows(rows: DataFrame, seen_files: AppendTable) -> Iterator[DataFrame]:
    """Yield the rows from new or modified files, and mark those files as seen if the ``with`` block succeeds.

    Other files are not read. If the source is not file-based, all rows are yielded every time.
    """
    try:
        files = rows.select(
            *(
                f"_metadata.file_{attr}"
                for attr in ("path", "size", "modification_time")
            )
        ).distinct()
    except AnalysisException:
        files = None
    if files is not None and seen_files.exists():
        files = materialize(files.join(seen_files.read(), files.columns, "left_anti"))
        rows = rows.where(
            col("_metadata.file_path").isin(
                [file.file_path for file in files.collect()]
            )
        )
    yield rows
    if files is not None:
        seen_files.append(files)


def scan_prices(
    spark: SparkSession,
    path: str,
    symbols: Sequence[str],
    start: date,
    end: date,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read price bars for ``symbols`` from ``start`` (inclusive) to ``end`` (exclusive), in any Spark format."""
    bars = spark.read.load(path, file_format, INPUT_SCHEMAS["price_bars"], **options)
    start_ts, end_ts = (
        lit(day.isoformat()).cast("timestamp_ntz") for day in (start, end)
    )
    bar_time = col("bar_time")
    return bars.where(
        col("symbol").isin(list(symbols)) & (bar_time >= start_ts) & (bar_time < end_ts)
    )


def scan_golden_files(spark: SparkSession, path: str) -> DataFrame:
    """Read evaluation files named ``<symbol>.jsonl`` into the ``golden_lines`` schema, one row per line."""
    return spark.read.text(path).select(
        monotonically_increasing_id().alias("line_id"),
        regexp_replace("_metadata.file_name", r"\.jsonl$", "").alias("symbol"),
        col("value").alias("line_text"),
    )
