"""Jobs that process the stored snapshots of the train and test tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tickloom.operators.changes import apply_changes, change_feed
from tickloom.operators.joins import join_lookup
from tickloom.operators.samples import (
    decode_samples,
    filter_to_snapshots,
    is_fit_sample,
    compute_label_scalers,
    get_latest_data_versions,
    number_samples,
    filter_valid_samples,
)
from tickloom.session import materialize, resolve_output_dir
from tickloom.sizing import repartition_if_small
from tickloom.sources.inputs import DataDir, get_table_override, read_input
from tickloom.sources.tables import (
    PartitionedTable,
    SnapshotTable,
    upsert_by_key,
    symbol_bucket,
)

SAMPLE_KEYS = ("symbol", "sample_id")
PAYLOAD_COLUMNS = ("dataset", "bar_time", "sequence", "target", "target_unscaled")


def _decode_latest_snapshots(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    if load_override := get_table_override(data_dir, "current_samples"):
        return decode_samples(load_override())
    snapshots = read_input(spark, data_dir, "stored_samples")
    return decode_samples(
        repartition_if_small(
            filter_to_snapshots(snapshots, get_latest_data_versions(snapshots)),
            "sample_id",
        )
    )


def current_samples(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the valid, decoded samples from each symbol's latest snapshot. Materialize the result before reuse."""
    return filter_valid_samples(_decode_latest_snapshots(spark, data_dir)).drop(
        "update_timestamp_utc"
    )


def load_sample_tables(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Decode and number each symbol's current samples, writing invalid ones to ``rejected_samples``.

    A symbol's unscaled labels are retained only if all of its samples have one.
    """
    decoded_samples = materialize(_decode_latest_snapshots(spark, data_dir))
    rejected_samples = decoded_samples.where("reject_reason IS NOT NULL").drop(
        "sequence"
    )
    SnapshotTable(
        spark, resolve_output_dir(spark, output_dir), "rejected_samples"
    ).replace(rejected_samples)
    valid_samples = filter_valid_samples(decoded_samples)
    label_scalers = compute_label_scalers(valid_samples).select("symbol", "label_min")
    return join_lookup(
        number_samples(valid_samples, ["symbol", "dataset"]), label_scalers, ["symbol"]
    ).selectExpr(
        "symbol",
        "dataset",
        "sample_no",
        "sample_id",
        "data_version",
        "bar_time",
        "sequence",
        "target",
        "if(label_min IS NOT NULL, target_unscaled, NULL) AS target_unscaled",
    )


def validation_tail_split(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Hold out the last 10% of each symbol's training samples for validation."""
    train_samples = current_samples(spark, data_dir).where("dataset = 'train'")
    numbered_samples = number_samples(
        materialize(train_samples.select(*SAMPLE_KEYS, "bar_time", "target"))
    )
    subset = when(is_fit_sample(), "fit").otherwise("validation")
    return numbered_samples.select(
        "symbol", "sample_no", "sample_id", subset.alias("subset"), "target"
    )


def fit_label_scalers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Fit a min-max scaler to each symbol's stored labels, for samples saved without a scaler."""
    return compute_label_scalers(current_samples(spark, data_dir))


def sample_change_feed(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    from_version: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the row changes between consecutive snapshots, and return those at or after ``from_version``."""
    changes = change_feed(
        read_input(spark, data_dir, "stored_samples"), *SAMPLE_KEYS, PAYLOAD_COLUMNS
    )
    table = SnapshotTable(
        spark,
        resolve_output_dir(spark, output_dir),
        "sample_changes",
        partition_by="data_version",
    )
    feed = table.replace(changes)
    return (
        feed
        if from_version is None
        else feed.where(col("data_version") >= from_version)
    )


def merge_sample_changes(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Incrementally merge sample changes into a downstream replica, from each symbol's last applied version.

    Only symbols with a newer snapshot are compared, and only the buckets that contain them are rewritten.
    """
    output_path = resolve_output_dir(spark, output_dir)
    replica = PartitionedTable(spark, output_path, "sample_copy", "bucket")
    checkpoint_table = SnapshotTable(spark, output_path, "sample_copy_versions")
    snapshots = read_input(spark, data_dir, "stored_samples")
    latest_versions = get_latest_data_versions(snapshots)
    if checkpoint_table.exists():
        applied_versions = checkpoint_table.read().withColumnRenamed(
            "data_version", "applied"
        )
        stale_symbols = latest_versions.join(applied_versions, "symbol", "left").where(
            "(data_version <= applied) IS NOT TRUE"
        )
        # Include the last applied snapshot as the diff baseline, then exclude its already applied changes.
        stale_symbol_snapshots = join_lookup(
            snapshots, stale_symbols.drop("data_version"), ["symbol"]
        )
        feed = change_feed(
            stale_symbol_snapshots.where("(data_version < applied) IS NOT TRUE"),
            *SAMPLE_KEYS,
            PAYLOAD_COLUMNS,
        )
        pending_changes = materialize(
            join_lookup(
                feed, checkpoint_table.read(), ["symbol", "data_version"], "left_anti"
            )
        )
        buckets = replica.partitions_of(
            pending_changes.withColumn("bucket", symbol_bucket())
        )
        existing_samples = replica.read(buckets).drop("bucket")
    else:
        pending_changes = change_feed(snapshots, *SAMPLE_KEYS, PAYLOAD_COLUMNS)
        buckets = []
        existing_samples = None
    replica.replace(
        buckets,
        apply_changes(
            existing_samples, pending_changes, SAMPLE_KEYS, PAYLOAD_COLUMNS
        ).withColumn("bucket", symbol_bucket()),
    )
    checkpoint_table.upsert(latest_versions, upsert_by_key("symbol"))
    return replica.read().drop("bucket")


JOBS = (
    load_sample_tables,
    validation_tail_split,
    fit_label_scalers,
    sample_change_feed,
    merge_sample_changes,
)
