"""Size-bounded sharding with extendible hashing (Fagin et al., 1979).

A bucket holds the rows whose key hash starts with its bit prefix. A bucket splits on the next bit only when it
exceeds the byte limit. A key's shard can therefore be looked up without scanning the data, and when the corpus
grows, rows in buckets that are still within the limit keep their shard.

A bucket ID is its prefix with a leading 1 bit: the root is 1, and bucket b splits into 2b and 2b + 1.
Planning reads one hash and one size per row, and the directory is never collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    overlay,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tickloom.llm.staging import compute_heavy_partition_count, column, materialize
from tickloom.operators.joins import join_lookup

_HASH_BITS = 62
# Number of additional hash bits that each subsequent pass uses to split oversized buckets.
_BITS_PER_PASS = 8
_BLOCK_BITS = 16


def _hash_key(key: Column, seed: int) -> Column:
    """Hash a key to its bucket ID at the maximum depth."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 64 - _HASH_BITS) + (
        1 << _HASH_BITS
    )


def _ancestor_bucket(bucket: Column | str, levels: Column | int) -> Column:
    return call_function(
        "shiftright", col(bucket) if isinstance(bucket, str) else bucket, lit(levels)
    )


def _row_bytes(text: str) -> Column:
    """Return the text's UTF-8 size plus one terminator byte, so empty rows also count toward the limit."""
    return coalesce(octet_length(column(text)), lit(0)).cast("long") + 1


@dataclass(frozen=True)
class BucketDirectory:
    """The non-empty ``buckets`` (bucket, depth, bytes, rows), indexed by the first ``index_bits`` of a hash."""

    buckets: DataFrame
    index_bits: int
    max_bytes: int
    seed: int

    def locate(self, df: DataFrame) -> DataFrame:
        """Add each key's bucket ``entry`` to ``df`` (key, ...), or null if the bucket was empty at planning time."""
        spare_bits = self.index_bits - col("depth")
        start_slot, end_slot = (
            call_function("shiftleft", col("bucket") + step, spare_bits)
            for step in (0, 1)
        )
        # A shallow bucket spans multiple slots. The few buckets that are deeper than the index share a slot.
        slots = when(spare_bits >= 0, sequence(start_slot, end_slot - 1)).otherwise(
            array(_ancestor_bucket("bucket", -spare_bits))
        )
        entries = self.buckets.select(
            explode(slots).alias("slot"),
            struct("bucket", "depth", "bytes", "rows").alias("entry"),
        )
        index = materialize(
            entries.groupBy("slot").agg(collect_list("entry").alias("entries"))
        )

        key_hash = _hash_key(col("key"), self.seed)
        indexed = join_lookup(
            df.withColumn(
                "slot", _ancestor_bucket(key_hash, _HASH_BITS - self.index_bits)
            ),
            index,
            ["slot"],
            "left",
        )
        matches = F.filter(
            "entries",
            lambda entry: _ancestor_bucket(key_hash, _HASH_BITS - entry["depth"])
            == entry["bucket"],
        )
        return indexed.withColumn("entry", get(matches, 0)).drop("slot", "entries")


def plan_directory(
    docs: DataFrame,
    max_bytes: int,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 0,
) -> BucketDirectory:
    """Split buckets until each fits in ``max_bytes`` or holds a single hash value and cannot split further."""
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    sizes = materialize(
        docs.select(
            _hash_key(column(key), seed).alias("code"), _row_bytes(text).alias("bytes")
        )
    )
    index_bits = (
        (sizes.agg(F.sum("bytes")).first()[0] or 0) // max_bytes
    ).bit_length() + 1
    index_bits = min(index_bits, sizes.count().bit_length() + 1)

    def must_split(size: Column, min_hash: Column, max_hash: Column) -> Column:
        return (size > max_bytes) & (min_hash != max_hash)

    siblings = Window.partitionBy(_ancestor_bucket("bucket", 1))
    parent_splits = must_split(
        F.sum("bytes").over(siblings),
        F.min("low").over(siblings),
        F.max("high").over(siblings),
    )
    leaves = []
    pending = sizes
    min_depth = 0
    max_depth = index_bits
    while True:
        # Aggregate the rows once at the deepest level of this pass, then roll up to the levels above.
        cells = pending.groupBy(
            _ancestor_bucket("code", _HASH_BITS - max_depth).alias("cell")
        ).agg(
            F.sum("bytes").alias("bytes"),
            count("*").alias("rows"),
            F.min("code").alias("low"),
            F.max("code").alias("high"),
        )
        nodes = materialize(
            cells.withColumn("depth", explode(sequence(lit(min_depth), lit(max_depth))))
            .groupBy(
                _ancestor_bucket("cell", max_depth - col("depth")).alias("bucket"),
                "depth",
            )
            .agg(
                F.sum("bytes").alias("bytes"),
                F.sum("rows").alias("rows"),
                F.min("low").alias("low"),
                F.max("high").alias("high"),
            )
            .withColumn("exists", (col("depth") == 0) | parent_splits)
            .where("exists")
            .select(
                "bucket",
                "depth",
                "bytes",
                "rows",
                must_split(col("bytes"), col("low"), col("high")).alias("splits"),
            )
        )
        leaves.append(nodes.where("NOT splits").drop("splits"))
        oversized = nodes.where(col("splits") & (col("depth") == max_depth)).select(
            "bucket"
        )
        if oversized.isEmpty():
            return BucketDirectory(
                reduce(DataFrame.union, leaves), index_bits, max_bytes, seed
            )
        pending = join_lookup(
            sizes.withColumn(
                "bucket", _ancestor_bucket("code", _HASH_BITS - max_depth)
            ),
            oversized,
            ["bucket"],
        )
        min_depth = max_depth + 1
        max_depth = min(max_depth + _BITS_PER_PASS, _HASH_BITS)


def _assign_overflow_pages(overflow: DataFrame, max_bytes: int) -> DataFrame:
    """Assign the rows of unsplittable buckets to overflow pages within the byte limit.

    Rows of up to half the limit share a page if their starting offsets fall in the same half-limit interval.
    Larger rows use a separate running total and get a page each. Totals are computed per block to avoid hot-key skew.
    """
    half_limit = max(1, max_bytes // 2)
    df = materialize(
        overflow.withColumn("row", monotonically_increasing_id())
    ).withColumns(
        {
            "bucket": col("entry.bucket"),
            "large": col("n_bytes") > half_limit,
            "block": _ancestor_bucket("row", _BLOCK_BITS),
        }
    )
    block_keys = ["bucket", "large", "block"]
    block_sizes = df.groupBy(*block_keys).agg(F.sum("n_bytes").alias("held"))
    block_offset = F.sum("held").over(
        Window.partitionBy("bucket", "large").orderBy("block")
    ) - col("held")
    row_offset = (
        col("earlier")
        + F.sum("n_bytes").over(Window.partitionBy(*block_keys).orderBy("row"))
        - col("n_bytes")
    )
    page = 2 * call_function("div", row_offset, lit(half_limit)) + col("large").cast(
        "long"
    )
    offsets = block_sizes.select(*block_keys, block_offset.alias("earlier"))
    return df.join(offsets, block_keys).select(*overflow.columns, page.alias("page"))


def assign_shards(
    docs: DataFrame, directory: BucketDirectory, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add ``shard`` (``b`` plus the bucket's prefix), its ``depth`` and the row's ``n_bytes`` to the planned ``docs``.

    Every shard is within the limit, except that a single oversized row gets its own shard. Rows with the same
    key, including null, share a bucket; if it overflows, its shards are numbered pages. Null text is sized as
    empty text. The row count is preserved. Other columns pass through unless a new column has the same name.
    """
    df = docs.select(
        column(key).alias("key"),
        _row_bytes(text).alias("n_bytes"),
        struct(*map(column, docs.columns)).alias("doc"),
    )
    df, page = directory.locate(df), lit(None)
    if not directory.buckets.where(
        (col("bytes") > directory.max_bytes) & (col("rows") > 1)
    ).isEmpty():
        is_overflow = (col("entry.bytes") > directory.max_bytes) & (
            col("entry.rows") > 1
        )
        paged = _assign_overflow_pages(df.where(is_overflow), directory.max_bytes)
        df = df.where(~is_overflow).withColumn("page", page).unionByName(paged)
        page = col("page")
    shard = concat_ws(
        "-", overlay(F.bin("entry.bucket"), lit("b"), 1), page.cast("string")
    )
    passthrough_cols = [
        col("doc")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("shard", "depth", "n_bytes")
    ]
    return df.select(*passthrough_cols, shard.alias("shard"), "entry.depth", "n_bytes")


def write_shards(
    docs: DataFrame,
    path: str,
    max_bytes: int,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Write one Parquet file per shard under ``<path>/shards``, sorted by key, and return the stored rows.

    ``<path>/directory`` lists the buckets and is written last. Neither path may exist yet. Empty input writes no shards.
    """
    directory = plan_directory(docs, max_bytes, key, text, seed)
    sharded = assign_shards(docs, directory, key, text)
    ordered = sharded.repartition(
        compute_heavy_partition_count(sharded), "shard"
    ).sortWithinPartitions("shard", column(key))
    ordered.write.partitionBy("shard").parquet(f"{path}/shards", compression="zstd")
    directory.buckets.withColumn("seed", lit(seed)).write.parquet(f"{path}/directory")
    return (
        docs.sparkSession.read.schema(sharded.schema)
        .parquet(f"{path}/shards")
        .select(*map(column, sharded.columns))
    )
