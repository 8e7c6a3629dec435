"""Near-duplicate detection with SimHash and exact radius search over vantage-point trees.

A tree node splits fingerprints by their Hamming distance to its vantage point. By the triangle inequality,
linked fingerprints differ in that distance by at most the search radius. The two branches therefore overlap
by that width, and no comparisons across branches are needed.

The top of the tree is built from a sample and partitions the distinct fingerprints into overlapping shards.
It only affects how work is distributed: any tree finds the same matches. Each task builds the rest of the
tree for its shard and returns a spanning forest instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tickloom.llm.batches import make_arrow_udf, map_groups
from tickloom.llm.components import label_components, union_pairs
from tickloom.llm.staging import (
    compute_heavy_partition_count,
    column,
    digest,
    materialize,
    unique_column_name,
)
from tickloom.session import ship_package_with_tasks

SEED = 42
_LEAF_SIZE = 256
# A split must leave at most this fraction of the candidate pairs, which bounds the tree depth.
_MAX_REMAINING_PAIR_RATIO = 0.96
_SAMPLE_PER_SHARD = 64
_MAX_SAMPLE_SIZE = 1 << 19
_SHARD_ROW_BOUNDS = (2_048, 1 << 20)
_PAIR_BATCH_SIZE = 1 << 20

# A tree is either a leaf (the shard's block count) or (vantage point, boundary, inner tree, outer tree).
Tree = int | tuple


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the text's SimHash as a long: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased. Text shorter than a shingle forms one shingle; null or blank text hashes to zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = b"".join(
            _fingerprint(text or b"", shingle_words) for text in texts.to_pylist()
        )
        return pa.array(np.frombuffer(fingerprints, "<i8"))

    return make_arrow_udf(lambda: fingerprint_batch, "long", 1 << 20)(
        text.cast("binary")
    )


def _branch_masks(
    distances: np.ndarray, boundary: np.ndarray | int, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the inner and outer branch masks. Two distances within ``radius`` of each other share a branch."""
    return distances < boundary + radius, distances >= boundary


def _find_best_split(
    fingerprints: np.ndarray, radius: int
) -> tuple[np.uint64, int, np.ndarray, np.ndarray] | None:
    """Try a few vantage points and return the split with the fewest pairs, or ``None`` if none prunes enough."""
    vantage_points = fingerprints[:: -(-len(fingerprints) // 6)]
    distances = np.bitwise_count(vantage_points[:, None] ^ fingerprints)
    boundaries = np.rint(distances.mean(1, keepdims=True) - (radius - 1) / 2).astype(
        np.int16
    )
    inner, outer = _branch_masks(distances, boundaries, radius)
    pair_counts = inner.sum(1) ** 2 + outer.sum(1) ** 2
    best = pair_counts.argmin()
    if pair_counts[best] > _MAX_REMAINING_PAIR_RATIO * len(fingerprints) ** 2:
        return None
    return vantage_points[best], boundaries[best].item(), inner[best], outer[best]


def _build_partition_tree(
    sample: np.ndarray, samples_per_shard: float, radius: int
) -> Tree:
    """Split the sample until each branch fits in a shard. Branches that cannot be split are divided into blocks."""
    if len(sample) <= max(samples_per_shard, 16) or not (
        split := _find_best_split(sample, radius)
    ):
        return max(1, round(len(sample) / samples_per_shard))
    vantage, boundary, inner, outer = split
    return (
        vantage,
        boundary,
        _build_partition_tree(sample[inner], samples_per_shard, radius),
        _build_partition_tree(sample[outer], samples_per_shard, radius),
    )


def _partition_fingerprints(
    fingerprints: np.ndarray, tree: Tree, radius: int, shard: str = ""
) -> Iterator[pa.RecordBatch]:
    """Yield each fingerprint once per shard it belongs to. A shard's ID is its path in the tree."""
    if not len(fingerprints):
        return
    if isinstance(tree, int):
        size = len(fingerprints)
        yield pa.record_batch(
            {
                "node": fingerprints.view(np.int64),
                "shard": pa.repeat(shard, size),
                "blocks": np.full(size, tree),
            }
        )
        return
    vantage, boundary, *subtrees = tree
    for branch, mask, subtree in zip(
        "io",
        _branch_masks(np.bitwise_count(fingerprints ^ vantage), boundary, radius),
        subtrees,
    ):
        yield from _partition_fingerprints(
            fingerprints[mask], subtree, radius, shard + branch
        )


def _find_close_pairs(
    fingerprints: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each leaf, yield index pairs that transitively connect all fingerprints within ``radius``."""
    pending = [np.arange(len(fingerprints))]
    while pending:
        indices = pending.pop()
        subset = fingerprints[indices]
        if len(subset) > _LEAF_SIZE and (split := _find_best_split(subset, radius)):
            pending += [indices[mask] for mask in split[2:]]
            continue
        roots = np.arange(len(subset))
        batch_size = max(1, _PAIR_BATCH_SIZE // len(subset))
        for start in range(0, len(subset), batch_size):
            matches = np.flatnonzero(
                np.bitwise_count(
                    subset[start : start + batch_size, None] ^ subset[start:]
                )
                <= radius
            )
            union_pairs(
                roots,
                *(start + side for side in np.divmod(matches, len(subset) - start)),
            )
        non_root = indices[roots] != indices
        yield indices[non_root], indices[roots[non_root]]


def _link_shard(radius: int, shard: pa.Table) -> Iterator[pa.RecordBatch]:
    nodes = np.sort(shard["node"].to_numpy())
    roots = np.arange(len(nodes))
    union_pairs(
        roots,
        *map(np.concatenate, zip(*_find_close_pairs(nodes.view(np.uint64), radius))),
    )
    non_root = nodes[roots] != nodes
    yield pa.record_batch({"node": nodes[non_root], "other": nodes[roots[non_root]]})


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_rows: int | None = None
) -> DataFrame:
    """Return edges (node, other) that transitively connect all ``fingerprints`` (node) within ``max_distance`` bits."""
    ship_package_with_tasks()
    total = fingerprints.count()
    shard_rows = shard_rows or int(
        np.clip(
            total // compute_heavy_partition_count(fingerprints), *_SHARD_ROW_BOUNDS
        )
    )
    fraction = min(
        1.0, _SAMPLE_PER_SHARD / shard_rows, _MAX_SAMPLE_SIZE / max(total, 1)
    )
    sample = fingerprints.where(
        pmod(xxhash64("node"), lit(1 << 40)) < fraction * (1 << 40)
    ).toArrow()["node"]
    tree = _build_partition_tree(
        np.sort(sample.to_numpy()).view(np.uint64), fraction * shard_rows, max_distance
    )
    broadcast_tree = fingerprints.sparkSession.sparkContext.broadcast(tree)

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.concat_batches(
                list(
                    _partition_fingerprints(
                        batch["node"].to_numpy().view(np.uint64),
                        broadcast_tree.value,
                        max_distance,
                    )
                )
            )

    block_id = pmod(F.hash("node"), col("blocks"))
    block_pairs = (
        fingerprints.mapInArrow(
            partition_batches, "node long, shard string, blocks long"
        )
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .select(
            "node",
            "shard",
            least(block_id, "partner").alias("low"),
            greatest(block_id, "partner").alias("high"),
        )
    )
    return materialize(
        map_groups(
            block_pairs,
            ["shard", "low", "high"],
            partial(_link_shard, max_distance),
            "node long, other long",
        )
    )


def _label_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_rows: int | None
) -> DataFrame:
    """Add ``root`` and ``component_id`` to ``fingerprints`` (id, node, ...), searching only distinct values."""
    if max_distance < 0:
        raise ValueError("max_distance must not be negative")
    fingerprints = materialize(fingerprints)
    distinct = materialize(
        fingerprints.groupBy("node").agg(F.min("id").alias("first_id"))
    )
    components = label_components(
        distinct, link_fingerprints(distinct.select("node"), max_distance, shard_rows)
    )
    return fingerprints.join(components.drop("first_id"), "node")


def simhash_components(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_rows: int | None = None,
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``component_id`` (the smallest key in its connected component).

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. Null and blank texts have
    fingerprint zero and are linked like any other. Duplicate rows are preserved. Rows with null keys are linked
    but never supply the component ID, so a component with only null keys has a null ID. Other columns are not read.
    """
    fingerprints = docs.select(
        column(key).alias("id"), fingerprint(column(text), shingle_words).alias("node")
    )
    labelled = _label_fingerprints(fingerprints, max_distance, shard_rows)
    return labelled.select(
        col("id").alias(key), col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component found by :func:`simhash_components`.

    The row with the smallest key is kept, nulls last. Ties are broken by a digest of the text. Among rows
    with the same key and text, an arbitrary one is kept.
    """
    row_digest = digest(
        to_json(struct(column(key).alias("key"), sha2(column(text), 256).alias("text")))
    )
    fingerprints = docs.select(
        column(key).alias("id"),
        row_digest.alias("row"),
        fingerprint(column(text), shingle_words).alias("node"),
    )
    join_key = unique_column_name(docs, "row")
    first_digest = F.min(struct(isnull("id"), "id", "row"))["row"].alias(join_key)
    representatives = materialize(
        _label_fingerprints(fingerprints, max_distance, None)
        .groupBy("root")
        .agg(first_digest)
        .select(join_key)
    )
    return (
        docs.withColumn(join_key, row_digest)
        .dropDuplicates([join_key])
        .join(representatives, join_key)
        .drop(join_key)
    )
