"""Near-duplicate embedding detection using randomised-rotation binary quantization (Gao and Long, 2024).

A vector's residual from its cell's centroid is randomly rotated and stored as one sign bit per dimension, with
a correction factor: the cosine between the residual and its code. A code and its factor give an unbiased estimate
of the inner product with any query, and an error bound. Only pairs whose upper bound reaches the threshold
become candidates. Candidates are verified exactly, so there are no false positives.

Each distinct vector is assigned to the cell of its nearest centroid, and probes every cell whose boundary is within
half the maximum link distance. At least one vector of every linked pair therefore probes the other's cell,
regardless of the data distribution. Large cells are split into tiles of bounded size. Each tile returns link counts
and a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from tickloom.llm.batches import bounded_slices, byte_view, map_groups, sizes_to_offsets
from tickloom.llm.components import label_components, union_pairs
from tickloom.llm.staging import column, digest, materialize
from tickloom.session import ship_package_with_tasks

# The k-means sample has about 32 vectors per centroid, capped at this many vector components in total.
SAMPLE_COMPONENTS = 1 << 23
_SAMPLE_PER_CELL = 32
_MAX_CELLS = 4_096
_QUERY_BATCH_SIZE = 256
_INDEXED_SCHEMA = (
    "label_key binary, node long, copies long, vector array<double>, home int, cells array<int>, "
    "code binary, radius float, factor float, offset float"
)


def random_rotation(dimensions: int, seed: int) -> np.ndarray:
    """Return a uniformly random orthogonal matrix."""
    q, r = np.linalg.qr(
        np.random.default_rng([seed, dimensions]).standard_normal(
            (dimensions, dimensions)
        )
    )
    return (q * np.sign(np.diag(r))).astype(np.float32)


def quantize(residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the packed sign bits, L2 norms and correction factors of rotated ``residuals``."""
    radii = np.linalg.norm(residuals, axis=1)
    projections = np.abs(residuals).sum(1) / residuals.shape[1] ** 0.5
    return (
        np.packbits(residuals >= 0, axis=1),
        radii,
        np.divide(projections, radii, out=np.ones_like(radii), where=radii > 0),
    )


def estimate_inner_products(
    queries: np.ndarray, codes: np.ndarray, radii: np.ndarray, factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the inner products of rotated ``queries`` with the quantized residuals.

    Returns unbiased estimates and bounds on their standard errors.
    """
    dimensions = queries.shape[1]
    decoded = (
        2 * np.unpackbits(codes, axis=1, count=dimensions).astype(np.float32) - 1
    ) / dimensions**0.5
    error_scale = (
        radii
        * np.sqrt(np.maximum(1 - factors**2, 0) / max(dimensions - 1, 1))
        / factors
    )
    return queries @ decoded.T * (radii / factors), np.outer(
        np.linalg.norm(queries, axis=1), error_scale
    )


def _verify_candidates(
    left: np.ndarray, right: np.ndarray, candidates: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the row and column indices of the ``candidates`` whose exact cosine similarity meets the threshold."""
    pairs = np.array(np.nonzero(candidates))
    # In a dense cluster of near-duplicates, one matrix product uses less memory than gathering every pair.
    if pairs.shape[1] * left.shape[1] > 4 * candidates.size:
        return pairs[:, (left @ right.T)[candidates] >= threshold]
    return pairs[:, np.einsum("pd,pd->p", left[pairs[0]], right[pairs[1]]) >= threshold]


def _normalize_rows(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors of the same dimension to a matrix of L2-normalized rows.

    Rows are first scaled by a power of two to avoid overflow and underflow when squaring.
    """
    rows = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(1, keepdims=True))[1])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _group_by_dimension(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    dims = batch["vector"].value_lengths().to_numpy()
    return ((dim, batch.filter(dims == dim)) for dim in np.unique(dims).tolist())


def _centroid_scores(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return -0.5 times the squared distance from each point to each centroid, up to a per-point constant."""
    return points @ centroids.T - (centroids**2).sum(1) / 2


def _fit_centroids(distinct_df: DataFrame) -> dict[int, np.ndarray]:
    """Fit k-means centroids on a bounded sample, separately for each vector dimension.

    The number of centroids grows with the square root of the row count.
    """
    n_rows, n_components = distinct_df.select(count("*"), F.sum(size("vector"))).first()
    if not n_rows:
        return {}
    fraction = min(
        _SAMPLE_PER_CELL * min(n_rows**0.5 / 8, _MAX_CELLS) / n_rows,
        SAMPLE_COMPONENTS / n_components,
    )
    sample_df = distinct_df.where(
        pmod(xxhash64("vector"), lit(1 << 40)) < fraction * (1 << 40)
    )
    centroids_by_dim = {}
    for batch in (
        sample_df.select("identity", "vector")
        .toArrow()
        .sort_by("identity")
        .combine_chunks()
        .to_batches()
    ):
        for dim, rows in _group_by_dimension(batch):
            points = _normalize_rows(rows["vector"]).astype(np.float32)
            centroids = points[::_SAMPLE_PER_CELL]
            for _ in range(5):
                chunks = np.array_split(points, -(-len(points) // 2_048))
                nearest = np.concatenate(
                    [_centroid_scores(chunk, centroids).argmax(1) for chunk in chunks]
                )
                sums = np.zeros_like(centroids)
                sizes = np.bincount(nearest, minlength=len(centroids))
                np.add.at(sums, nearest, points)
                centroids = (sums[sizes > 0] / sizes[sizes > 0, None]).astype(
                    np.float32
                )
            centroids_by_dim[dim] = centroids
    return centroids_by_dim


@dataclass(frozen=True)
class _Index:
    """State that tasks use to quantize and search vectors. ``fitted`` holds the broadcast centroids by dimension."""

    fitted: Broadcast
    threshold: float
    sigmas: float
    seed: int
    rotations: dict[int, np.ndarray]

    def _frame(self, dim: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the centroids and rotation matrix for ``dim``. A dimension absent from the sample gets one cell."""
        if dim not in self.rotations:
            self.rotations[dim] = random_rotation(dim, self.seed)
        return (
            self.fitted.value.get(dim, np.zeros((1, dim), np.float32)),
            self.rotations[dim],
        )

    def add(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each vector's home cell, cells to probe, binary code and correction factors."""
        chunks = (
            batch[span]
            for batch in batches
            for span in bounded_slices(batch["vector"], 1 << 22, 2_048)
        )
        for dim, rows in (
            group for chunk in chunks for group in _group_by_dimension(chunk)
        ):
            points, (centroids, rotation) = _normalize_rows(rows["vector"]).astype(
                np.float32
            ), self._frame(dim)
            scores = _centroid_scores(points, centroids)
            home = scores.argmax(1)
            home_centroids = centroids[home]
            # A link that crosses a cell boundary in any direction has an endpoint within half its length of it.
            probe_radius = (2 - 2 * self.threshold) ** 0.5 / 2
            # Single precision would round the distance between two centroids in a dense cluster to zero.
            centroids64 = centroids.astype(np.float64)
            distances = np.sqrt(
                np.maximum(
                    (centroids64**2).sum(1)[home, None]
                    - 2 * _centroid_scores(centroids64[home], centroids64),
                    0,
                )
            )
            probe_mask = (
                scores.max(1, keepdims=True) - scores <= probe_radius * distances + 1e-4
            )
            cells = pa.ListArray.from_arrays(
                sizes_to_offsets(probe_mask.sum(1)).astype(np.int32),
                np.nonzero(probe_mask)[1].astype(np.int32),
            )
            codes, radii, factors = quantize((points - home_centroids) @ rotation)
            yield pa.record_batch(
                {name: rows[name] for name in ("label_key", "node", "copies", "vector")}
                | {
                    "home": home.astype(np.int32),
                    "cells": cells,
                    "code": pa.array(map(bytes, codes), pa.binary()),
                }
                | {
                    "radius": radii,
                    "factor": factors,
                    "offset": ((points - home_centroids) * home_centroids).sum(1),
                }
            )

    def search(self, tile: pa.Table) -> Iterator[pa.RecordBatch]:
        """Match a tile's queries to its cell members, yielding each linked node's local link count and tree root."""
        rows = tile.sort_by("node").combine_chunks().to_batches()[0]
        node, copies, home = (
            rows[name].to_numpy() for name in ("node", "copies", "home")
        )
        radius, factor, offset = (
            rows[name].to_numpy() for name in ("radius", "factor", "offset")
        )
        is_query = rows["asks"].to_numpy(zero_copy_only=False)
        points = _normalize_rows(rows["vector"])
        cell = rows["cell"][0].as_py()
        centroids, rotation = self._frame(points.shape[1])
        queries = np.flatnonzero(is_query)
        members = np.flatnonzero(~is_query)
        quantized = (
            byte_view(rows["code"])[0].reshape(len(rows), -1)[members],
            radius[members],
            factor[members],
        )
        probe_mask = np.zeros((len(centroids), len(members)), bool)
        probed_cells = rows["cells"].take(members)
        probe_mask[
            probed_cells.flatten().to_numpy(),
            probed_cells.value_parent_indices().to_numpy(),
        ] = True

        member_points = points[members]
        links = np.zeros(len(rows), np.int64)
        roots = np.arange(len(rows))
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_batch = queries[start : start + _QUERY_BATCH_SIZE]
            query_points = points[query_batch].astype(np.float32)
            estimate, error = estimate_inner_products(
                (query_points - centroids[cell]) @ rotation, *quantized
            )
            upper = (
                estimate
                + (query_points @ centroids[cell])[:, None]
                + offset[members]
                + self.sigmas * error
                + 1e-4
            )
            # If both vectors probe each other's cell, count the link only from the smaller node ID.
            candidates = (upper >= self.threshold) & (
                (node[query_batch, None] < node[members])
                | ~probe_mask[home[query_batch]]
            )
            left, right = _verify_candidates(
                points[query_batch], member_points, candidates, self.threshold
            )
            left, right = query_batch[left], members[right]
            np.add.at(links, left, copies[right])
            np.add.at(links, right, copies[left])
            union_pairs(roots, left, right)
        yield pa.record_batch(
            {"node": node, "other": node[roots], "links": links}
        ).filter(links > 0)


def _build_tiles(indexed_df: DataFrame, tile_rows: int) -> DataFrame:
    """Split each cell's queries and members into blocks, replicating each block for every block of the other side."""
    probes_df = indexed_df.withColumn("cell", explode("cells"))
    is_member = col("cell") == col("home")
    block_counts_df = probes_df.groupBy("label_key", "cell").agg(
        ceil(count("*") / tile_rows).alias("query_blocks"),
        ceil(count_if(is_member) / tile_rows).alias("resident_blocks"),
    )
    probes_df = probes_df.join(
        materialize(block_counts_df.where("resident_blocks > 0")), ["label_key", "cell"]
    )

    def assign_blocks(df: DataFrame, block_col: str, other_block_col: str) -> DataFrame:
        assigned_df = df.withColumns(
            {
                block_col: pmod(F.hash("node"), f"{block_col}s"),
                "asks": lit(block_col == "query_block"),
            }
        )
        return assigned_df.withColumn(
            other_block_col, explode(sequence(lit(0), col(f"{other_block_col}s") - 1))
        )

    queries_df = assign_blocks(probes_df, "query_block", "resident_block")
    return queries_df.unionByName(
        assign_blocks(probes_df.where(is_member), "resident_block", "query_block")
    )


def embedding_components(
    df: DataFrame,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    threshold: float = 0.93,
    sigmas: float = 4.0,
    tile_rows: int = 2_048,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns ``key_col``, ``n_links``, ``component_id`` (the smallest reachable key) and ``kept`` for each row.

    Rows with the same label and dimension are linked if their double-precision cosine similarity is at least
    ``threshold``. Partitioning into cells never drops a link. Estimates allow for ``sigmas`` standard errors;
    at 4, the false negative rate for a pair exactly at the threshold is at most about 1 in 30,000.

    A row has no links if its label is null, or its vector is null, empty or zero, or contains a null or
    non-finite component. Duplicate rows each produce an output row and link to each other. A row with a null key
    can be linked, but never supplies the component ID and is never kept. Other columns are not read.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    ship_package_with_tasks()
    values = column(vector_col).cast("array<double>")
    is_finite = forall(
        values, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    is_valid = (
        column(label_col).isNotNull()
        & is_finite
        & exists(values, lambda value: value != 0)
    )
    label_key = digest(
        to_json(struct(column(label_col).alias("label"), size(values).alias("length")))
    )
    hashes = struct(
        *(
            xxhash64(lit(salt), label_key, values).alias(salt)
            for salt in ("high", "low")
        )
    )
    keyed_df = df.select(
        column(key_col).alias("id"),
        label_key.alias("label_key"),
        values.alias("vector"),
        when(is_valid, digest(to_json(hashes))).alias("identity"),
    )
    valid_df = keyed_df.where(col("identity").isNotNull())
    distinct_df = materialize(
        valid_df.groupBy("identity", "label_key", "vector")
        .agg(count("*").alias("copies"), F.min("id").alias("first_id"))
        .withColumn("node", monotonically_increasing_id())
    )
    index = _Index(
        df.sparkSession.sparkContext.broadcast(_fit_centroids(distinct_df)),
        threshold,
        sigmas,
        seed,
        {},
    )
    indexed_df = materialize(
        distinct_df.drop("identity", "first_id").mapInArrow(index.add, _INDEXED_SCHEMA)
    )
    tile_keys = ["label_key", "cell", "query_block", "resident_block"]
    edges_df = materialize(
        map_groups(
            _build_tiles(indexed_df, tile_rows),
            tile_keys,
            index.search,
            "node long, other long, links long",
        )
    )

    link_counts_df = distinct_df.join(
        edges_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    nodes_df = link_counts_df.selectExpr(
        "node", "first_id", "identity", "copies - 1 + coalesce(links, 0) AS n_links"
    )
    components_df = valid_df.join(
        label_components(nodes_df, edges_df), "identity"
    ).select("id", "n_links", "component_id")
    invalid_df = keyed_df.where(col("identity").isNull()).selectExpr(
        "id", "0L AS n_links", "id AS component_id"
    )
    is_canonical = coalesce(col("id") == col("component_id"), lit(False))
    return components_df.unionByName(invalid_df).select(
        col("id").alias(key_col), "n_links", "component_id", is_canonical.alias("kept")
    )
