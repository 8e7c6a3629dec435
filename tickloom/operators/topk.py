"""Top-k document retrieval for many queries over a large corpus, without scoring every pair.

Some terms occur in nearly every document, so a join on terms would shuffle postings once for every
query that reads them. Instead, whole vectors are materialized once and read where they are needed:

1. Queries are hash-partitioned into groups and documents into shards. Each (group, shard) pair is a tile: one
   task that keeps the queries in memory and streams the documents in chunks, with their weights rounded up.
2. Each tile runs the threshold algorithm (Fagin, Lotem and Naor, 2001), using a query's k-th best score so far as
   its threshold. It reads 1, 2, 4, ... pages of a term's top-weighted postings until no unseen document can reach it.
3. Tiles emit only the documents in a query's top k, or within the quantization error of it.
   These candidates are then rescored with their exact weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr, monotonically_increasing_id

from tickloom.kernels.pruning import PruningConfig, SparseVectors, find_candidate_pairs
from tickloom.kernels.scoring import TIE_DECIMALS
from tickloom.operators.joins import LookupTable
from tickloom.operators.ordered import top_k_per_group
from tickloom.session import materialize, ship_package_with_tasks
from tickloom.sizing import TILE_TERMS

PAGE_POSTINGS = 64

# Scales both the upper bound on weights beyond the first page and the allowance for quantization error.
# 1.0 gives exact results; lower values read and score fewer documents, but miss a few of the top k.
EXACT_SAFETY_FACTOR = 1.0
APPROXIMATE_SAFETY_FACTOR = 0.4

# Read until unseen documents are bounded by this fraction of the threshold; the slack prunes most seen documents.
_UNSEEN_FRACTION = 0.8
# Thresholds are lowered by this margin so that documents that tie after rounding are not pruned.
_TIE_MARGIN = 10.0 ** (1 - TIE_DECIMALS)
# Weights are quantized to two-byte levels and decoded as exp(-level / _LEVELS), which is at most 0.2% too high.
_LEVELS = 512
# Maximum overestimate of a score in a tile, in levels: one for each weight, plus slack for float32 error.
_ROUNDING = 2.25
# Each shard must find a query's threshold independently, so the grid has this many times more groups than shards.
_GROUPS_PER_SHARD = 3
# A group's queries are packed into this many rows, as the join compares every document with each row of a group.
_BUNDLES_PER_GROUP = 32


def find_top_k_documents(
    queries: DataFrame,
    postings: DataFrame,
    k: int,
    safety_factor: float = EXACT_SAFETY_FACTOR,
) -> DataFrame:
    """Return top-k (query_id, doc_no, score, hit_rank) rows from (query_id, term, weight) and (doc_no, term, weight)."""
    ship_package_with_tasks()
    queries = materialize(queries.select("query_id", "term", "weight"))
    query_terms = LookupTable(
        queries.select("term")
        .distinct()
        .withColumn("term_id", monotonically_increasing_id()),
        ["term"],
    )
    query_vectors = _vectors(query_terms.attach(queries), "query_id")
    doc_vectors = _vectors(query_terms.attach(postings), "doc_no")

    lower_bound_ratio = math.exp(-safety_factor * _ROUNDING / _LEVELS)
    rules = PruningConfig(
        k,
        max(k, PAGE_POSTINGS),
        safety_factor,
        _UNSEEN_FRACTION,
        lower_bound_ratio,
        _TIE_MARGIN,
    )
    search_tile = partial(
        _search_tile,
        rules=rules,
        chunk_postings=max(1, TILE_TERMS.of(doc_vectors) // 2),
    )
    tile_candidates = materialize(
        _build_tiles(query_vectors, doc_vectors).mapInArrow(
            search_tile, "query_id bigint, doc_no bigint, at_most double"
        )
    )
    candidates = (
        tile_candidates.join(
            _compute_score_lower_bounds(tile_candidates, rules), "query_id"
        )
        .where("at_most >= floor")
        .select("query_id", "doc_no")
    )
    candidates = materialize(candidates).join(
        query_vectors.withColumnRenamed("weights", "query_weights"), "query_id"
    )
    sort_order = [F.round("score", TIE_DECIMALS).desc(), desc("doc_no")]
    return top_k_per_group(
        _full_scores(candidates, doc_vectors), ["query_id"], sort_order, k, "hit_rank"
    )


def _vectors(weights: DataFrame, key: str) -> DataFrame:
    """Materialize one sparse vector per ``key``, as ``term_ids`` and ``weights`` arrays."""
    grouped = weights.groupBy(key).agg(
        expr("collect_list(struct(term_id, weight)) AS entries")
    )
    return materialize(
        grouped.selectExpr(
            key, "entries.term_id AS term_ids", "entries.weight AS weights"
        )
    )


def _build_tiles(queries: DataFrame, documents: DataFrame) -> DataFrame:
    """Build one partition per (query group, document shard) pair, with the queries first.

    There is about one tile per core, or more if a group would not fit in a task. Tiles are the Cartesian
    product of materialized partitions, so vectors are not rewritten for each tile that reads them.
    """
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    n_terms = queries.selectExpr("sum(size(term_ids))").first()[0] or 0
    n_shards = max(1, round(math.sqrt(n_cores / _GROUPS_PER_SHARD)))
    n_concurrent_groups = max(1, n_cores // n_shards)
    n_groups = n_concurrent_groups * max(
        1, math.ceil(n_terms / TILE_TERMS.of(queries) / n_concurrent_groups)
    )

    query_bundles = (
        _assign_partitions(queries, "query_id", n_groups)
        .groupBy(
            "part", expr(f"pmod(xxhash64(part, place), {_BUNDLES_PER_GROUP}) AS place")
        )
        .agg(expr("sort_array(collect_list(vector)) AS asking"))
    )
    doc_shards = _assign_partitions(
        documents.where("doc_no IS NOT NULL"), "doc_no", n_shards
    ).withColumn("offered", array("vector"))
    # A shard's leading null sentinel row matches all of a group's queries; the group's sentinel then matches each document.
    return (
        _materialize_partitions(doc_shards, "offered", n_shards)
        .hint("shuffle_replicate_nl")
        .join(
            _materialize_partitions(query_bundles, "asking", n_groups),
            expr("(offered IS NULL) != (asking IS NULL)"),
        )
        .selectExpr("inline(nvl(offered, asking))")
    )


def _assign_partitions(vectors: DataFrame, key: str, n_partitions: int) -> DataFrame:
    """Return each quantized ``vector`` with its partition ID ``part`` and sort key ``place``."""
    levels_sql = (
        f"transform(weights, weight -> smallint(floor(-ln(weight) * {_LEVELS})))"
    )
    return vectors.withColumn("place", col(key).cast("bigint")).selectExpr(
        f"int(pmod(xxhash64(place), {n_partitions})) AS part",
        "place",
        f"struct({key == 'doc_no'} AS is_document, place AS id, term_ids, {levels_sql} AS levels) AS vector",
    )


def _materialize_partitions(df: DataFrame, column: str, n_partitions: int) -> DataFrame:
    """Materialize one partition per ``part``: a null sentinel row, then ``column`` values sorted by ``place``."""
    sentinels = df.sparkSession.range(n_partitions, numPartitions=1).selectExpr(
        "int(id) AS part"
    )
    with_sentinels = df.select("part", "place", column).unionByName(
        sentinels, allowMissingColumns=True
    )
    return materialize(
        with_sentinels.repartitionById(n_partitions, col("part"))
        .sortWithinPartitions("place")
        .select(column)
    )


def _search_tile(
    batches: Iterator[pa.RecordBatch], rules: PruningConfig, chunk_postings: int
) -> Iterator[pa.RecordBatch]:
    slices_by_chunk = groupby(
        _split_into_chunks(batches, chunk_postings), lambda item: item[0]
    )
    chunks = (
        (chunk_id, _as_vectors([batch for _, batch in slices]))
        for chunk_id, slices in slices_by_chunk
    )
    chunk_id, queries = next(chunks, (0, None))
    if chunk_id < 0:
        for pairs in find_candidate_pairs(
            queries, (documents for _, documents in chunks), rules
        ):
            yield pa.record_batch(pairs, ["query_id", "doc_no", "at_most"])


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], chunk_postings: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield a tile's rows as (chunk ID, batch slice) pairs. Queries have chunk ID -1."""
    posting_offset = 0
    for batch in batches:
        is_document = batch["is_document"].to_numpy(zero_copy_only=False)
        posting_counts = batch["term_ids"].value_lengths().to_numpy() * is_document
        chunk_ids = np.where(
            is_document,
            (posting_offset + posting_counts.cumsum()) // chunk_postings,
            -1,
        )
        posting_offset += int(posting_counts.sum())
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-2)), len(batch)]
        ):
            yield chunk_ids[start], batch[start:end]


def _as_vectors(batches: list[pa.RecordBatch]) -> SparseVectors:
    batch = pa.concat_batches(batches)
    offsets = np.append(0, batch["term_ids"].value_lengths().to_numpy().cumsum())
    weights = np.exp(batch["levels"].flatten().to_numpy() / -_LEVELS).astype(np.float32)
    return SparseVectors(
        batch["id"].to_numpy(), offsets, batch["term_ids"].flatten().to_numpy(), weights
    )


def _compute_score_lower_bounds(
    candidates: DataFrame, rules: PruningConfig
) -> DataFrame:
    """Compute a lower bound on each query's k-th best score. A query with fewer than k candidates has no other matches."""
    top_candidates = top_k_per_group(
        candidates, ["query_id"], [desc("at_most")], rules.k
    )
    return top_candidates.groupBy("query_id").agg(
        (F.min("at_most") * rules.floor_share - rules.margin).alias("floor")
    )


def _full_scores(contenders: DataFrame, documents: DataFrame) -> DataFrame:
    """Compute the exact cosine similarity of each candidate and its query over all shared terms."""
    products_sql = "zip_with(term_ids, query_weights, (term_id, weight) -> weight * nvl(vector[term_id], 0D))"
    return (
        LookupTable(
            documents.selectExpr(
                "doc_no", "map_from_arrays(term_ids, weights) AS vector"
            ),
            ["doc_no"],
        )
        .attach(contenders)
        .selectExpr(
            "query_id",
            "doc_no",
            f"aggregate({products_sql}, 0D, (sum, product) -> sum + product) AS score",
        )
    )
