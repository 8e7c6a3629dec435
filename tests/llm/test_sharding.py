"""Shard assignments match a reference that splits buckets one hash bit at a time, and respect the size limit."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import read_input_table
from tickloom.llm import queries
from tickloom.llm.sharding import assign_shards, plan_directory, write_shards


def reference_shards(
    rows: list[tuple[int, str, int]], max_bytes: int, prefix: str = ""
) -> dict[int, str]:
    if len(rows) <= 1 or sum(size for *_, size in rows) <= max_bytes:
        return {doc_id: f"b{prefix}" for doc_id, *_ in rows}
    zero_shards, one_shards = (
        reference_shards(
            [row for row in rows if row[1][len(prefix)] == bit], max_bytes, prefix + bit
        )
        for bit in "01"
    )
    return zero_shards | one_shards


def make_skewed_docs(spark, n_rows: int):
    return spark.range(n_rows).selectExpr(
        "id AS doc_id", "repeat('é', if(id % 3 = 0, 400 + id % 200, id % 20)) AS text"
    )


def test_only_oversized_buckets_split(spark, any_limits):
    docs = make_skewed_docs(spark, 900)
    hashed = docs.selectExpr(
        "doc_id", "lpad(bin(xxhash64(0, doc_id)), 64, '0')", "octet_length(text) + 1"
    ).collect()
    directory = plan_directory(docs, 1_000)
    assigned = (
        assign_shards(docs, directory).select("doc_id", "shard", "depth").collect()
    )
    assert sorted(row[:2] for row in assigned) == sorted(
        reference_shards(hashed, 1_000).items()
    )
    assert max(row.depth for row in assigned) > directory.index_bits


def test_adding_documents_only_splits_existing_shards(spark):
    before, after = (
        dict(
            assign_shards(docs, plan_directory(docs, 20_000))
            .select("doc_id", "shard")
            .collect()
        )
        for docs in (make_skewed_docs(spark, 400), make_skewed_docs(spark, 520))
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert (
        0
        < sum(after[doc_id] == shard for doc_id, shard in before.items())
        < len(before)
    )


def test_write_shards_handles_hot_keys_nulls_and_oversized_rows(spark, tmp_path):
    rows = (
        [(7, "copy")] * 300
        + [(None, "x" * size) for size in range(0, 260, 13)]
        + [(i, None) for i in range(500)]
    )
    rows += [(8, "long " * 200_000), (9, "")]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string"),
        "key",
        "row",
        "Shard",
        "entry",
    )
    written_rows = write_shards(docs, str(tmp_path), 200).collect()
    assert Counter(row[:5] for row in written_rows) == Counter(
        (*row, "decoy", "decoy", "decoy") for row in rows
    )
    sizes_by_shard = defaultdict(list)
    for row in written_rows:
        sizes_by_shard[row.shard].append(len(row.text or "") + 1)
    assert all(
        sum(sizes) <= 200 or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )
    files = [
        (file.parent.name, pq.read_metadata(file).num_rows)
        for file in tmp_path.glob("shards/*/*.parquet")
    ]
    assert sorted(files) == sorted(
        (f"shard={shard}", len(sizes)) for shard, sizes in sizes_by_shard.items()
    )
    assert spark.read.parquet(f"{tmp_path}/directory").agg(F.sum("rows")).first()[
        0
    ] == len(rows)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path), 100).collect() == []


def test_hash_shards_assigns_each_document_exactly_once(spark, tiny_dir):
    assigned_ids = sorted(
        row.doc_id for row in queries.hash_shards(spark, tiny_dir).collect()
    )
    assert assigned_ids == sorted(
        read_input_table(tiny_dir, "documents")["doc_id"].to_pylist()
    )
