"""SimHash components match a brute-force pairwise comparison."""

import re

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    collect_sorted,
    generate_text,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import read_input_table
from tickloom.llm import queries, simhash
from tickloom.llm.components import label_components


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints, radius: int) -> list[int]:
    fingerprints = np.array(fingerprints, np.uint64)
    return reference_connected_components(
        len(fingerprints),
        np.argwhere(
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
        ).tolist(),
    )


def test_near_duplicates_match_brute_force(spark, tiny_dir, tmp_path):
    texts = read_input_table(tiny_dir, "documents")["text"].to_pylist()
    long_text = generate_text("en", 30_000, 0)
    texts += [
        None,
        "",
        " \t\n",
        "One",
        "one\x0btwo",
        "ONE two",
        "Ä b c",
        "ä b c",
        "a\xa0b c d",
        "a b c a b d",
        long_text,
        long_text + " end",
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = [reference_fingerprint(text) for text in texts]
    rows = collect_sorted(queries.simhash_near_duplicates(spark, str(tmp_path)))
    assert [row.fingerprint for row in rows] == [
        f"{value:016x}" for value in fingerprints
    ]
    assert [row.component_id for row in rows] == reference_components(fingerprints, 2)


@pytest.mark.parametrize("radius, shard_rows", [(0, 500), (2, 100), (5, 300)])
def test_overlapping_shards_and_blocks_preserve_connectivity(spark, radius, shard_rows):
    rng = np.random.default_rng(radius)
    bit_flips = np.uint64(1) << rng.integers(0, 64, (7, 300), np.uint64)
    chains = (
        rng.integers(0, 2**64, 300, np.uint64)
        ^ np.bitwise_xor.accumulate(bit_flips)[[0, 2, 3, 6]]
    )
    dense_cluster = chains[0, 0] ^ np.bitwise_xor.reduce(
        np.uint64(1) << rng.integers(0, 64, (3, 900), np.uint64)
    )
    nodes = np.unique(np.append(chains, dense_cluster).view(np.int64))
    edges = simhash.link_fingerprints(
        spark.createDataFrame(zip(nodes.tolist()), "node long"), radius, shard_rows
    )
    index_pairs = np.searchsorted(nodes, np.array(edges.collect(), np.int64)).tolist()
    assert reference_connected_components(
        len(nodes), index_pairs
    ) == reference_components(nodes.view(np.uint64), radius)


def test_label_components_handles_path_and_star_graphs(spark):
    ids = np.random.default_rng(0).permutation(300).tolist()
    edges = [
        *zip(ids[:39], ids[1:40]),
        *((ids[40], leaf) for leaf in ids[41:290]),
        (ids[295], ids[295]),
    ]
    nodes = spark.range(300).selectExpr("id AS node", "id AS first_id")
    labelled = label_components(
        nodes, spark.createDataFrame(edges * 2, "node long, other long")
    )
    assert [
        row.component_id for row in collect_sorted(labelled, "node")
    ] == reference_connected_components(300, edges)


def test_handles_null_ids_and_duplicate_rows(spark):
    rows = [
        (None, "a b c"),
        (7, "A b c"),
        (7, "A b c"),
        (9, "a b c"),
        (None, "x"),
        (None, "X"),
        (3, None),
        (4, ""),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string"),
        "row",
        "node",
        "root",
        "component_id",
    )
    actual = simhash.simhash_components(docs).select("doc_id", "component_id").collect()
    expected = [
        (None, 7),
        (7, 7),
        (7, 7),
        (9, 7),
        (None, None),
        (None, None),
        (3, 3),
        (4, 3),
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    deduped = simhash.drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert [(row.doc_id, row.row) for row in collect_sorted(deduped)] == [
        (3, "decoy"),
        (7, "decoy"),
        (None, "decoy"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        simhash.simhash_components(
            spark.createDataFrame([], DOCUMENTS_SCHEMA)
        ).collect()
        == []
    )
