"""Tests that budgets respect weights and available tokens, and that each leaf samples a prefix of its epochs."""

from collections import Counter

import pytest
from pyspark.sql.functions import expr

from tests.llm.corpus import documents, with_conflicting_columns
from tickloom.llm import queries
from tickloom.llm.mixing import MixLevel, mix_corpus, plan_budgets

MIX_LEVELS = (
    MixLevel("domain", {"web": 3, "spam": 0}),
    MixLevel("lang", {"en": 2, ("books", "en"): 1}),
    MixLevel("source"),
)
AVAILABLE_TOKENS = {
    "web/en/a": 5_000,
    "web/en/b": 100,
    "web/de/a": 400,
    "books/en/c": 5_000,
    "books/de/c": 5_000,
    "spam/en/d": 9_000,
}


@pytest.mark.parametrize(
    "total, epochs, expected",
    [
        pytest.param(400, 1, [100, 100, 100, 50, 50], id="enough of everything"),
        pytest.param(
            1_200, 1, [500, 100, 300, 150, 150], id="a sibling source makes up"
        ),
        pytest.param(
            4_000, 1, [2_500, 100, 400, 500, 500], id="a sibling language makes up"
        ),
        pytest.param(4_000, 2, [2_000, 200, 800, 500, 500], id="epochs add supply"),
        pytest.param(
            12_001, 1, [5_000, 100, 400, 3_251, 3_250], id="another domain makes up"
        ),
        pytest.param(
            10**15, 1, [5_000, 100, 400, 5_000, 5_000], id="not enough in all"
        ),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(
    spark, total, epochs, expected
):
    leaves = spark.createDataFrame(
        [(path.split("/"), n) for path, n in AVAILABLE_TOKENS.items()],
        "path array<string>, tokens long",
    )
    budgets = {
        "/".join(row.path): row.budget
        for row in plan_budgets(leaves, MIX_LEVELS, total, epochs).collect()
    }
    assert budgets == dict(zip(AVAILABLE_TOKENS, expected))


@pytest.mark.parametrize("seed, partitions", [(1, 1), (2, 7)])
def test_each_leaf_samples_prefix_of_seeded_epoch_order(spark, seed, partitions):
    source_expr = (
        "CASE WHEN id < 3000 THEN 'hot' WHEN id < 3200 THEN 'rare' END AS source"
    )
    ids = spark.range(3_900, numPartitions=partitions)
    docs = ids.selectExpr(
        "id AS doc_id", "repeat('w ', 1 + id % 9) AS text", source_expr
    )
    ordered_docs = docs.withColumn("epoch", expr("explode(sequence(0, 3))")).orderBy(
        "epoch", expr(f"xxhash64({seed}, epoch, xxhash64(doc_id, text))")
    )
    expected, tokens_by_source = [], Counter()
    for row in ordered_docs.collect():
        if tokens_by_source[row.source] < 2_500:
            tokens_by_source[row.source] += len(row.text.split())
            expected.append((row.doc_id, row.epoch, len(row.text.split())))
    sampled = mix_corpus(docs, [MixLevel("source")], total_tokens=7_500, seed=seed)
    assert sorted(sampled.select("doc_id", "epoch", "n_tokens").collect()) == sorted(
        expected
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " ", "a"),
        (3, "w " * 300_000, "a"),
        *[(None, "tied rows", None)] * 3,
        (4, "x", "b"),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string, source string"),
        "path",
        "Epoch",
        "tokens",
        "a.b",
    )
    sampled = mix_corpus(docs, [MixLevel("source", {"b": 0, None: 1})], total_tokens=2)
    assert Counter(
        sampled.select("doc_id", "epoch", "n_tokens", "path", "tokens").collect()
    ) == {
        (3, 0, 300_000, "decoy", "decoy"): 1,
        (None, 0, 2, "decoy", "decoy"): 3,
    }


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_corpus(documents(spark, []), [MixLevel("source")]).collect() == []
    with pytest.raises(ValueError):
        MixLevel("source", {"a": -1})


def test_job_matches_target_domain_weights(spark, small_dir):
    tokens_by_domain = dict(
        queries.source_mix(spark, small_dir).groupBy("domain").sum("n_tokens").collect()
    )
    shares = {
        domain: n / sum(tokens_by_domain.values())
        for domain, n in tokens_by_domain.items()
    }
    assert shares == pytest.approx(queries.TRAINING_MIX[0].weights, abs=0.03)
