"""Tests for TF-IDF indexing and top-k ranking."""

import random
import re

import pytest

from tests.support import (
    JOIN_SEARCH_CONF,
    assert_same_rows,
    index_by_key,
    to_records,
    run_sql,
    settings,
)
from tickloom.operators import topk
from tickloom.operators.search import Retriever
from tickloom.operators.tfidf import TfidfIndex, count_terms
from tickloom.plans import search, search_sql
from tickloom.session import materialize
from tickloom.sizing import (
    BLOCK_ROWS,
    BROADCAST_BYTES,
    TILE_TERMS,
    estimate_input_bytes,
    measure_table_bytes,
)
from tickloom.sources.index import load_index, save_index


def make_corpus(spark, *texts: str):
    return spark.createDataFrame(
        [(i, "", text) for i, text in enumerate(texts)], ["doc_no", "title", "content"]
    )


def run_search(index: TfidfIndex, k: int, *texts: str):
    queries_df = index.documents.sparkSession.createDataFrame(
        enumerate(texts), ["id", "text"]
    )
    return Retriever(index, k).search(queries_df, "text").drop("text")


def test_scores_match_known_values_and_ties_rank_later_document_first(spark):
    hits = sorted(
        run_search(
            TfidfIndex.build(make_corpus(spark, "aa bb", "aa cc")),
            3,
            "aa bb",
            "AA",
            "zz",
            " ",
        ).collect()
    )
    assert [hit[:3] for hit in hits] == [(0, 1, 0), (0, 2, 1), (1, 1, 1), (1, 2, 0)]
    assert [hit.score for hit in hits] == pytest.approx(
        [1, 0.201993, 0.449436, 0.449436], abs=1e-6
    )


def test_retriever_requires_positive_k(spark):
    with pytest.raises(ValueError):
        Retriever(TfidfIndex.build(make_corpus(spark, "aa")), k=0)


@pytest.mark.parametrize("k, block_rows", [(1, 100_000), (4, 200)])
def test_pruned_search_matches_exhaustive_search(spark, monkeypatch, k, block_rows):
    monkeypatch.setattr(topk, "PAGE_POSTINGS", 3)
    rng = random.Random(k)
    words = [f"w{rank}" for rank in range(1, 80)]

    def generate_text(max_words: int) -> str:
        return " ".join(
            rng.choices(
                words, [1 / rank for rank in range(1, 80)], k=rng.randint(1, max_words)
            )
        )

    duplicate_text = "w1 w2 w9"
    tied_texts = [f"w1 only{i}" for i in range(30)]
    index = TfidfIndex.build(
        make_corpus(
            spark,
            *[duplicate_text] * 200,
            *tied_texts,
            *(generate_text(30) for _ in range(400)),
        )
    )
    questions = [
        "w1",
        duplicate_text,
        "only3 w1",
        *(generate_text(8) for _ in range(150)),
    ]
    expected = to_records(run_search(index, k, *questions))
    with settings(spark, JOIN_SEARCH_CONF | {BLOCK_ROWS.setting: str(block_rows)}):
        assert_same_rows(run_search(index, k, *questions), expected)


def generate_zipf_texts(n: int, n_words: int, seed: int) -> list[str]:
    rng, ranks = random.Random(seed), range(1, 60)
    return [
        " ".join(
            f"w{rank}" for rank in rng.choices(ranks, [1 / r for r in ranks], k=n_words)
        )
        for _ in range(n)
    ]


@pytest.mark.parametrize("k", [2, 700])
def test_tiling_and_chunking_preserve_search_results(spark, monkeypatch, k):
    monkeypatch.setattr(topk, "PAGE_POSTINGS", 2)
    # These documents differ by less than the rounding error of the weights in a tile.
    near_duplicates = [f"{'near ' * n}miss" for n in range(130, 100, -1)]
    index = TfidfIndex.build(
        make_corpus(spark, *near_duplicates, *generate_zipf_texts(600, 20, seed=1))
    )
    questions = ["near", "near miss", "unknown", *generate_zipf_texts(120, 12, seed=2)]
    expected = to_records(run_search(index, k, *questions))
    with settings(spark, JOIN_SEARCH_CONF | {TILE_TERMS.setting: "400"}):
        assert_same_rows(run_search(index, k, *questions), expected)


def measure_shuffle_growth(
    spark, monkeypatch, safety_factor: float, base_size: int
) -> float:
    """Return the growth factor of bytes sent to search tasks when document and query counts are quadrupled."""

    def map_in_arrow_spy(df, *args):
        input_bytes.append(measure_table_bytes(df))
        return map_in_arrow(df, *args)

    def make_vectors(key: str, n: int):
        angle = f"(id + 0.5D) / {n} * pi() / 2"
        weights = f"posexplode(array(sin({angle}), cos({angle}))) AS (term, weight)"
        return spark.range(n).selectExpr(f"id AS {key}", weights)

    input_bytes, df_class = [], type(spark.range(0))
    map_in_arrow = df_class.mapInArrow
    monkeypatch.setattr(df_class, "mapInArrow", map_in_arrow_spy)
    totals = []
    for n in (base_size, 4 * base_size):
        assert (
            topk.find_top_k_documents(
                make_vectors("query_id", n), make_vectors("doc_no", n), 3, safety_factor
            ).count()
            == 3 * n
        )
        totals.append(sum(input_bytes))
        input_bytes.clear()
    return totals[1] / totals[0]


def test_exact_search_shuffle_size_scales_linearly(spark, monkeypatch):
    assert (
        measure_shuffle_growth(spark, monkeypatch, topk.EXACT_SAFETY_FACTOR, 100) <= 4
    )


def test_approximate_search_reaches_90_percent_recall_with_fewer_scored_pairs(
    spark, small_dir, tmp_path, monkeypatch
):
    def full_scores_spy(candidates_df, postings_df):
        scored_pair_counts.append(candidates_df.count())
        return full_scores(candidates_df, postings_df)

    scored_pair_counts = []
    full_scores = topk._full_scores
    options = {"index_dir": str(tmp_path)}
    monkeypatch.setattr(topk, "_full_scores", full_scores_spy)
    search.retrieve_top_notes(spark, small_dir, **options)
    monkeypatch.delattr(TfidfIndex, "build")
    approx_hits = index_by_key(
        search.approx_retrieve_notes(spark, small_dir, **options),
        "question_id",
        "doc_no",
    )
    with settings(spark, JOIN_SEARCH_CONF | {BROADCAST_BYTES.setting: "0"}):
        assert_same_rows(
            search.approx_retrieve_notes(spark, small_dir, **options),
            list(approx_hits.values()),
        )
    assert scored_pair_counts[1] < scored_pair_counts[0]

    exact_retriever = Retriever(search.note_index(spark, small_dir, **options), 200)
    scores = index_by_key(
        exact_retriever.search(search.read_questions(spark, small_dir), "question"),
        "question_id",
        "doc_no",
    )
    exact_hits = to_records(
        run_sql(f"{search_sql.RETRIEVE_TOP_NOTES} ORDER BY hit_rank", small_dir)
    )
    cutoff_scores = {hit["question_id"]: hit["score"] for hit in exact_hits}
    assert all(
        hit["score"] == pytest.approx(scores[pair]["score"])
        for pair, hit in approx_hits.items()
    )
    assert sum(
        hit["score"] >= cutoff_scores[hit["question_id"]] - 1e-6
        for hit in approx_hits.values()
    ) >= 0.9 * len(exact_hits)


def test_approximate_search_shuffle_size_scales_linearly(spark, monkeypatch):
    assert (
        measure_shuffle_growth(spark, monkeypatch, topk.APPROXIMATE_SAFETY_FACTOR, 16)
        <= 4
    )


def test_documents_are_written_once_regardless_of_tile_count(spark, capsys):
    def make_vectors(key: str, n: int):
        return materialize(
            spark.range(n).selectExpr(
                f"id AS {key}", "array(id) AS term_ids", "array(1D) AS weights"
            )
        )

    queries_df = make_vectors("query_id", 200)
    documents_df = make_vectors("doc_no", 20_000)
    rows_read = []
    bytes_written = []
    for max_terms in (200, 5):
        with settings(spark, {TILE_TERMS.setting: str(max_terms)}):
            tiles_df = topk._build_tiles(queries_df, documents_df)
        tiles_df.explain()
        assert "Exchange" not in capsys.readouterr().out
        rows_read.append(tiles_df.where("is_document").count())
        bytes_written.append(estimate_input_bytes(tiles_df))
    assert rows_read[1] >= 40 * 20_000 and bytes_written[1] < 1.2 * bytes_written[0]


def test_terms_are_counted_without_being_shuffled(spark, capsys):
    counts_df = count_terms(
        spark.createDataFrame([(1, "aa aa"), (1, "aa"), (None, "bb")], ["id", "text"]),
        "id",
        "text",
    )
    counts_df.explain("formatted")
    assert not re.search(r"Exchange\nInput .*term#", capsys.readouterr().out)
    assert set(counts_df.collect()) == {(1, "aa", 3), (1, "aa aa", 1), (None, "bb", 1)}


def test_postings_match_when_vocabulary_is_too_large_to_broadcast(spark):
    documents_df = make_corpus(spark, *generate_zipf_texts(40, 10, seed=3))
    expected = to_records(TfidfIndex.build(documents_df).postings)
    with settings(spark, {BROADCAST_BYTES.setting: "0"}):
        assert_same_rows(TfidfIndex.build(documents_df).postings, expected)


def test_rebuild_overwrites_saved_index(spark, tmp_path):
    for documents_df in (
        make_corpus(spark, "old words"),
        make_corpus(spark, "fresh", "new"),
    ):
        save_index(TfidfIndex.build(documents_df), str(tmp_path))
    saved_index = load_index(documents_df, str(tmp_path))
    assert {row.term for row in saved_index.vocabulary.table.collect()} == {
        "fresh",
        "new",
    }
    assert run_search(saved_index, 3, "old", "new").collect() == [(1, 1, 1, 1.0)]


def test_vocabulary_upsert_is_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        vocabulary_df = search.upsert_tfidf_vocabulary(
            spark, odd_dir, output_dir=str(tmp_path)
        )
        assert_same_rows(
            vocabulary_df, run_sql(search_sql.UPSERT_TFIDF_VOCABULARY, odd_dir)
        )
