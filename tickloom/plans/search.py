"""Jobs that index and search knowledge-base articles and market notes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, explode, expr, struct, when

from tickloom.functions.guardrails import Guardrails
from tickloom.functions.text import document_text, search_terms, tokenize
from tickloom.kernels.scoring import TIE_DECIMALS
from tickloom.operators.joins import join_lookup
from tickloom.operators.search import TOP_K, Retriever
from tickloom.operators.tfidf import TfidfIndex, count_terms
from tickloom.operators.topk import APPROXIMATE_SAFETY_FACTOR
from tickloom.session import materialize, resolve_output_dir
from tickloom.sizing import repartition_if_small
from tickloom.sources.index import IncrementalVocabulary, open_index, save_index
from tickloom.sources.inputs import DataDir, read_input

DEFAULT_QUERY = "Risco de crédito e liquidez da carteira"
INITIAL_LOAD_END = date(2024, 7, 1)


def read_questions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the agent questions, deduplicating rows repeated by retries."""
    return repartition_if_small(
        read_input(spark, data_dir, "agent_questions").distinct(), "question_id"
    )


def article_index(spark: SparkSession, data_dir: DataDir) -> TfidfIndex:
    return TfidfIndex.build(read_input(spark, data_dir, "kb_articles"))


def _read_notes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return repartition_if_small(read_input(spark, data_dir, "market_notes"), "doc_no")


def note_index(
    spark: SparkSession, data_dir: DataDir, index_dir: str | None
) -> TfidfIndex:
    """Load the index saved by :func:`build_tfidf_index` under ``index_dir``, or build and save it if missing."""
    return open_index(
        _read_notes(spark, data_dir),
        f"{resolve_output_dir(spark, index_dir)}/note_index",
    )


def note_term_counts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the occurrences of each unigram and bigram per note."""
    counts = count_terms(_read_notes(spark, data_dir), "doc_no", document_text())
    return counts.selectExpr(
        "doc_no", "term", "if(contains(term, ' '), 2, 1) AS n_words", "term_count"
    )


def build_tfidf_index(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Build the TF-IDF index of the notes, and overwrite the saved ``vocabulary`` and ``postings``."""
    return save_index(
        TfidfIndex.build(_read_notes(spark, data_dir)),
        f"{resolve_output_dir(spark, output_dir)}/note_index",
    )


def upsert_tfidf_vocabulary(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    first_load_end: date = INITIAL_LOAD_END,
    output_dir: str | None = None,
) -> DataFrame:
    """Save the vocabulary of notes added before ``first_load_end``, then merge in later and revised notes."""
    notes = read_input(spark, data_dir, "market_notes")
    is_initial_load = expr(f"added_at < TIMESTAMP_NTZ '{first_load_end.isoformat()}'")
    vocabulary = IncrementalVocabulary(spark, resolve_output_dir(spark, output_dir))
    vocabulary.merge(notes.where(is_initial_load))
    return vocabulary.merge(notes.where(~is_initial_load))


def question_term_vectors(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Encode each question as an L2-normalized TF-IDF vector over the knowledge-base vocabulary."""
    return article_index(spark, data_dir).vectorize(
        read_questions(spark, data_dir), "question_id", "question"
    )


def score_notes_for_query(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    query: str = DEFAULT_QUERY,
    index_dir: str | None = None,
) -> DataFrame:
    """Compute the cosine similarity between ``query`` and every note."""
    scored_notes = note_index(spark, data_dir, index_dir).score_all(query)
    return scored_notes.select("doc_no", "doc_id", "n_shared_terms", "score")


def retrieve_top_articles(
    spark: SparkSession, data_dir: DataDir, *, k: int = TOP_K
) -> DataFrame:
    """Retrieve the top-k knowledge-base articles for each question."""
    index = article_index(spark, data_dir)
    hits = Retriever(index, k).search(read_questions(spark, data_dir), "question")
    hits_with_doc_id = join_lookup(
        hits, index.documents.select("doc_no", "doc_id"), ["doc_no"]
    )
    return hits_with_doc_id.select(
        "question_id", "hit_rank", "doc_no", "doc_id", "score"
    )


def retrieve_top_notes(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    k: int = TOP_K,
    index_dir: str | None = None,
) -> DataFrame:
    """Retrieve the exact top-k notes for each question, using joins to scale with both notes and questions."""
    retriever = Retriever(note_index(spark, data_dir, index_dir), k, by_joins=True)
    hits = retriever.search(read_questions(spark, data_dir), "question")
    return hits.select("question_id", "hit_rank", "doc_no", "score")


def approx_retrieve_notes(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    k: int = TOP_K,
    index_dir: str | None = None,
) -> DataFrame:
    """Retrieve the approximate top-k notes for each question, trading some recall for lower cost. Scores are exact.

    Candidates come from rare terms and the highest-weight postings of common terms, regardless of corpus size.
    """
    retriever = Retriever(
        note_index(spark, data_dir, index_dir), k, APPROXIMATE_SAFETY_FACTOR
    )
    hits = retriever.search(read_questions(spark, data_dir), "question")
    return hits.select("question_id", "hit_rank", "doc_no", "score")


def format_retrieval_context(
    spark: SparkSession, data_dir: DataDir, *, k: int = TOP_K
) -> DataFrame:
    """Format each question's retrieved articles as a context string and a list of sources."""
    contexts = Retriever(article_index(spark, data_dir), k).with_context(
        read_questions(spark, data_dir), "question"
    )
    return contexts.select("question_id", "n_hits", "context", "sources")


def article_citation_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report per-article retrieval statistics for accepted questions, including articles that are never retrieved."""
    index = article_index(spark, data_dir)
    accepted_text = when(
        Guardrails().reject_reason("question").isNull(), col("question")
    )
    retrieval_stats = (
        Retriever(index)
        .search(read_questions(spark, data_dir), accepted_text)
        .groupBy("doc_no")
        .agg(
            expr("count(1) AS n_hits"),
            expr("count_if(hit_rank = 1) AS n_first"),
            expr("count(DISTINCT symbol) AS n_symbols"),
            expr("avg(score) AS mean_score"),
            expr("max(asked_at) AS last_hit_at"),
        )
    )
    report = index.documents.select("doc_no", "doc_id").join(
        retrieval_stats, "doc_no", "left"
    )
    return report.fillna(0, ["n_hits", "n_first", "n_symbols"])


def knowledge_base_gaps(
    spark: SparkSession, data_dir: DataDir, *, index_dir: str | None = None
) -> DataFrame:
    """Find terms in accepted questions that appear in no article, with the highest-weight note for each term."""

    def explode_distinct_terms(df: DataFrame, text: Column) -> DataFrame:
        return df.withColumn("tokens", tokenize(text)).withColumn(
            "term", explode(array_distinct(search_terms("tokens")))
        )

    accepted_questions = read_questions(spark, data_dir).where(
        Guardrails().reject_reason("question").isNull()
    )
    article_terms = (
        explode_distinct_terms(
            read_input(spark, data_dir, "kb_articles"), document_text()
        )
        .select("term")
        .distinct()
    )
    missing_terms = materialize(
        explode_distinct_terms(accepted_questions, col("question"))
        .groupBy("term")
        .agg(expr("count(1) AS n_questions"), expr("max(asked_at) AS last_asked_at"))
        .join(article_terms, "term", "left_anti")
    )
    top_note_per_term = (
        join_lookup(
            note_index(spark, data_dir, index_dir).postings,
            missing_terms.select("term"),
            ["term"],
        )
        .groupBy("term", "doc_freq")
        .agg(
            F.max(struct(F.round("weight", TIE_DECIMALS), "doc_no", "weight")).alias(
                "best"
            )
        )
    )
    return missing_terms.join(top_note_per_term, "term", "left").selectExpr(
        *missing_terms.columns,
        "coalesce(doc_freq, 0) AS n_notes",
        "best.doc_no AS best_doc_no",
        "best.weight AS best_weight",
    )


JOBS = (
    note_term_counts,
    build_tfidf_index,
    upsert_tfidf_vocabulary,
    question_term_vectors,
    score_notes_for_query,
    retrieve_top_articles,
    retrieve_top_notes,
    approx_retrieve_notes,
    format_retrieval_context,
    article_citation_report,
    knowledge_base_gaps,
)
