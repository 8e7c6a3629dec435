"""TF-IDF vectors of documents and queries, over unigrams and bigrams.

A term's weight is its count times ``ln((1 + N) / (1 + doc_freq)) + 1``, and each vector is
L2-normalized. No minimum or maximum document frequency is applied.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, sqrt

from tickloom.functions.numeric import ColumnOrName
from tickloom.functions.text import document_text, search_terms, tokenize
from tickloom.operators.joins import LookupTable, join_lookup
from tickloom.session import materialize
from tickloom.sizing import estimate_task_count


def count_terms(texts: DataFrame, key: str, text: ColumnOrName) -> DataFrame:
    """Return one row per ``key`` and distinct ``term`` in its text, with ``term_count``."""
    # A text is far smaller than its exploded terms, so repartition first and count without another shuffle.
    texts = texts.repartition(estimate_task_count(texts), key)
    terms = texts.withColumn("tokens", tokenize(text)).select(
        key, explode(search_terms("tokens")).alias("term")
    )
    return terms.groupBy(key, "term").agg(count("*").alias("term_count"))


def smoothed_idf(n_documents: int) -> Column:
    """Compute the smoothed IDF from the ``doc_freq`` column."""
    return expr(f"ln({1 + n_documents}D / (1 + doc_freq)) + 1")


def with_normalized_weights(term_counts: DataFrame, key: str) -> DataFrame:
    """Add the L2-normalized ``weight`` to rows with a ``term_count`` and an ``idf``."""
    tfidf = col("term_count") * col("idf")
    return term_counts.withColumn(
        "weight", tfidf / sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy(key)))
    )


@dataclass(frozen=True)
class TfidfIndex:
    """A corpus, its ``vocabulary`` (term, doc_freq, idf) and its ``postings``, which add doc_no and weight."""

    documents: DataFrame
    vocabulary: LookupTable
    postings: DataFrame

    @classmethod
    def build(cls, documents: DataFrame) -> TfidfIndex:
        """Index documents that have a unique ``doc_no``, a ``title`` and a ``content``."""
        term_counts = materialize(count_terms(documents, "doc_no", document_text()))
        doc_frequencies = term_counts.groupBy("term").agg(count("*").alias("doc_freq"))
        idf = smoothed_idf(documents.count())
        vocabulary = LookupTable(doc_frequencies.withColumn("idf", idf), ["term"])
        if vocabulary.is_broadcast:
            term_stats = vocabulary.attach(term_counts)
        else:
            # Most terms in a large vocabulary occur in only one document, so omit them and default doc_freq to 1.
            multi_doc_terms = LookupTable(
                vocabulary.table.where("doc_freq > 1").drop("idf"), ["term"]
            )
            term_stats = multi_doc_terms.attach(term_counts, "left").fillna(
                1, ["doc_freq"]
            )
        postings = with_normalized_weights(term_stats.withColumn("idf", idf), "doc_no")
        return cls(
            documents,
            vocabulary,
            postings.select("doc_no", "term", "doc_freq", "idf", "weight"),
        )

    def vectorize(self, queries: DataFrame, key: str, text: ColumnOrName) -> DataFrame:
        """Compute ``term_count`` and ``weight`` for each query's terms, dropping out-of-vocabulary terms first."""
        term_counts = count_terms(queries, key, text)
        known_terms = self.vocabulary.attach(
            term_counts if self.vocabulary.is_broadcast else materialize(term_counts)
        )
        return with_normalized_weights(known_terms, key).select(
            key, "term", "term_count", "weight"
        )

    def score_all(self, query: str) -> DataFrame:
        """Return every document with its cosine similarity ``score`` and ``n_shared_terms`` for one query."""
        single_row_df = self.documents.sparkSession.range(1, numPartitions=1)
        query_vector = self.vectorize(single_row_df, "id", lit(query)).selectExpr(
            "term", "weight AS query_weight"
        )
        scores = (
            join_lookup(self.postings, query_vector, ["term"])
            .groupBy("doc_no")
            .agg(
                expr("count(1) AS n_shared_terms"),
                expr("sum(weight * query_weight) AS score"),
            )
        )
        return self.documents.join(scores, "doc_no", "left").fillna(
            0, ["n_shared_terms", "score"]
        )
