"""Document retrieval for a table of queries."""

from __future__ import annotations

from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bit_xor,
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from tickloom.functions.numeric import ColumnOrName, as_column
from tickloom.functions.text import search_terms, tokenize
from tickloom.functions.wording import CONTEXT_ENTRY, NO_CONTEXT, render_template
from tickloom.kernels.scoring import PostingLists
from tickloom.operators.joins import LookupTable, join_lookup
from tickloom.operators.ordered import top_k_per_group
from tickloom.operators.tfidf import TfidfIndex
from tickloom.operators.topk import EXACT_SAFETY_FACTOR, find_top_k_documents
from tickloom.session import materialize, ship_package_with_tasks
from tickloom.sizing import (
    INDEX_BROADCAST_BYTES,
    measure_table_bytes,
    estimate_task_count,
)

TOP_K = 3


class Retriever:
    """Finds the ``k`` documents most similar to each query, breaking ties by highest ``doc_no``.

    An index within the broadcast limit is broadcast, so the queries are not shuffled. A larger index, or any
    index when ``by_joins`` is set, stays distributed and is searched with joins. Both strategies are exact by
    default; a lower ``safety_factor`` always uses joins and misses a few documents.
    """

    def __init__(
        self,
        index: TfidfIndex,
        k: int = TOP_K,
        safety_factor: float = EXACT_SAFETY_FACTOR,
        by_joins: bool = False,
    ) -> None:
        if k < 1:
            raise ValueError(f"At least one document must be retrieved, not {k}")
        self.index = index
        self.k = k
        self.caution = safety_factor
        self._postings = index.postings.select("doc_no", "term", "idf", "weight")
        self._shared = None
        if by_joins or safety_factor < EXACT_SAFETY_FACTOR:
            return
        self._postings = materialize(self._postings)
        if measure_table_bytes(self._postings) <= INDEX_BROADCAST_BYTES.of(
            self._postings
        ):
            posting_lists = PostingLists.pack(self._postings.toArrow())
            self._shared = self._postings.sparkSession.sparkContext.broadcast(
                vars(posting_lists)
            )

    def with_hits(self, queries: DataFrame, text: ColumnOrName) -> DataFrame:
        """Add ``hits``, an array of (doc_no, score) in descending score order; empty if no term matches."""
        return (
            self._hits_by_joins(queries, text)
            if self._shared is None
            else self._hits_in_place(queries, text)
        )

    def search(self, queries: DataFrame, text: ColumnOrName) -> DataFrame:
        """Return one row per hit, with ``hit_rank``, ``doc_no`` and ``score``."""
        hits = self.with_hits(queries, text).selectExpr(
            *queries.columns, "posexplode_outer(hits) AS (_at, _hit)"
        )
        return hits.where("_at IS NOT NULL").selectExpr(
            *queries.columns, "_at + 1 AS hit_rank", "_hit.*"
        )

    def with_context(self, queries: DataFrame, text: ColumnOrName) -> DataFrame:
        """Add ``n_hits``, the matched documents concatenated as ``context``, and their distinct ``sources``."""
        results = self.with_hits(queries, text)
        # One lookup join per rank keeps each query in a single row, which avoids regrouping the context entries.
        for rank in range(self.k):
            keyed_results = results.withColumn(
                "_doc_no", expr(f"get(hits, {rank}).doc_no")
            )
            results = self._quotations.attach(keyed_results, "left").withColumnRenamed(
                "_quotation", f"_quotation_{rank}"
            )
        entries_sql = (
            f"array({', '.join(f'_quotation_{rank}' for rank in range(self.k))})"
        )
        context = when(size("hits") == 0, NO_CONTEXT).otherwise(
            array_join(expr(f"{entries_sql}.entry"), "\n")
        )
        return results.select(
            *queries.columns,
            expr("bigint(size(hits)) AS n_hits"),
            context.alias("context"),
            expr(
                f"sort_array(array_distinct(array_compact({entries_sql}.source))) AS sources"
            ),
        )

    @cached_property
    def _quotations(self) -> LookupTable:
        context_entry = struct(render_template(CONTEXT_ENTRY).alias("entry"), "source")
        documents = self.index.documents.select(
            col("doc_no").alias("_doc_no"), context_entry.alias("_quotation")
        )
        return LookupTable(documents, ["_doc_no"])

    def _hits_in_place(self, queries: DataFrame, text: ColumnOrName) -> DataFrame:
        ship_package_with_tasks()
        broadcast_index, k = self._shared, self.k

        @arrow_udf("array<struct<doc_no: bigint, score: double>>")
        def top_hits(terms: pa.Array) -> pa.Array:
            return PostingLists(**broadcast_index.value).top_hits(terms, k)

        tokenized = queries.withColumn("_tokens", tokenize(text))
        return tokenized.withColumn("hits", top_hits(search_terms("_tokens"))).drop(
            "_tokens"
        )

    def _hits_by_joins(self, queries: DataFrame, text: ColumnOrName) -> DataFrame:
        # Deduplicate the query texts so that each is searched only once.
        keyed_queries = queries.withColumn("_text", as_column(text))
        texts = (
            keyed_queries.select("_text")
            .distinct()
            .repartition(estimate_task_count(queries), "_text")
        )
        texts = materialize(texts.withColumn("query_id", monotonically_increasing_id()))
        # Documents with identical vectors tie, so only the k with the highest doc_no can be hits.
        hash_parts = (
            bit_xor(xxhash64(lit(salt), "term", "weight")).alias(salt)
            for salt in ("high", "low")
        )
        vector_digests = self._postings.groupBy("doc_no").agg(
            struct(*hash_parts).alias("digest")
        )
        candidates = top_k_per_group(
            vector_digests, ["digest"], [desc("doc_no")], self.k
        )
        postings = join_lookup(
            self._postings, candidates.select("doc_no"), ["doc_no"], "left_semi"
        )

        top_documents = find_top_k_documents(
            self.index.vectorize(texts, "query_id", "_text"),
            postings,
            self.k,
            self.caution,
        )
        sorted_hits_sql = "sort_array(collect_list(struct(hit_rank, struct(doc_no, score) AS hit))).hit AS hits"
        hits = (
            top_documents.groupBy("query_id")
            .agg(expr(sorted_hits_sql))
            .join(texts, "query_id")
            .drop("query_id")
        )
        results = join_lookup(keyed_queries, hits, ["_text"], "left")
        return results.select(*queries.columns, expr("coalesce(hits, array()) AS hits"))
