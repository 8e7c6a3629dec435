"""Search index persistence and incremental vocabulary updates."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, desc, expr, lit, struct

from tickloom.functions.text import document_text, search_terms, tokenize
from tickloom.operators.joins import LookupTable
from tickloom.operators.ordered import top_k_per_group
from tickloom.operators.tfidf import TfidfIndex, smoothed_idf
from tickloom.sources.tables import AppendTable, Commit, SnapshotTable


def save_index(index: TfidfIndex, index_dir: str) -> DataFrame:
    """Overwrite the index in ``index_dir`` and return the stored postings."""
    spark = index.postings.sparkSession
    vocab_table = SnapshotTable(spark, index_dir, "vocabulary")
    vocab_table.replace(index.vocabulary.table)
    # Write postings last, labelled with their vocabulary commit, so an interrupted rebuild stays consistent.
    return SnapshotTable(spark, index_dir, "postings").replace(
        index.postings, str(vocab_table.latest().number)
    )


def load_index(documents: DataFrame, index_dir: str) -> TfidfIndex:
    """Load the saved index of ``documents`` from ``index_dir``."""
    spark = documents.sparkSession
    vocab_table, postings_table = (
        SnapshotTable(spark, index_dir, name) for name in ("vocabulary", "postings")
    )
    postings = postings_table.read()
    commits_by_number = {str(commit.number): commit for commit in vocab_table.commits()}
    vocabulary = vocab_table.read_commit(
        commits_by_number[postings_table.latest().label]
    )
    return TfidfIndex(documents, LookupTable(vocabulary, ["term"]), postings)


def open_index(documents: DataFrame, index_dir: str) -> TfidfIndex:
    """Load the index from ``index_dir``, or build it from ``documents`` and save it if none exists."""
    if SnapshotTable(documents.sparkSession, index_dir, "postings").exists():
        return load_index(documents, index_dir)
    index = TfidfIndex.build(documents)
    return replace(index, postings=save_index(index, index_dir))


class IncrementalVocabulary:
    """Document frequencies over the latest revision of each ``doc_id``.

    A merge tokenises only new or updated notes. It first logs them, each with the terms of
    the revision it replaces, and then applies the delta to the stored frequencies.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.revisions = AppendTable(spark, base_dir, "note_revisions")
        self.terms = SnapshotTable(spark, base_dir, "live_vocabulary")

    def merge(self, notes: DataFrame) -> DataFrame:
        """Merge ``notes`` and return the updated vocabulary. Already processed notes are ignored."""
        self.revisions.append(self._newer_revisions(notes))
        last_applied = max(
            (int(commit.label) for commit in self.terms.commits()), default=0
        )
        for commit in self.revisions.commits():
            if commit.number > last_applied:
                self._apply(commit)
        return self.terms.read()

    def _newer_revisions(self, notes: DataFrame) -> DataFrame:
        def get_latest(revisions: DataFrame) -> DataFrame:
            return top_k_per_group(revisions, ["doc_id"], [desc("revision")], 1)

        incoming = get_latest(
            notes.withColumn("revision", struct("added_at", "doc_no"))
        )
        if self.revisions.exists():
            stored = get_latest(self.revisions.read()).selectExpr(
                "doc_id", "revision AS known", "terms AS replaced"
            )
            incoming = incoming.join(stored, "doc_id", "left").where(
                "known IS NULL OR revision > known"
            )
        else:
            incoming = incoming.withColumn("replaced", lit(None).cast("array<string>"))
        terms = array_distinct(search_terms("tokens")).alias("terms")
        return incoming.withColumn("tokens", tokenize(document_text())).select(
            "doc_id", "revision", terms, "replaced"
        )

    def _apply(self, commit: Commit) -> None:
        revisions = self.revisions.read_commit(commit)
        # After the first incremental merge, an empty merge must not overwrite previous_doc_freq.
        if len(self.terms.commits()) > 1 and revisions.isEmpty():
            return
        added = revisions.selectExpr(
            "explode(terms) AS term", "1L AS change", "0L AS saved"
        )
        removed = revisions.selectExpr(
            "explode(replaced) AS term", "-1L AS change", "0L AS saved"
        )
        counts = added.unionByName(removed)
        if self.terms.exists():
            counts = counts.unionByName(
                self.terms.read().selectExpr(
                    "term", "0L AS change", "doc_freq AS saved"
                )
            )
        # Each doc_id has exactly one initial revision, so this counts distinct documents.
        n_documents = self.revisions.read().where("replaced IS NULL").count()
        vocabulary = (
            counts.groupBy("term")
            .agg(
                expr("sum(saved + change) AS doc_freq"),
                expr("sum(saved) AS previous_doc_freq"),
            )
            .where("doc_freq > 0")
            .select(
                "term",
                "doc_freq",
                smoothed_idf(n_documents).alias("idf"),
                "previous_doc_freq",
            )
        )
        self.terms.replace(vocabulary, str(commit.number))
