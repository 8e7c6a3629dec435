"""Rank a small in-memory corpus by TF-IDF cosine similarity for a batch of queries."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Scores equal to this many decimals are ties, so floating-point summation order does not affect the ranking.
TIE_DECIMALS = 9
# Target size of one score matrix (queries x documents).
_SCORE_CELLS = 1 << 19
# A term in more than this fraction of the documents is cheaper to score as a dense row.
_DENSE_SHARE = 1 / 8


@dataclass(frozen=True)
class PostingLists:
    """A term-by-document matrix, dense for the common terms and sparse for the others."""

    terms: pa.Array
    idf: np.ndarray
    # Sorted descending: argmax picks the first of equal scores, so ties go to the highest document number.
    doc_nos: np.ndarray
    # The ids of the common terms, ascending, and a row of weights for each.
    common: np.ndarray
    dense: np.ndarray
    # The remaining terms in CSR format: term i has the columns and weights at starts[i]:starts[i + 1].
    starts: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    @classmethod
    def pack(cls, postings: pa.Table) -> PostingLists:
        encoded = postings["term"].combine_chunks().dictionary_encode()
        terms = encoded.indices.to_numpy()
        weights = postings["weight"].to_numpy()
        doc_nos, doc_idx = np.unique(postings["doc_no"].to_numpy(), return_inverse=True)
        columns = (len(doc_nos) - 1 - doc_idx).astype(np.int32)
        idf = np.empty(len(encoded.dictionary))
        idf[terms] = postings["idf"].to_numpy()

        is_common = np.bincount(terms) > _DENSE_SHARE * len(doc_nos)
        common = np.flatnonzero(is_common)
        is_dense = is_common[terms]
        dense = np.zeros((len(common), len(doc_nos)))
        dense[np.searchsorted(common, terms[is_dense]), columns[is_dense]] = weights[
            is_dense
        ]
        sparse = np.flatnonzero(~is_dense)[np.argsort(terms[~is_dense])]
        starts = np.searchsorted(terms[sparse], np.arange(len(idf) + 1))
        return cls(
            encoded.dictionary,
            idf,
            doc_nos[::-1],
            common,
            dense,
            starts,
            columns[sparse],
            weights[sparse],
        )

    def top_hits(self, queries: pa.ListArray, k: int) -> pa.ListArray:
        """Return up to ``k`` top documents with a positive score for each list of query terms."""
        doc_nos = np.zeros((len(queries), k), np.int64)
        scores = np.zeros((len(queries), k))
        if len(self.doc_nos):
            rows, terms, weights = self._vectors(queries)
            step = max(1, _SCORE_CELLS // len(self.doc_nos))
            for start in range(0, len(queries), step):
                batch = slice(*np.searchsorted(rows, [start, start + step]))
                score_matrix = self._cosines(
                    rows[batch] - start,
                    terms[batch],
                    weights[batch],
                    min(step, len(queries) - start),
                )
                doc_nos[start : start + step], scores[start : start + step] = (
                    self._best(score_matrix, k)
                )
        is_hit = scores > 0
        offsets = np.concatenate([[0], is_hit.sum(axis=1).cumsum()], dtype=np.int32)
        hits = pa.StructArray.from_arrays(
            [doc_nos[is_hit], scores[is_hit]], ["doc_no", "score"]
        )
        return pa.ListArray.from_arrays(offsets, hits)

    def _vectors(
        self, queries: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, term id and L2-normalized TF-IDF weight of each in-vocabulary term, ordered by row."""
        term_ids = pc.index_in(queries.flatten(), self.terms).fill_null(-1).to_numpy()
        rows = pc.list_parent_indices(queries).to_numpy()
        flat_idx, counts = np.unique(
            (rows * len(self.terms) + term_ids)[term_ids >= 0], return_counts=True
        )
        rows, terms = np.divmod(flat_idx, len(self.terms))
        tfidf = counts * self.idf[terms]
        return rows, terms, tfidf / np.sqrt(np.bincount(rows, tfidf * tfidf))[rows]

    def _cosines(
        self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_rows: int
    ) -> np.ndarray:
        lengths = self.starts[terms + 1] - self.starts[terms]
        entries = np.repeat(
            self.starts[terms + 1] - lengths.cumsum(), lengths
        ) + np.arange(lengths.sum())
        flat_idx = np.repeat(rows * len(self.doc_nos), lengths) + self.columns[entries]
        products = np.repeat(weights, lengths) * self.weights[entries]
        common_weights = np.zeros((n_rows, len(self.common)))
        is_common = lengths == 0
        common_weights[
            rows[is_common], np.searchsorted(self.common, terms[is_common])
        ] = weights[is_common]
        score_matrix = common_weights @ self.dense
        np.add.at(score_matrix.reshape(-1), flat_idx, products)
        return score_matrix

    def _best(self, score_matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Select each row's top ``k`` documents, zeroing their scores in place. Missing hits get a score of 0."""
        rows = np.arange(len(score_matrix))
        columns, scores = [], []
        for _ in range(k):
            max_scores = score_matrix.max(axis=1, keepdims=True)
            tie_threshold = np.minimum(
                max_scores, max_scores.round(TIE_DECIMALS) - 10.0**-TIE_DECIMALS / 2
            )
            best_columns = (
                score_matrix >= np.maximum(tie_threshold, np.finfo(float).tiny)
            ).argmax(axis=1)
            columns.append(best_columns)
            scores.append(score_matrix[rows, best_columns])
            score_matrix[rows, best_columns] = 0
        return self.doc_nos[np.column_stack(columns)], np.column_stack(scores)
