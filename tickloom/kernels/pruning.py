"""Top-k sparse similarity search over document chunks, with dynamic pruning to skip most postings."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target batch sizes: query terms per scan plan, and postings per aggregation.
_BATCH_TERMS = 4_096
_BATCH_POSTINGS = 1 << 16
# Sketch bytes per document term, and the number of quantization levels for the weight in each byte.
_SKETCH_BYTES, _SKETCH_PARTS = 8, 250


class SparseVectors(NamedTuple):
    """Vectors in CSR format: row i has the ``terms`` and float32 ``weights`` at ``starts[i]:starts[i + 1]``."""

    ids: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.ids)), np.diff(self.starts))

    def take(self, rows: slice) -> SparseVectors:
        starts = self.starts[rows.start : rows.stop + 1]
        entries = slice(starts[0], starts[-1])
        return SparseVectors(
            self.ids[rows],
            starts - starts[0],
            self.terms[entries],
            self.weights[entries],
        )


class PruningConfig(NamedTuple):
    """Pruning parameters. A query's threshold is ``floor_share`` times its ``k``-th best score, minus ``margin``."""

    k: int
    page: int
    caution: float
    unmet_share: float
    floor_share: float
    margin: float


def find_candidate_pairs(
    queries: SparseVectors, chunks: Iterable[SparseVectors], rules: PruningConfig
) -> Iterator[list[np.ndarray]]:
    """Yield the query ids, document ids and scores of the pairs that reach their query's score threshold."""
    encoded = pa.array(queries.terms).dictionary_encode()
    queries, oov_id = queries._replace(terms=encoded.indices.to_numpy()), len(
        encoded.dictionary
    )
    batches = [
        _QueryBatch(queries.take(rows), rules)
        for rows in _batch_slices(np.diff(queries.starts), _BATCH_TERMS)
    ]
    for chunk in chunks:
        terms = (
            pc.index_in(chunk.terms, encoded.dictionary).fill_null(oov_id).to_numpy()
        )
        postings = _Postings(chunk._replace(terms=terms), oov_id + 1, rules)
        for batch in batches:
            batch.search(postings)
        del postings
    for batch in batches:
        rows, doc_ids, scores = batch.found
        yield [batch.queries.ids[rows], doc_ids, scores]


def _batch_slices(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split items into contiguous batches. A batch may exceed ``target_size`` by less than its last item's size."""
    starts = np.flatnonzero(
        np.diff((sizes.cumsum() - sizes) // target_size, prepend=-1)
    )
    return [slice(*bounds) for bounds in pairwise([*starts, len(sizes)])]


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.repeat(starts + lengths - lengths.cumsum(), lengths) + np.arange(
        lengths.sum()
    )


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted integer keys and their original indices. Packing these in low bits is far faster than argsort."""
    index_bits = len(keys).bit_length()
    packed = np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys)))
    return packed >> index_bits, packed & (1 << index_bits) - 1


def _argsort_by_row(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the indices that sort by row, then value. A batch's rows fit in 16 bits, which NumPy sorts fastest."""
    order = values.argsort()
    return order[rows[order].astype(np.uint16).argsort(kind="stable")]


class _Postings:
    """A chunk's inverted index, sorted by term and descending weight, in blocks ending after 1, 2, 4, ... pages.

    Each block holds ``length`` postings, and reading it lowers the upper bound on unread weights by ``fall``.
    Its ``rate`` is the largest reduction per posting in this or any later block of the term. The ``sketch``
    hashes each document's terms to slots, each holding the maximum weight of its terms, rounded up.
    """

    def __init__(
        self, documents: SparseVectors, n_terms: int, rules: PruningConfig
    ) -> None:
        self.documents, rows = documents, documents.rows()
        self.sketch = np.zeros(_SKETCH_BYTES * len(rows), np.uint8)
        quantized_weights = np.ceil(documents.weights * _SKETCH_PARTS).astype(np.uint8)
        np.maximum.at(self.sketch, self.slots(rows, documents.terms), quantized_weights)
        # Positive floats sort in the same order as their integer bit patterns.
        order = _sort_with_indices(-documents.weights.view(np.int32))[1]
        order = order[_sort_with_indices(documents.terms[order])[1]]
        self.rows = rows[order]
        self.weights = documents.weights[order]
        self.counts = np.bincount(documents.terms, minlength=n_terms)
        self.starts = self.counts.cumsum() - self.counts
        # Scratch buffer used by one batch at a time and reset to zero after each use.
        self.columns = np.zeros(n_terms, np.int32)

        depths = np.append(0, rules.page << np.arange(32))
        self.n_steps = np.searchsorted(depths, self.counts)
        self.first_step = self.n_steps.cumsum() - self.n_steps
        block = _concat_ranges(np.zeros_like(self.n_steps), self.n_steps)
        start = np.repeat(self.starts, self.n_steps)
        count = np.repeat(self.counts, self.n_steps)
        self.length = np.minimum(depths[block + 1], count) - depths[block]
        upper_bound = self.weights[start + depths[block]] * np.where(
            block > 0, rules.caution, 1
        )
        self.fall = upper_bound - np.where(
            depths[block + 1] < count, np.roll(upper_bound, -1), 0
        )
        self.rate = self.fall / self.length
        for level in range(block.max(initial=0), 0, -1):
            idx = np.flatnonzero(block == level)
            self.rate[idx - 1] = np.maximum(self.rate[idx - 1], self.rate[idx])

    def slots(self, docs: np.ndarray, terms: np.ndarray) -> np.ndarray:
        start, end = (
            _SKETCH_BYTES * self.documents.starts.take(idx) for idx in (docs, docs + 1)
        )
        return start + terms.astype(np.uint32) % (end - start).astype(np.uint32)


class _QueryBatch:
    """Search state for a query batch: score thresholds (``floors``) and rows, document ids and scores (``found``)."""

    def __init__(self, queries: SparseVectors, rules: PruningConfig) -> None:
        self.queries = queries
        self.rules = rules
        self.floors = np.zeros(len(queries.ids))
        self.found = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)

    def search(self, postings: _Postings) -> None:
        """Search one chunk. Unset thresholds are seeded from the top documents on the query terms' first pages."""
        terms = self.queries.terms
        query_rows = self.queries.rows()
        n_docs = len(postings.documents.ids)
        seed_lengths = np.minimum(postings.counts[terms], self.rules.page) * (
            self.floors[query_rows] == 0
        )
        seeds = [np.empty(0, np.int64)]
        for pair_ids, partial_scores in self._meet(
            postings, seed_lengths, np.zeros(len(terms))
        ):
            rows = pair_ids // n_docs
            seeds.append(
                pair_ids[
                    partial_scores
                    >= self._kth_best(rows, partial_scores)[rows] - self.rules.margin
                ]
            )
        seeds = np.concatenate(seeds)
        self._keep(postings, seeds)

        lengths, unread_bounds = self._plan(postings)
        min_gains = self.floors - np.bincount(
            query_rows, self.queries.weights * unread_bounds
        )
        candidates = seeds[:0]
        for pair_ids, gains in self._meet(postings, lengths, unread_bounds):
            idx = np.flatnonzero(gains >= min_gains[pair_ids // n_docs])
            rows, docs = np.divmod(pair_ids[idx], n_docs)
            idx = idx[
                gains[idx] + self._unread_at_most(postings, rows, docs, unread_bounds)
                >= self.floors[rows]
            ]
            candidates = np.append(
                candidates, np.setdiff1d(pair_ids[idx], seeds, assume_unique=True)
            )
            if len(candidates) > _BATCH_POSTINGS:
                self._keep(postings, candidates)
                candidates = candidates[:0]
        self._keep(postings, candidates)

    def _plan(self, postings: _Postings) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of postings to read for each query term, and the upper bound on its unread weights."""
        terms = self.queries.terms
        n_blocks = postings.n_steps[self.queries.terms]
        entries = np.repeat(np.arange(len(terms)), n_blocks)
        blocks = _concat_ranges(postings.first_step[terms], n_blocks)
        rows = self.queries.rows()[entries]
        weights = self.queries.weights[entries]
        reductions = postings.fall[blocks]
        rates = weights * postings.rate[blocks]
        # Skip the lowest-rate blocks while their cumulative score bound stays below the allowed share of the threshold.
        order = _argsort_by_row(rows, rates)
        cum_bounds = np.append(0, (weights * reductions)[order].cumsum())
        budget = (
            cum_bounds[np.searchsorted(rows, np.arange(len(self.floors)))]
            + self.rules.unmet_share * self.floors
        )
        over_budget = cum_bounds[1:] >= budget[rows]
        min_rate = np.full(len(self.floors), np.inf)
        np.minimum.at(min_rate, rows[over_budget], rates[order[over_budget]])
        is_read = rates >= min_rate[rows]
        lengths = np.bincount(
            entries, postings.length[blocks] * is_read, len(terms)
        ).astype(np.int64)
        return lengths, np.bincount(entries, reductions * ~is_read, len(terms))

    def _meet(
        self, postings: _Postings, lengths: np.ndarray, unread_bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Scan postings, yielding flat query-by-document indices and their score gains over ``unread_bounds``."""
        queries = self.queries
        n_docs = len(postings.documents.ids)
        row_offsets = queries.rows() * n_docs
        for query_slice in _batch_slices(
            np.add.reduceat(lengths, queries.starts[:-1]), _BATCH_POSTINGS
        ):
            batch = slice(
                queries.starts[query_slice.start], queries.starts[query_slice.stop]
            )
            n = lengths[batch]
            idx = _concat_ranges(postings.starts[queries.terms[batch]], n)
            if len(idx):
                pair_ids = np.repeat(row_offsets[batch], n) + postings.rows[idx]
                gains = np.repeat(queries.weights[batch], n) * (
                    postings.weights[idx] - np.repeat(unread_bounds[batch], n)
                )
                pair_ids, order = _sort_with_indices(pair_ids)
                is_first = np.append(True, pair_ids[1:] != pair_ids[:-1])
                yield pair_ids[is_first], np.bincount(is_first.cumsum(), gains[order])[
                    1:
                ]

    def _unread_at_most(
        self,
        postings: _Postings,
        rows: np.ndarray,
        docs: np.ndarray,
        unread_bounds: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on each pair's remaining score, using sketch weights capped at ``unread_bounds``."""
        entries = np.flatnonzero(unread_bounds)
        score_bounds = np.empty(len(rows))
        starts = np.searchsorted(entries, self.queries.starts)
        lengths = np.diff(starts)[rows]
        for batch in _batch_slices(lengths, _BATCH_POSTINGS):
            n = lengths[batch]
            idx = entries[_concat_ranges(starts[rows[batch]], n)]
            pairs = np.repeat(np.arange(len(n)), n)
            quantized_weights = postings.sketch.take(
                postings.slots(docs[batch][pairs], self.queries.terms[idx])
            )
            weights = np.minimum(quantized_weights / _SKETCH_PARTS, unread_bounds[idx])
            score_bounds[batch] = np.bincount(
                pairs, self.queries.weights[idx] * weights, len(n)
            )
        return score_bounds

    def _scores(
        self, postings: _Postings, rows: np.ndarray, docs: np.ndarray
    ) -> np.ndarray:
        """Compute the full dot product of each query-document pair."""
        documents = postings.documents
        columns = postings.columns
        terms = np.unique(self.queries.terms)
        columns[terms] = np.arange(1, len(terms) + 1)
        query_matrix = np.zeros(
            (len(self.floors), len(terms) + 1), self.queries.weights.dtype
        )
        query_matrix[self.queries.rows(), columns[self.queries.terms]] = (
            self.queries.weights
        )
        starts = documents.starts[docs]
        scores = np.empty(len(docs))
        lengths = documents.starts[docs + 1] - starts
        for batch in _batch_slices(lengths, _BATCH_POSTINGS):
            n = lengths[batch]
            idx = _concat_ranges(starts[batch], n)
            flat_idx = np.repeat(rows[batch] * query_matrix.shape[1], n) + columns.take(
                documents.terms.take(idx)
            )
            scores[batch] = np.add.reduceat(
                query_matrix.take(flat_idx) * documents.weights.take(idx),
                n.cumsum() - n,
            )
        columns[terms] = 0
        return scores

    def _keep(self, postings: _Postings, pair_ids: np.ndarray) -> None:
        """Score new pairs, raise the thresholds, and prune the candidates that score below them."""
        if not len(pair_ids):
            return
        rows, docs = np.divmod(pair_ids, len(postings.documents.ids))
        new_candidates = (
            rows,
            postings.documents.ids[docs],
            self._scores(postings, rows, docs),
        )
        rows, doc_ids, scores = map(np.concatenate, zip(self.found, new_candidates))
        self.floors = np.maximum(
            self._kth_best(rows, scores) * self.rules.floor_share - self.rules.margin, 0
        )
        meets_threshold = scores >= self.floors[rows]
        self.found = (
            rows[meets_threshold],
            doc_ids[meets_threshold],
            scores[meets_threshold],
        )

    def _kth_best(self, rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return each query's k-th highest score, or 0 if it has fewer than k scores."""
        counts = np.bincount(rows, minlength=len(self.floors))
        kth_scores = np.zeros(len(self.floors))
        has_k_scores = counts >= self.rules.k
        kth_scores[has_k_scores] = scores[
            _argsort_by_row(rows, scores)[counts.cumsum()[has_k_scores] - self.rules.k]
        ]
        return kth_scores
