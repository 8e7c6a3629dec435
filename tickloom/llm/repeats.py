"""Finds every window that occurs more than once in a corpus by partitioning the text into small shards.

A suffix index only detects repeats within its own shard, so identical windows must be co-located. Windows are
therefore partitioned by their *anchor*, the minimum hash among their short n-grams (winnowing; Schleimer et al.,
2003). Consecutive windows with the same anchor are shuffled together as a *passage*.

These optimizations never miss a repeat:

- An anchor that occurs once can't be in a repeated window, so only its hash is shuffled, never its text.
- Identical texts and identical passages are deduplicated into one row with a ``copies`` count.
- A skewed anchor with too many distinct passages for a shard is repartitioned by longer n-grams, up to whole windows.

Hashes are used only for partitioning. Each shard's index detects repeats by comparing the actual text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    expr,
    first,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tickloom.llm.batches import (
    make_arrow_udf,
    binary_array,
    bounded_slices,
    byte_view,
    map_groups,
    sizes_to_offsets,
    concat_ranges,
)
from tickloom.llm.staging import (
    column,
    digest,
    materialize,
    unique_column_name,
    with_struct_fields,
)
from tickloom.session import ship_package_with_tasks

SPANS = "array<struct<start:int,end:int>>"
_SLICE_BYTES = 1 << 18
# Repartition an anchor if its distinct passages exceed this multiple of the target shard size.
_SKEWED_SHARD_FACTOR = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes * _HASH_MULTIPLIER
    hashes ^= hashes >> np.uint64(29)
    return hashes


class ByteSequences:
    """A batch of texts as sequences of bytes. ``offsets`` holds the text boundaries, measured in units."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.offsets = byte_view(texts)

    def hashes(self) -> tuple[np.ndarray, int]:
        """Return a hash for each unit, and the hash width in bits."""
        return self.data, 8

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the text of each range of units."""
        data = self.data.tobytes()
        return pa.array(
            [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.binary(),
        )

    def remainder(self, keep_mask: np.ndarray) -> pa.Array:
        """Return each text with only the units selected by ``keep_mask``."""
        return binary_array(
            self.data[keep_mask], sizes_to_offsets(keep_mask)[self.offsets]
        )


class WordSequences(ByteSequences):
    """A batch of texts as sequences of words. ``data`` holds each word followed by one space."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = byte_view(texts)
        data = np.insert(data, offsets[1:], 0x20)
        data[data - np.uint8(0x09) <= 4] = 0x20
        keep_mask = data != 0x20
        word_ends = np.flatnonzero(keep_mask[:-1] > keep_mask[1:]) + 1
        keep_mask[word_ends] = True
        self.data = data[keep_mask]
        self.bounds = np.concatenate(([0], np.flatnonzero(self.data == 0x20) + 1))
        self.offsets = np.searchsorted(word_ends, offsets + np.arange(len(offsets)))

    def hashes(self) -> tuple[np.ndarray, int]:
        positions = concat_ranges(
            np.zeros(len(self.bounds) - 1, np.int64), np.diff(self.bounds)
        ).view(np.uint64)
        return (
            np.add.reduceat(
                _mix_hashes(positions << np.uint64(8) | self.data), self.bounds[:-1]
            ),
            64,
        )

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return super().excerpts(self.bounds[starts], self.bounds[ends] - 1)

    def remainder(self, keep_mask: np.ndarray) -> pa.Array:
        sizes = np.diff(self.bounds)
        offsets = sizes_to_offsets(sizes * keep_mask)[self.offsets]
        has_words = np.diff(offsets) > 0
        data = np.delete(
            self.data[np.repeat(keep_mask, sizes)], offsets[1:][has_words] - 1
        )
        return binary_array(data, offsets - sizes_to_offsets(has_words))


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeated doubling. The two halves of a step may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:], current_width)
        current_width += step
    return values


@dataclass(frozen=True)
class RepeatSearch:
    """Configuration for a repeated-window search: unit type, window length, index function and shard size.

    ``find`` takes a shard's passages, their copy counts and the window length, and returns a mask of the
    units at which a repeated window starts.
    """

    units: type[ByteSequences]
    window: int
    find: Callable[[ByteSequences, np.ndarray, int], np.ndarray]
    shard_units: int

    def _choices(
        self, units: ByteSequences, gram: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per block, the positions and anchors of windows that start a block or text, or select a new n-gram."""
        values, bits = units.hashes()

        def combine_hashes(
            left: np.ndarray, right: np.ndarray, width: int
        ) -> np.ndarray:
            return (
                left << np.uint64(width * bits)
                if width * bits < 64
                else _mix_hashes(left)
            ) + right

        for block_start in range(0, len(values) + 1, _SLICE_BYTES):
            gram_hashes = _mix_hashes(
                _rolling_reduce(
                    values[
                        block_start : block_start + _SLICE_BYTES + self.window - 1
                    ].astype(np.uint64),
                    gram,
                    combine_hashes,
                )
            )
            packed = gram_hashes << np.uint64(32) | np.arange(
                len(gram_hashes), dtype=np.uint64
            )
            minimizers = _rolling_reduce(
                packed,
                self.window - gram + 1,
                lambda left, right, _: np.minimum(left, right),
            )
            changed = np.ones(len(minimizers), bool)
            text_starts = units.offsets - block_start
            changed[1:] = minimizers[1:] != minimizers[:-1]
            changed[
                text_starts[(text_starts >= 0) & (text_starts < len(minimizers))]
            ] = True
            positions = np.flatnonzero(changed)
            yield block_start + positions, gram_hashes[
                minimizers[positions] & np.uint64(0xFFFFFFFF)
            ]

    def anchor(self, batch: pa.RecordBatch, gram: int) -> pa.RecordBatch:
        """Split each text into passages and return their start, window count, anchor and anchor occurrence count."""
        units = self.units(batch["text"])
        starts, anchors = map(np.concatenate, zip(*self._choices(units, gram)))
        rows = np.searchsorted(units.offsets, starts, "right") - 1
        sizes = (
            np.minimum(
                np.append(starts, units.offsets[-1])[1:],
                units.offsets[rows + 1] - self.window + 1,
            )
            - starts
        )
        starts, anchors, rows, sizes = (
            values[sizes > 0] for values in (starts, anchors, rows, sizes)
        )

        # Periodic text selects the same n-gram in every period. Merge these runs, up to a bounded length.
        run_starts = np.ones(len(starts), bool)
        run_starts[1:] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])
        chunk_ids = (starts - np.maximum.accumulate(starts * run_starts)) // (
            2 * self.window
        )
        run_starts[1:] |= chunk_ids[1:] != chunk_ids[:-1]
        run_starts = np.flatnonzero(run_starts)
        return pa.record_batch(
            {
                "key": batch["key"].take(rows[run_starts]),
                "start": (starts - units.offsets[rows])[run_starts].astype(np.int32),
                "windows": np.add.reduceat(sizes, run_starts).astype(np.int32),
                "anchor": anchors[run_starts].view(np.int64),
                "sightings": np.diff(run_starts, append=len(starts))
                * batch["copies"].to_numpy()[rows[run_starts]],
            }
        )

    def cut(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Extract the text of the passages listed in each row's ``wanted`` column."""
        units = self.units(batch["text"])
        rows = batch["wanted"].value_parent_indices()
        start, windows, anchor = batch["wanted"].flatten().flatten()
        absolute_starts = units.offsets[rows] + start.to_numpy()
        text = units.excerpts(
            absolute_starts, absolute_starts + windows.to_numpy() + self.window - 1
        )
        parent_columns = {name: batch[name].take(rows) for name in ("key", "copies")}
        return pa.record_batch(
            parent_columns
            | {"start": start, "windows": windows, "anchor": anchor, "text": text}
        )

    def judge(self, shard: pa.Table) -> Iterator[pa.RecordBatch]:
        """Yield the runs of repeated windows for each passage in a shard, omitting passages without repeats."""
        units = self.units(shard["text"].combine_chunks())
        is_repeated = self.find(units, shard["copies"].to_numpy(), self.window)
        edges = np.flatnonzero(np.diff(np.insert(is_repeated, units.offsets, False)))
        bounds = units.offsets + np.arange(len(units.offsets))
        offsets = np.searchsorted(edges[::2], bounds).astype(np.int32)
        starts, ends = (
            (edges[side::2] - np.repeat(bounds[:-1], np.diff(offsets))).astype(np.int32)
            for side in (0, 1)
        )
        runs = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays([starts, ends], ["first", "end"])
        )
        yield pa.record_batch(
            {"key": shard["key"].combine_chunks(), "runs": runs}
        ).filter(np.diff(offsets) > 0)


def _map_texts(
    texts: DataFrame, batch_fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                batch_fn(batch[rows])
                for rows in bounded_slices(batch["text"], _SLICE_BYTES)
            )

    return texts.mapInArrow(process_batches, schema)


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    return texts.groupBy("key").agg(
        F.sum("copies").alias("copies"), first("text").alias("text")
    )


def _find_shared_passages(
    texts: DataFrame, distinct_texts: DataFrame, search: RepeatSearch, gram: int
) -> DataFrame:
    """Extract the passages of ``distinct_texts`` whose anchor occurs more than once in ``texts``."""
    anchors = materialize(
        _map_texts(
            texts,
            partial(search.anchor, gram=gram),
            "key binary, start int, windows int, anchor long, sightings long",
        )
    )
    # Materialize both sides of the join so that Spark can split skewed partitions.
    shared_anchors = materialize(
        anchors.groupBy("anchor")
        .agg(F.sum("sightings").alias("seen"))
        .where("seen > 1")
        .select("anchor")
    )
    passage_ranges = collect_set(struct("start", "windows", "anchor")).alias("wanted")
    passages = _map_texts(
        distinct_texts.join(
            anchors.join(shared_anchors, "anchor").groupBy("key").agg(passage_ranges),
            "key",
        ),
        search.cut,
        "key binary, copies long, start int, windows int, anchor long, text binary",
    )
    return materialize(
        passages.withColumns({"owner": col("key"), "key": digest(col("text"))})
    )


def _find_repeated_windows(
    texts: DataFrame,
    distinct_texts: DataFrame,
    search: RepeatSearch,
    gram_sizes: Sequence[int],
) -> DataFrame:
    """Return the maximal ``runs`` (first, end) of repeated windows per key of ``texts`` (key, copies, text).

    Keys without repeats are omitted.
    """
    gram, *larger_gram_sizes = gram_sizes
    passages = _find_shared_passages(texts, distinct_texts, search, gram)
    unskewed_passages = distinct_passages = materialize(
        passages.groupBy("key", "anchor", "windows", "text").agg(
            F.sum("copies").alias("copies")
        )
    )
    total_units = F.sum(col("windows") + search.window).alias("units")
    results = []
    if larger_gram_sizes:
        anchor_sizes = distinct_passages.groupBy("anchor").agg(total_units)
        skewed_anchors = materialize(
            anchor_sizes.where(
                col("units") > _SKEWED_SHARD_FACTOR * search.shard_units
            ).select("anchor")
        )
        if not skewed_anchors.isEmpty():
            skewed_passages = distinct_passages.join(skewed_anchors, "anchor").select(
                texts.columns
            )
            unskewed_passages = unskewed_passages.join(skewed_anchors, "anchor", "anti")
            results.append(
                _find_repeated_windows(
                    skewed_passages, skewed_passages, search, larger_gram_sizes
                )
            )
    n_shards = (
        1 + (distinct_passages.agg(total_units).first()[0] or 0) // search.shard_units
    )
    shards = unskewed_passages.withColumn(
        "shard", pmod(xxhash64("anchor"), lit(n_shards))
    )
    results.append(
        map_groups(
            shards,
            ["shard"],
            search.judge,
            "key binary, runs array<struct<first:int,end:int>>",
        )
    )

    starts, ends = (
        expr(f"flatten(collect_list(transform(runs, run -> start + run.{edge})))")
        for edge in ("first", "end")
    )
    # Merge adjacent runs by dropping the boundary they share.
    merged_runs = arrays_zip(
        sort_array(array_except(starts, ends)).alias("first"),
        sort_array(array_except(ends, starts)).alias("end"),
    )
    passage_runs = passages.join(materialize(reduce(DataFrame.union, results)), "key")
    return passage_runs.groupBy(col("owner").alias("key")).agg(
        merged_runs.alias("runs")
    )


def _merge_runs(
    runs: pa.ListArray, offsets: np.ndarray, window: int
) -> tuple[pa.ListArray, np.ndarray]:
    """Merge each row's sorted window runs into maximal spans. Return the spans and a mask of the units outside them."""
    rows = runs.value_parent_indices().to_numpy()
    starts, ends = (field.to_numpy() for field in runs.flatten().flatten())
    ends = ends + (window - 1)
    is_span_start = np.ones(len(rows), bool)
    is_span_start[1:] = (rows[1:] != rows[:-1]) | (starts[1:] > ends[:-1])
    rows = rows[is_span_start]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    bounds = np.searchsorted(rows, np.arange(len(runs) + 1)).astype(np.int32)
    spans = pa.ListArray.from_arrays(
        bounds, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    )
    edges = (offsets[rows, None] + np.column_stack((starts, ends))).ravel()
    return spans, np.repeat(
        np.arange(len(edges) + 1) % 2 == 0,
        np.diff(edges, prepend=0, append=offsets[-1]),
    )


def remove_repeats(
    docs: DataFrame, text: str, search: RepeatSearch, output_cols: Sequence[str]
) -> DataFrame:
    """Remove repeated windows, adding four ``output_cols``.

    In order, they hold the unit count, the removed unit count, the removed spans and the remaining text as binary.
    """
    if search.window < 1:
        raise ValueError("The window must hold at least one unit")
    ship_package_with_tasks()
    content = coalesce(column(text).cast("binary"), lit(b""))
    texts = docs.select(
        digest(content).alias("key"),
        lit(1).cast("long").alias("copies"),
        content.alias("text"),
    )
    gram_sizes = sorted(
        {-(-search.window // 6), search.window - search.window // 6, search.window}
    )
    key_col = unique_column_name(docs, "text_key")
    runs_col = unique_column_name(docs, "runs")
    runs_by_text = materialize(
        _find_repeated_windows(
            texts, _deduplicate_texts(texts), search, gram_sizes
        ).toDF(key_col, runs_col)
    )

    def remove_spans(batch: pa.StructArray) -> pa.Array:
        units = search.units(batch.field(0))
        spans, keep_mask = _merge_runs(batch.field(1), units.offsets, search.window)
        n_removed = np.diff(sizes_to_offsets(~keep_mask)[units.offsets])
        fields = [
            np.diff(units.offsets),
            n_removed,
            spans,
            units.remainder(keep_mask).cast(pa.binary()),
        ]
        return pa.StructArray.from_arrays(fields, ["units", "removed", "spans", "kept"])

    remove_spans_udf = make_arrow_udf(
        lambda: remove_spans,
        f"units long, removed long, spans {SPANS}, kept binary",
        _SLICE_BYTES,
    )
    joined = docs.withColumn(key_col, digest(content)).join(
        runs_by_text, key_col, "left"
    )
    return with_struct_fields(
        joined, remove_spans_udf(struct(content.alias("text"), runs_col)), *output_cols
    ).drop(key_col, runs_col)
