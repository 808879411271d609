"""Executor-side Arrow functions for each step of substring deduplication."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tapehouse.llm import arrays
from tapehouse.llm.arrays import MEGABYTE
from tapehouse.llm.fragments import Fragments, split_into_fragments, extract_substrings
from tapehouse.llm.run_index import RunLengthIndex

TEXT_BYTES_PER_BUCKET = 8 * MEGABYTE
_CHUNK_BYTES = MEGABYTE // 4
_SHARD_BYTES = 8 * MEGABYTE

TEXT_KEY = ["doc_id", "text_hash"]
_OCCURRENCE_DTYPE = np.dtype([("tag", "<i4"), ("copies", "<i4"), ("doc_id", "<i8")])
# A span covers the windows that start in [`start`, `end`). If `echo` is 0, they are duplicates. Otherwise it is a
# back-reference: they equal the windows that many bytes earlier in the same text, and are duplicates if those are.
SPAN_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "text_hash", "start", "end", "echo"], pa.int64())
)
FRAGMENT_SCHEMA = pa.schema(
    [*SPAN_SCHEMA, pa.field("anchor", pa.int64()), pa.field("bytes", pa.binary())]
)


@dataclass(frozen=True)
class SubstringDedupSteps:
    """The deduplication steps, in execution order. Each anchor is reduced to a bucket id and a 32-bit tag."""

    window: int
    crowded_from: int
    n_buckets: int

    def sight_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit one occurrence record per anchor and batch to the anchor's bucket, with its batch count in `copies`.

        Anchors shared by two texts in a batch are already known to recur. All their occurrences are also emitted
        to a batch-specific bucket with a negative id.
        """
        for texts in arrays.split_batches(batches, "text", TEXT_BYTES_PER_BUCKET):
            chunk_results = [
                self._sightings(chunk)
                for chunk in arrays.split_batches([texts], "text", _CHUNK_BYTES)
            ]
            anchors, occurrences = (
                np.concatenate(column) for column in zip(*chunk_results)
            )
            order = np.argsort(anchors)
            run_starts, n_texts = arrays.find_runs(anchors[order])
            recurring = occurrences[np.sort(order[np.repeat(n_texts > 1, n_texts)])]
            distinct_rows = order[run_starts]
            occurrences["copies"][distinct_rows] = np.add.reduceat(
                occurrences["copies"][order], run_starts
            )

            distinct_rows = distinct_rows[
                np.argsort(
                    (anchors[distinct_rows] >> 32) * len(anchors) + distinct_rows
                )
            ]
            starts, sizes = arrays.find_runs(anchors[distinct_rows] >> 32)
            buckets = np.append(
                anchors[distinct_rows[starts]] >> 32,
                -1 - texts["doc_id"][0].as_py() % 2**62,
            )
            offsets = (
                arrays.lengths_to_offsets(np.append(sizes, len(recurring)))
                * _OCCURRENCE_DTYPE.itemsize
            )
            packed = arrays.to_binary_array(
                np.concatenate([occurrences[distinct_rows], recurring]).view(np.uint8),
                offsets,
            )
            yield pa.record_batch(
                {"bucket": buckets, "sightings": packed.cast(pa.binary())}
            )

    def count_anchors(self, bucket: pa.Table) -> pa.Table:
        """Return the occurrences of one bucket's recurring anchors, and the tags of its hot (high-frequency) anchors."""
        occurrences = arrays.flatten_bytes(bucket["sightings"].combine_chunks())[
            0
        ].view(_OCCURRENCE_DTYPE)
        tags, tag_indices, n_occurrences = np.unique(
            occurrences["tag"], return_inverse=True, return_counts=True
        )
        recurring = occurrences[n_occurrences[tag_indices] > 1]
        is_hot = (
            np.bincount(tag_indices, occurrences["copies"]) >= self.crowded_from
        ) & (bucket["bucket"][0].as_py() >= 0)
        results = [
            {name: recurring[name].copy() for name in ("doc_id", "tag")},
            {"tag": tags[is_hot]},
        ]
        return pa.concat_tables(map(pa.table, results), promote_options="default")

    def cut_fragments(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Extract the fragments matching `tags`. Split those of hot anchors into single windows, each with its own anchor."""
        for texts in arrays.split_batches(batches, "text", TEXT_BYTES_PER_BUCKET):
            candidates = [
                self._listed(chunk)
                for chunk in arrays.split_batches([texts], "text", _CHUNK_BYTES)
            ]
            fragments, spans = _deduplicate_fragments(pa.concat_batches(candidates))
            is_hot = np.isin(
                fragments["anchor"].to_numpy().astype(np.int32),
                texts["crowded_tags"].flatten(),
            )
            yield from (fragments.filter(~is_hot), spans)
            for hot_fragments in arrays.split_batches(
                [fragments.filter(is_hot)], "bytes", 2 * MEGABYTE
            ):
                yield from _deduplicate_fragments(self._single_windows(hot_fragments))

    def mark_matches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit duplicate spans by indexing fragments one shard at a time. Input must be sorted by anchor and id.

        An anchor may continue in the next shard, so the first occurrence of each of its fragments is carried over.
        """
        carryover = []
        for batch in arrays.split_batches(batches, "bytes", _SHARD_BYTES):
            yield batch.filter(batch["bytes"].is_null()).select(SPAN_SCHEMA.names)
            shard = pa.concat_batches(
                [*carryover, batch.filter(batch["bytes"].is_valid())]
            )
            if len(shard):
                yield self._marks_in(shard)
                last_anchor_rows = shard.filter(
                    shard["anchor"].to_numpy() == shard["anchor"][-1].as_py()
                )
                carryover = [
                    last_anchor_rows.take(
                        np.unique(_first_occurrence_indices(last_anchor_rows))
                    )
                ]

    def cut_out(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in arrays.split_batches(batches, "text", MEGABYTE):
            data, offsets = arrays.flatten_bytes(texts["text"])
            duplicate_starts = _resolve_duplicate_windows(texts["marks"], offsets)
            rows = arrays.lengths_to_segment_ids(
                np.diff(np.searchsorted(duplicate_starts, offsets))
            )
            is_first = arrays.changes(rows) | (
                np.diff(duplicate_starts, prepend=0) > self.window
            )
            rows = rows[is_first]
            starts = duplicate_starts[is_first]
            ends = duplicate_starts[np.roll(is_first, -1)] + self.window

            retained = np.delete(data, arrays.concat_ranges(starts, ends - starts))
            retained_offsets = offsets - arrays.lengths_to_offsets(
                np.bincount(rows, ends - starts, len(texts))
            )
            removed_spans = pa.StructArray.from_arrays(
                [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
            )
            yield pa.record_batch(
                {
                    "doc_id": texts["doc_id"],
                    "n_bytes": np.diff(offsets),
                    "removed": arrays.to_list_array(
                        removed_spans, np.bincount(rows, minlength=len(texts))
                    ),
                    "kept": arrays.to_binary_array(retained, retained_offsets).cast(
                        pa.binary()
                    ),
                }
            )

    def _cut(self, data: np.ndarray, offsets: np.ndarray) -> Fragments:
        fragments = split_into_fragments(data, offsets, self.window)
        return fragments._replace(
            anchors=(fragments.anchors % (self.n_buckets << 32)).astype(np.int64)
        )

    def _sightings(self, texts: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct anchors of each text and their occurrence records."""
        fragments = self._cut(*arrays.flatten_bytes(texts["text"]))
        order = np.lexsort((fragments.anchors, fragments.rows))
        run_starts, counts = arrays.find_runs(
            fragments.anchors[order], fragments.rows[order]
        )
        fragments = fragments.take(order[run_starts])
        occurrences = np.empty(len(run_starts), _OCCURRENCE_DTYPE)
        occurrences["tag"], occurrences["copies"] = fragments.anchors, counts
        occurrences["doc_id"] = texts["doc_id"].to_numpy()[fragments.rows]
        return fragments.anchors, occurrences

    def _listed(self, texts: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = arrays.flatten_bytes(texts["text"])
        fragments = self._cut(data, offsets)
        fragments = fragments.take(
            np.isin(fragments.anchors.astype(np.int32), texts["tags"].flatten())
        )
        span_columns = [
            fragments.starts,
            fragments.starts + fragments.lengths - self.window + 1,
            np.zeros_like(fragments.starts),
        ]
        content = extract_substrings(
            data, offsets[fragments.rows] + fragments.starts, fragments.lengths
        )
        return pa.record_batch(
            [
                *texts.select(TEXT_KEY).take(fragments.rows),
                *span_columns,
                fragments.anchors,
                content,
            ],
            FRAGMENT_SCHEMA,
        )

    def _single_windows(self, fragments: pa.RecordBatch) -> pa.RecordBatch:
        ids, hashes, starts, ends, backrefs = (
            fragments[name].to_numpy() for name in SPAN_SCHEMA.names
        )
        rows = arrays.lengths_to_segment_ids(ends - starts)
        window_offsets = arrays.concat_ranges(0, ends - starts)
        data, offsets = arrays.flatten_bytes(fragments["bytes"])
        content = extract_substrings(
            data, offsets[rows] + window_offsets, np.full(len(rows), self.window)
        )
        positions = starts[rows] + window_offsets
        anchors = arrays.hash_values(content).view(np.int64)
        return pa.record_batch(
            [
                ids[rows],
                hashes[rows],
                positions,
                positions + 1,
                backrefs[rows],
                anchors,
                content,
            ],
            FRAGMENT_SCHEMA,
        )

    def _marks_in(self, shard: pa.RecordBatch) -> pa.RecordBatch:
        """Group equal windows by chaining long matches, and return spans for those above their group's smallest id."""
        encoded = shard["bytes"].dictionary_encode()
        index = RunLengthIndex(*arrays.flatten_bytes(encoded.dictionary))
        pointers, lengths = index.matching_statistics(self.window)
        roots = arrays.find_roots(
            np.where(lengths >= self.window, pointers, np.arange(len(pointers)))
        )

        ids, hashes, starts, ends, backrefs = (
            shard[name].to_numpy() for name in SPAN_SCHEMA.names
        )
        rows = arrays.lengths_to_segment_ids(ends - starts)
        window_offsets = arrays.concat_ranges(0, ends - starts)
        group_ids = roots[
            index.starts[encoded.indices.to_numpy()][rows] + window_offsets
        ]
        is_duplicate = (
            arrays.min_by_group(group_ids, ids[rows], len(roots))[group_ids] < ids[rows]
        )
        rows, positions = (
            rows[is_duplicate],
            (starts[rows] + window_offsets)[is_duplicate],
        )
        return _merge_adjacent_spans(
            pa.record_batch(
                [ids[rows], hashes[rows], positions, positions + 1, backrefs[rows]],
                SPAN_SCHEMA,
            )
        )


def _first_occurrence_indices(fragments: pa.RecordBatch) -> np.ndarray:
    """Return the index of the first row with the same bytes as each fragment."""
    codes = fragments["bytes"].dictionary_encode().indices.to_numpy()
    return arrays.min_by_group(codes, np.arange(len(codes)), len(codes))[codes]


def _deduplicate_fragments(
    fragments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split fragments, given in text order, into first occurrences and duplicate or back-reference spans for the rest.

    The span rows have null bytes, and their anchor only serves to distribute them across shards.
    """
    ids, hashes, starts, ends, _ = (
        fragments[name].to_numpy() for name in SPAN_SCHEMA.names
    )
    first_rows = _first_occurrence_indices(fragments)
    backrefs = np.where(
        (ids == ids[first_rows]) & (hashes == hashes[first_rows]),
        starts - starts[first_rows],
        0,
    )
    is_duplicate = (ids > ids[first_rows]) | (backrefs > 0)
    spans = _merge_adjacent_spans(
        pa.record_batch([ids, hashes, starts, ends, backrefs], SPAN_SCHEMA).filter(
            is_duplicate
        )
    )
    null_bytes = pa.nulls(len(spans), pa.binary())
    return fragments.filter(~is_duplicate), pa.record_batch(
        [*spans, spans["text_hash"], null_bytes], FRAGMENT_SCHEMA
    )


def _merge_adjacent_spans(spans: pa.RecordBatch) -> pa.RecordBatch:
    """Merge consecutive spans that are contiguous and have the same text key and back-reference."""
    ids, hashes, starts, ends, backrefs = (
        spans[name].to_numpy() for name in SPAN_SCHEMA.names
    )
    is_first = arrays.changes(ids, hashes, backrefs) | (starts != np.roll(ends, 1))
    return spans.filter(is_first).set_column(
        SPAN_SCHEMA.get_field_index("end"), "end", pa.array(ends[np.roll(is_first, -1)])
    )


def _resolve_duplicate_windows(spans: pa.ListArray, offsets: np.ndarray) -> np.ndarray:
    """Convert per-text spans to duplicate window offsets in the concatenated texts, resolving back-references transitively."""
    starts, ends, backrefs = (column.to_numpy() for column in spans.flatten().flatten())
    rows = arrays.lengths_to_segment_ids(spans.value_lengths().fill_null(0).to_numpy())
    positions = arrays.concat_ranges(offsets[rows] + starts, ends - starts)
    backrefs = np.repeat(backrefs, ends - starts)
    is_duplicate = np.zeros(offsets[-1], bool)
    frontier = positions[backrefs == 0]
    while len(frontier):
        is_duplicate[frontier] = True
        frontier = positions[
            is_duplicate[positions - backrefs] & ~is_duplicate[positions]
        ]
    return np.flatnonzero(is_duplicate)
