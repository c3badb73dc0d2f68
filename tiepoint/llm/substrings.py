"""Exact substring deduplication across a corpus, using a partitioned suffix array.

A suffix array of the whole corpus would not fit on one machine, so substrings are partitioned across many small ones,
with equal substrings in the same partition. A substring's *anchor* (minimizer) is the minimum hash of its fixed-length
windows. Adjacent substrings usually share an anchor and are grouped into one *segment* of text. A substring whose
anchor occurs nowhere else cannot be a duplicate, and identical segments are indexed once. The remaining segments are
searched by :mod:`tiepoint.llm.bwt`.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    expr,
    get,
    inline,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from tiepoint.llm.arrays import (
    encode_utf8,
    expand_group_indices,
    get_lengths,
    mark_run_starts,
    get_start_offsets,
    mix64,
    rolling_hashes,
    rolling_min,
)
from tiepoint.llm.bwt import find_repeated_spans
from tiepoint.llm.corpus import (
    DOC_KEY_COLUMNS,
    bind_once,
    build_doc_key,
    null_to_empty,
    get_shuffle_partitions,
)
from tiepoint.llm.passages import find_shared_passages
from tiepoint.llm.stages import StageCheckpointer, settled
from tiepoint.llm.tasks import Batches, Columns, map_batches, map_chunks
from tiepoint.operators.frames import union_by_name
from tiepoint.operators.joins import lookup

# An excerpt is a byte range of a document starting at offset ``origin``. It may cover the whole document.
EXCERPT = (*DOC_KEY_COLUMNS, "origin")
SPAN = (*DOC_KEY_COLUMNS, "start", "stop")

PIECES = "doc bigint, variant int, origin int, start int, stop int, anchor bigint, digest binary, loops boolean"
EXCERPTS = "doc bigint, variant int, origin int, block bigint, data binary"
SPANS = "doc bigint, variant int, start int, stop int"
RUNS = "array<struct<start: int, stop: int>>"

# Maximum substrings per segment. Needed because periodic text has the same anchor throughout.
MAX_PIECE_STRINGS = 4096
# Approximate number of anchors per document region.
REGION_ANCHORS = 16
# A task adds blocks to one suffix array until it reaches this many bytes.
SUFFIX_ARRAY_BYTES = 1 << 18

# By default, a scan decodes 4,096 texts per batch regardless of their length, and a writer buffers 128 MB.
SMALL_BUFFERS = {
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "parquet.block.size": str(8 << 20),
}

BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = 400,
    max_segments: int = 128,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including repeats within a document. They may overlap but never cross document
    boundaries. Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as ``start`` and
    ``stop`` offsets, and the ``kept`` bytes, which may contain partial UTF-8 characters.

    An anchor with more than ``max_segments`` distinct segments, such as one in a passage shared by many documents, is
    treated as skewed. Its segments are repartitioned by longer anchors instead of being searched in one block. This
    bounds memory without affecting the result.

    A quotation can have many words yet too few bytes to be removed. If ``passage_words`` is set, a final ``passages``
    column lists the maximal word spans covered by a passage of that many words that also occurs in another document,
    ignoring differences in whitespace. Their ``start`` and ``stop`` are word offsets into the input. This does not
    affect what is removed.

    Null text is treated as empty. Duplicate rows count as repeats of each other, and rows with a null or reused
    ``doc_id`` are treated as separate documents. Other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(
        "doc_id", *build_doc_key(), null_to_empty("text").cast("binary").alias("data")
    )
    excerpts = texts.select(*DOC_KEY_COLUMNS, lit(0).alias("origin"), "data")
    span_dfs = []
    anchor_lengths = sorted(
        {(min_length + 1) // 2, min_length - min_length // 16, min_length}
    )
    with StageCheckpointer(docs.sparkSession, SMALL_BUFFERS) as stages:
        for anchor_length in anchor_lengths:
            split = partial(
                _split_into_segments, min_length=min_length, anchor_length=anchor_length
            )
            segments = map_chunks(excerpts, "data", split, PIECES)
            # Duplicate segments are rare in whole documents, but are the majority under skewed anchors.
            if anchor_length == anchor_lengths[0]:
                segments = _filter_shared_anchors(segments, stages)
                counts = stages.hold(_count_duplicate_segments(segments))
                span_dfs.append(
                    lookup(
                        segments,
                        counts.filter("copies > 1").select("digest"),
                        ["digest"],
                        "left_semi",
                    )
                )
            else:
                counts = stages.hold(_count_duplicate_segments(segments))
                span_dfs.append(
                    _infer_duplicate_spans(
                        excerpts,
                        counts.filter("copies = 1").select("first.*"),
                        min_length,
                    )
                )

            assignments = _assign_search_blocks(
                counts, min_length - anchor_length + 1, max_segments
            )
            extract = partial(_extract_excerpts, min_length=min_length)
            candidates = stages.hold(
                map_chunks(
                    lookup(excerpts, assignments, EXCERPT, "inner"),
                    "data",
                    extract,
                    EXCERPTS,
                )
            )
            blocks = candidates.filter("block IS NOT NULL").repartition(
                get_shuffle_partitions(docs), "block"
            )
            search = partial(_search_blocks, min_length=min_length)
            span_dfs.append(
                stages.hold(
                    map_batches(blocks.sortWithinPartitions("block"), search, SPANS)
                )
            )

            excerpts = candidates.filter("block IS NULL").drop("block")
            if excerpts.isEmpty():
                break
        spans = _merge_spans(
            settled(
                _collect_span_bounds(union_by_name(df.select(*SPAN) for df in span_dfs))
            )
        )
    if passage_words is not None:
        with StageCheckpointer(docs.sparkSession, SMALL_BUFFERS) as stages:
            passages = stages.hold(
                _collect_span_bounds(
                    find_shared_passages(texts.drop("doc_id"), passage_words, stages)
                )
            )
            spans = settled(
                spans.join(
                    _merge_spans(passages).withColumnRenamed("spans", "passages"),
                    list(DOC_KEY_COLUMNS),
                    "full",
                )
            )
    return _remove_spans(texts, spans)


def _filter_shared_anchors(segments: DataFrame, stages: StageCheckpointer) -> DataFrame:
    with StageCheckpointer(segments.sparkSession, SMALL_BUFFERS) as temp_stages:
        segments = temp_stages.hold(segments)
        shared = (
            segments.groupBy("anchor")
            .agg(expr("count(*) > 1 OR any(loops) AS shared"))
            .filter("shared")
        )
        return stages.hold(
            lookup(segments, shared.select("anchor"), ["anchor"], "left_semi")
        )


def _count_duplicate_segments(segments: DataFrame) -> DataFrame:
    """Return each distinct segment with its ``copies`` count and ``first`` occurrence, using map-side aggregation."""
    first = F.min(struct(*EXCERPT, "start", "stop")).alias("first")
    return segments.groupBy("anchor", "digest", "loops").agg(
        count("*").alias("copies"), first
    )


def _infer_duplicate_spans(
    excerpts: DataFrame, unique_segments: DataFrame, min_length: int
) -> DataFrame:
    """Return the contiguous spans of duplicated segments, given the ``unique_segments`` that occur only once.

    Each substring of an excerpt belongs to exactly one segment, so these spans are the gaps between unique segments.
    """
    gap_bounds = unique_segments.groupBy(*EXCERPT).agg(
        collect_list(col("stop") - min_length + 1).alias("starts"),
        collect_list(col("start") + min_length - 1).alias("stops"),
    )
    excerpt_bounds = excerpts.select(
        *EXCERPT, (col("origin") + length("data")).alias("end")
    ).distinct()

    def append_and_sort(array_col: str, bound_col: str) -> Column:
        return sort_array(array_append(coalesce(array_col, array()), col(bound_col)))

    gaps = arrays_zip(
        append_and_sort("starts", "origin"), append_and_sort("stops", "end")
    )
    spans = (
        lookup(excerpt_bounds, gap_bounds.hint("merge"), EXCERPT)
        .select(*DOC_KEY_COLUMNS, inline(gaps))
        .toDF(*SPAN)
    )
    return spans.filter(col("stop") - col("start") >= min_length)


def _assign_search_blocks(
    segment_counts: DataFrame, choices: int, max_segments: int
) -> DataFrame:
    """List each excerpt's segments to search in ``pieces``, each with its ``block`` (null for a skewed anchor).

    An anchor with few segments is assigned to the block of the region where it first occurs. Adjacent segments of a
    near-duplicate therefore share a block, where they are merged instead of each repeating the overlapping bytes.
    ``choices`` is the number of candidate anchors per substring. When it is 1, only a hash collision can cause skew.
    """
    anchors = segment_counts.groupBy("anchor").agg(
        count("*").alias("pieces"),
        expr("min(copies) = 1 AND (count(*) > 1 OR any(loops)) AS unsettled"),
        F.min("first").alias("home"),
    )
    region = xxhash64(
        "home.doc",
        "home.variant",
        expr(f"home.start div {REGION_ANCHORS * choices // 2}"),
    )
    is_small = col("pieces") * REGION_ANCHORS <= max_segments
    fits_block = (col("pieces") <= max_segments) | (choices == 1)
    block = when(is_small, region).when(fits_block, col("anchor")).alias("block")
    assigned = lookup(
        segment_counts,
        anchors.filter("unsettled").select("anchor", block),
        ["anchor"],
        "inner",
    )
    sorted_segments = sort_array(collect_list(struct("start", "stop", "block"))).alias(
        "pieces"
    )
    return assigned.select("first.*", "block").groupBy(*EXCERPT).agg(sorted_segments)


def _find_anchor_changes(
    data: bytes, min_length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions where a substring's anchor differs from the previous one's, and the new anchors."""
    positions = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    stride = 1 << 15
    for start in range(0, len(data) - min_length + 1, stride):
        byte_hashes = BYTE_HASHES.take(
            np.frombuffer(data[start : start + stride + min_length - 1], np.uint8)
        )
        min_hashes = rolling_min(
            rolling_hashes(byte_hashes, anchor_length), min_length - anchor_length + 1
        )
        changes = np.flatnonzero(mark_run_starts(min_hashes))
        positions.append(start + changes)
        anchors.append(min_hashes[changes])
    is_change = mark_run_starts(np.concatenate(anchors))
    return np.concatenate(positions)[is_change], np.concatenate(anchors)[is_change]


def _split_into_segments(
    chunk: pa.RecordBatch, min_length: int, anchor_length: int
) -> Columns:
    texts = encode_utf8(chunk["data"])
    data, sizes = b"".join(texts), get_lengths(texts)
    changes, anchors = _find_anchor_changes(data, min_length, anchor_length)
    offsets = get_start_offsets(sizes)
    run_starts = np.union1d(changes, offsets)
    row_indices = np.searchsorted(offsets, run_starts, "right") - 1
    run_ends = np.minimum(
        np.append(run_starts[1:], len(data)),
        (offsets + sizes - min_length + 1)[row_indices],
    )

    run_idx, split_idx = expand_group_indices(
        np.maximum(run_ends - run_starts + MAX_PIECE_STRINGS - 1, 0)
        // MAX_PIECE_STRINGS
    )
    starts = run_starts[run_idx] + split_idx * MAX_PIECE_STRINGS
    stops = np.minimum(starts + MAX_PIECE_STRINGS, run_ends[run_idx]) + min_length - 1
    segments = [
        data[start:stop]
        for start, stop in zip(starts.tolist(), stops.tolist(), strict=True)
    ]
    # All substrings of a segment share a common overlap, so two can be equal only if that overlap occurs twice.
    overlaps = (segment[-min_length:min_length] for segment in segments)
    source_rows = chunk.select(EXCERPT).take(row_indices[run_idx])
    shift = source_rows["origin"].to_numpy() - offsets[row_indices[run_idx]]
    return {
        **{name: source_rows[name] for name in EXCERPT},
        "start": starts + shift,
        "stop": stops + shift,
        "anchor": anchors[np.searchsorted(changes, starts, "right") - 1].view(np.int64),
        "digest": [hashlib.sha256(segment).digest()[:16] for segment in segments],
        "loops": [
            segment.find(overlap) != segment.rfind(overlap)
            for segment, overlap in zip(segments, overlaps, strict=True)
        ],
    }


def _extract_excerpts(chunk: pa.RecordBatch, min_length: int) -> Columns:
    excerpts = []
    for row in chunk.to_pylist():
        merged = []
        for segment in row["pieces"]:
            is_adjacent = (
                merged and merged[-1]["stop"] - min_length + 1 == segment["start"]
            )
            if is_adjacent and merged[-1]["block"] == segment["block"]:
                merged[-1]["stop"] = segment["stop"]
            else:
                merged.append(segment)
        for segment in merged:
            data = row["data"][
                segment["start"] - row["origin"] : segment["stop"] - row["origin"]
            ]
            excerpts.append(
                row
                | {"origin": segment["start"], "block": segment["block"], "data": data}
            )
    return {
        name: [excerpt[name] for excerpt in excerpts]
        for name in (*EXCERPT, "block", "data")
    }


def _search_blocks(batches: Batches, min_length: int) -> Iterator[Columns]:
    for excerpts in _iter_complete_blocks(batches):
        indices, starts, stops = find_repeated_spans(
            [excerpt["data"] for excerpt in excerpts], min_length
        )
        doc, variant, origin = (
            np.array([excerpt[name] for excerpt in excerpts])[indices]
            for name in EXCERPT
        )
        yield {
            "doc": doc,
            "variant": variant,
            "start": origin + starts,
            "stop": origin + stops,
        }


def _iter_complete_blocks(batches: Batches) -> Iterator[list[dict]]:
    buffer, buffer_bytes = [], 0
    for excerpt in (row for batch in batches for row in batch.to_pylist()):
        if (
            buffer_bytes >= SUFFIX_ARRAY_BYTES
            and excerpt["block"] != buffer[-1]["block"]
        ):
            yield buffer
            buffer, buffer_bytes = [], 0
        buffer.append(excerpt)
        buffer_bytes += len(excerpt["data"])
    if buffer:
        yield buffer


def _collect_span_bounds(spans: DataFrame) -> DataFrame:
    # Duplicate rows produce identical spans, so deduplicate them with a set.
    distinct_spans = collect_set(struct("start", "stop"))
    starts = sort_array(distinct_spans["start"])
    stops = sort_array(distinct_spans["stop"])
    return spans.groupBy(*DOC_KEY_COLUMNS).agg(
        starts.alias("starts"), stops.alias("stops")
    )


def _merge_spans(span_bounds: DataFrame) -> DataFrame:
    """Merge each document's independently sorted ``starts`` and ``stops`` into maximal ``spans``.

    A merged span ends at the nth stop if and only if exactly n spans have started by then.
    """
    merged_starts = F.filter(
        "starts", lambda start, n: (n == 0) | (start > get("stops", n - 1))
    )
    merged_stops = F.filter(
        "stops",
        lambda stop, n: (n + 1 == size("starts")) | (stop < get("starts", n + 1)),
    )
    return span_bounds.select(
        *DOC_KEY_COLUMNS,
        arrays_zip(merged_starts, merged_stops).cast(RUNS).alias("spans"),
    )


def _remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the spans from each text and select the output columns.

    This is evaluated under the caller's batch size settings, so it avoids sending text through a Python worker.
    """

    def concat_remaining_bytes(data: Column) -> Column:
        starts = array_prepend("spans.stop", 0)
        stops = array_append("spans.start", length(data))
        gaps = zip_with(
            starts, stops, lambda start, stop: substring(data, start + 1, stop - start)
        )
        # Only strings can be concatenated in one pass. The casts preserve all bytes, even partial UTF-8 characters.
        return concat_ws("", gaps.cast("array<string>")).cast("binary")

    extra_cols = spans.drop(*DOC_KEY_COLUMNS, "spans").columns
    empty_spans = array().cast(RUNS)
    joined = lookup(texts, spans, DOC_KEY_COLUMNS).withColumns(
        {name: coalesce(name, empty_spans) for name in ("spans", *extra_cols)}
    )
    n_bytes = length("data").cast("bigint").alias("n_bytes")
    kept_bytes = bind_once(col("data"), concat_remaining_bytes).alias("kept")
    return joined.select(
        col("doc_id").cast("bigint"), n_bytes, "spans", kept_bytes, *extra_cols
    )
