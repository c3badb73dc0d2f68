"""Find all fixed-length passages (word n-grams) that occur in more than one document.

Passages are compared by hash, mostly in groups. A passage's *anchor* is its minimizer: the minimum hash of its
half-length n-grams. Consecutive passages with the same anchor are shuffled as a single *segment*. A segment with a
unique anchor has no shared passages, and a segment that also occurs in another document is fully shared. Only the
segments of the remaining, unresolved anchors are split back into individual passages.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, struct

from tiepoint.llm.arrays import (
    encode_utf8,
    expand_group_indices,
    hash_words,
    mark_run_starts,
    get_start_offsets,
    mix64,
    rolling_hashes,
    rolling_min,
)
from tiepoint.llm.corpus import DOC_KEY_COLUMNS
from tiepoint.llm.stages import StageCheckpointer
from tiepoint.llm.tasks import Columns, map_chunks
from tiepoint.operators.frames import union_by_name
from tiepoint.operators.joins import lookup

SEGMENTS_SCHEMA = (
    "doc bigint, variant int, start int, stop int, anchor bigint, digest bigint"
)
PASSAGES_SCHEMA = "doc bigint, variant int, start int, digest bigint, copied boolean"

# Split words on any ASCII whitespace and preserve case.
CASE_PRESERVING_TRANSLATION = bytes.maketrans(b"\t\n\v\f\r", b" " * 5)


def find_shared_passages(
    texts: DataFrame, length: int, checkpointer: StageCheckpointer
) -> DataFrame:
    """Return spans covering exactly the passages of ``length`` words that also occur in another row of ``texts``.

    ``texts`` contains each document's :data:`DOC_KEY_COLUMNS` and its UTF-8 ``data``. Each span has the document key
    and ``start`` and ``stop`` word offsets. Spans may overlap, and can be read while ``checkpointer`` is open.
    """
    with StageCheckpointer(
        texts.sparkSession, checkpointer.settings
    ) as temp_checkpointer:
        segments = temp_checkpointer.hold(
            map_chunks(
                texts,
                "data",
                partial(_split_into_segments, length=length),
                SEGMENTS_SCHEMA,
            )
        )
        repeated_anchors = (
            segments.groupBy("anchor").count().filter("count > 1").select("anchor")
        )
        segments = checkpointer.hold(
            lookup(segments, repeated_anchors, ["anchor"], "left_semi")
        )

    first_occurrence = F.min(struct(*DOC_KEY_COLUMNS, "start", "stop")).alias("first")
    distinct_segments = checkpointer.hold(
        segments.groupBy("anchor", "digest").agg(
            expr("count(*) > 1 AS copied"), first_occurrence
        )
    )
    full_overlaps = lookup(
        segments,
        distinct_segments.filter("copied").select("digest"),
        ["digest"],
        "left_semi",
    )
    partial_overlaps = _find_partial_overlaps(
        texts, distinct_segments, length, checkpointer
    )
    return union_by_name(
        spans.select(*DOC_KEY_COLUMNS, "start", "stop")
        for spans in (full_overlaps, partial_overlaps)
    )


def _find_partial_overlaps(
    texts: DataFrame,
    distinct_segments: DataFrame,
    length: int,
    checkpointer: StageCheckpointer,
) -> DataFrame:
    """Return the shared passages within segments that have no exact duplicate.

    Duplicated segments are represented in the comparison by their first occurrence.
    """
    anchors = distinct_segments.groupBy("anchor").agg(
        expr("count(*) > 1 AND NOT every(copied) AS unsettled")
    )
    unresolved_segments = lookup(
        distinct_segments,
        anchors.filter("unsettled").select("anchor"),
        ["anchor"],
        "left_semi",
    )
    segment_list = collect_list(struct("start", "stop", "copied")).alias("pieces")
    candidate_docs = lookup(
        texts,
        unresolved_segments.select("first.*", "copied")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(segment_list),
        DOC_KEY_COLUMNS,
        "inner",
    )
    passages = checkpointer.hold(
        map_chunks(
            candidate_docs,
            "data",
            partial(_split_into_passages, length=length),
            PASSAGES_SCHEMA,
        )
    )

    is_shared = expr(
        "any(copied) OR min(doc) < max(doc) OR min(variant) < max(variant) AS shared"
    )
    shared_digests = (
        passages.groupBy("digest").agg(is_shared).filter("shared").select("digest")
    )
    shared_passages = lookup(
        passages.filter("NOT copied"), shared_digests, ["digest"], "left_semi"
    )
    return shared_passages.withColumn("stop", col("start") + length)


def _split_into_segments(chunk: pa.RecordBatch, length: int) -> Columns:
    words = hash_words(encode_utf8(chunk["data"]), CASE_PRESERVING_TRANSLATION)
    anchor_length = (length + 1) // 2
    doc_indices, word_offsets = expand_group_indices(
        np.maximum(words.counts - length + 1, 0)
    )
    chunk_offsets = get_start_offsets(words.counts)[doc_indices] + word_offsets
    anchors = rolling_min(
        rolling_hashes(words.hashes, anchor_length), length - anchor_length + 1
    )[chunk_offsets]
    is_segment_start = mark_run_starts(anchors) | mark_run_starts(doc_indices)
    digests = np.add.reduceat(
        mix64(rolling_hashes(words.hashes, length)[chunk_offsets]),
        np.flatnonzero(is_segment_start),
    )
    # Salt each digest with its occurrence number within the document, so a repeated digest implies two documents.
    digests += mix64(_count_prior_occurrences(doc_indices[is_segment_start], digests))
    doc_keys = chunk.select(DOC_KEY_COLUMNS).take(doc_indices[is_segment_start])
    return {
        **{name: doc_keys[name] for name in DOC_KEY_COLUMNS},
        "start": word_offsets[is_segment_start],
        "stop": word_offsets[np.roll(is_segment_start, -1)] + length,
        "anchor": anchors[is_segment_start].view(np.int64),
        "digest": digests.view(np.int64),
    }


def _count_prior_occurrences(
    doc_indices: np.ndarray, digests: np.ndarray
) -> np.ndarray:
    """Count the earlier occurrences of each digest within the same document."""
    sort_order = np.lexsort((digests, doc_indices))
    prior_counts = np.empty(len(digests), np.uint64)
    group_starts = np.flatnonzero(
        mark_run_starts(doc_indices[sort_order]) | mark_run_starts(digests[sort_order])
    )
    prior_counts[sort_order] = expand_group_indices(
        np.diff(group_starts, append=len(sort_order))
    )[1]
    return prior_counts


def _split_into_passages(chunk: pa.RecordBatch, length: int) -> Columns:
    words = hash_words(encode_utf8(chunk["data"]), CASE_PRESERVING_TRANSLATION)
    segments = chunk["pieces"].flatten()
    starts, stops = (segments.field(name).to_numpy() for name in ("start", "stop"))
    segment_indices, segment_offsets = expand_group_indices(stops - starts - length + 1)
    doc_indices = pc.list_parent_indices(chunk["pieces"]).to_numpy()[segment_indices]
    word_offsets = starts[segment_indices] + segment_offsets
    doc_keys = chunk.select(DOC_KEY_COLUMNS).take(doc_indices)
    return {
        **{name: doc_keys[name] for name in DOC_KEY_COLUMNS},
        "start": word_offsets,
        "digest": rolling_hashes(words.hashes, length)[
            get_start_offsets(words.counts)[doc_indices] + word_offsets
        ].view(np.int64),
        "copied": segments.field("copied").take(segment_indices),
    }
