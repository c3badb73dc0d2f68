"""Remove near-duplicate lines across a corpus using an exact set-similarity join.

Word frequencies are counted over the whole corpus, and each line is indexed by its prefix (its rarest words). Two
similar lines must share a prefix word. Within each posting list, length, positional and bitmap filters prune the
candidate pairs, and the remaining pairs are verified by computing Jaccard similarity from their text.

One earlier match is enough to remove a line, so each posting initially generates only a few candidates. It is
rescanned with a much higher limit only if all of them fail verification. A large cluster of near duplicates therefore
costs a few pairs per line. Posting lists of frequent words are split into slices, which a posting probes in the same
incremental way, starting with its own slice.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tiepoint.llm.arrays import (
    encode_utf8,
    hash_words,
    get_lengths,
    mark_run_starts,
    mix64,
)
from tiepoint.llm.corpus import (
    DOC_KEY_COLUMNS,
    bind_once,
    build_doc_key,
    lower_ascii,
    get_shuffle_partitions,
    words,
)
from tiepoint.llm.line_postings import (
    LINE_KEY_COLUMNS,
    POSTING_DTYPE,
    get_counter_indices,
    find_earlier_candidates,
    build_prefix_postings,
    split_duplicate_postings,
)
from tiepoint.llm.prefixes import (
    JaccardThreshold,
    get_count_upper_bounds,
    quantize_counts,
)
from tiepoint.llm.stages import StageCheckpointer, settled
from tiepoint.llm.tasks import (
    Batches,
    Columns,
    iter_chunks,
    map_batches,
    map_chunks,
    map_groups,
)
from tiepoint.operators.frames import union_by_name
from tiepoint.operators.joins import can_broadcast, lookup

EARLIER_LINE_KEY_COLUMNS = tuple(f"earlier_{name}" for name in LINE_KEY_COLUMNS)

# Row types emitted by a scan: a line with the same word set as an earlier one (COPY), a candidate pair (PAIR),
# a posting whose scan is incomplete (OPEN), and a posting list slice needed to rescan such postings (LIST).
COPY, PAIR, OPEN, LIST = range(4)
JOIN_RESULTS_SCHEMA = (
    "role int, doc bigint, variant int, line int, earlier_doc bigint, earlier_variant int, earlier_line int, "
    "token bigint, slice bigint, slices bigint, postings binary"
)

# Words are hashed into a fixed number of counters, whose frequency levels are sent to every task (4 MB regardless of
# corpus size). Hash collisions overestimate frequencies, which affects word ordering but not the results.
STRIPES, STRIPE_COUNTERS = 256, 1 << 14
# Target number of corpus words per bucket. A task scans the postings of one bucket at a time.
WORDS_PER_BUCKET = 1 << 20
# Size limit for broadcasting the keys of the documents to fetch.
FETCH_BROADCAST_BYTES = 32 << 20


def remove_similar_lines(
    docs: DataFrame,
    similarity: float = 0.8,
    min_words: int = 1,
    slice_postings: int = 1 << 16,
    first_limit: int = 8,
) -> DataFrame:
    """Remove lines whose word set has a Jaccard similarity of at least ``similarity`` with any earlier line.

    Earlier lines count as matches even if they are removed themselves. Lines end at ``\\n`` and are ordered by
    ``doc_id`` and position. Words are split on ASCII whitespace, and A to Z are lowercased. Blank lines and lines with
    fewer than ``min_words`` distinct words are excluded from matching and always kept. ``slice_postings`` and
    ``first_limit`` bound the work per step and do not affect the results.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed`` and the zero-based
    ``removed_lines``. Null text stays null and has no lines. Rows with the same id and text are treated as one
    document and get the same result. Null ids sort last, other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select("doc_id", *build_doc_key(), "text")
    levels, word_count = _compute_frequency_levels(texts)
    num_buckets = max(get_shuffle_partitions(docs), word_count // WORDS_PER_BUCKET)
    line_join = _LineJoin(
        JaccardThreshold.of(similarity), min_words, slice_postings, num_buckets
    )
    with StageCheckpointer(docs.sparkSession) as checkpointer:
        build_postings = partial(line_join.post, levels=levels)
        packed_postings = map_chunks(
            texts.drop("doc_id"),
            "text",
            build_postings,
            "bucket bigint, postings binary",
            1 << 23,
        )
        scan_results = checkpointer.hold(
            map_groups(
                packed_postings.groupBy("bucket"),
                partial(line_join.scan, limit=first_limit),
                JOIN_RESULTS_SCHEMA,
            )
        )
        posting_lists = scan_results.filter(col("role") == LIST).select(
            "token", "slice", "postings"
        )
        removed_dfs, limit = [
            scan_results.filter(col("role") == COPY).select(*LINE_KEY_COLUMNS)
        ], first_limit
        while True:
            removed_dfs.append(
                checkpointer.hold(
                    _verify_candidates(
                        scan_results.filter(col("role") == PAIR),
                        texts,
                        line_join.threshold,
                        checkpointer,
                    )
                )
            )
            pending = scan_results.filter(col("role") == OPEN).join(
                union_by_name(removed_dfs), list(LINE_KEY_COLUMNS), "left_anti"
            )
            probes = checkpointer.hold(
                pending.select("token", "slice", "slices", "postings").distinct()
            )
            if probes.isEmpty():
                break
            limit *= 256
            slice_probes = _pair_probes_with_slices(probes, posting_lists, limit)
            scan_results = checkpointer.hold(
                map_chunks(
                    slice_probes,
                    "postings",
                    partial(line_join.rescan, limit=limit),
                    JOIN_RESULTS_SCHEMA,
                )
            )
        removed_by_doc = settled(
            union_by_name(removed_dfs)
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(sort_array(collect_set("line")).alias("gone"))
        )

    removed_lines = coalesce("gone", array())
    return lookup(texts, removed_by_doc, DOC_KEY_COLUMNS).select(
        "doc_id",
        when(isnull("gone"), col("text"))
        .otherwise(bind_once(split("text", "\n"), _concat_remaining_lines))
        .alias("text"),
        coalesce(size(split("text", "\n")), lit(0)).cast("bigint").alias("n_lines"),
        size(removed_lines).cast("bigint").alias("n_removed"),
        removed_lines.alias("removed_lines"),
    )


def _concat_remaining_lines(lines: Column) -> Column:
    remaining_indices = array_except(sequence(lit(0), size(lines) - 1), "gone")
    return array_join(
        transform(remaining_indices, lambda line_index: lines[line_index]), "\n"
    )


def _compute_frequency_levels(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return the quantized frequency level of each hash counter and the total word count of the corpus."""
    partial_counts = map_batches(
        texts.select("text"), _count_words, "stripe int, counters binary, counts binary"
    )
    stripe_rows = map_batches(
        partial_counts.repartition("stripe"),
        _merge_word_counts,
        "stripe int, words bigint, levels binary",
    ).collect()
    levels = np.zeros((STRIPES, STRIPE_COUNTERS), np.uint8)
    for row in stripe_rows:
        levels[row.stripe] = np.frombuffer(row.levels, np.uint8)
    return levels.reshape(-1), sum(row.words for row in stripe_rows)


def _count_words(batches: Batches) -> Iterator[Columns]:
    counts = np.zeros((STRIPES, STRIPE_COUNTERS), np.int64)
    for chunk in iter_chunks(batches, "text", 1 << 19):
        np.add.at(
            counts.reshape(-1),
            get_counter_indices(
                hash_words(encode_utf8(chunk["text"])).hashes, counts.size
            ),
            1,
        )
    nonzero_indices = [np.flatnonzero(stripe != 0) for stripe in counts]
    yield {
        "stripe": np.arange(STRIPES),
        "counters": [
            indices.astype(np.uint16).tobytes() for indices in nonzero_indices
        ],
        "counts": [
            stripe[indices].tobytes()
            for stripe, indices in zip(counts, nonzero_indices, strict=True)
        ],
    }


def _merge_word_counts(batches: Batches) -> Iterator[Columns]:
    counts_by_stripe = defaultdict(partial(np.zeros, STRIPE_COUNTERS, np.int64))
    for partial_counts in (row for batch in batches for row in batch.to_pylist()):
        indices = np.frombuffer(partial_counts["counters"], np.uint16)
        counts_by_stripe[partial_counts["stripe"]][indices] += np.frombuffer(
            partial_counts["counts"], np.int64
        )
    yield {
        "stripe": list(counts_by_stripe),
        "words": [counts.sum() for counts in counts_by_stripe.values()],
        "levels": [
            quantize_counts(counts).tobytes() for counts in counts_by_stripe.values()
        ],
    }


def _verify_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    threshold: JaccardThreshold,
    checkpointer: StageCheckpointer,
) -> DataFrame:
    """Return the key of the later line in each candidate pair that meets the Jaccard threshold."""
    pairs = checkpointer.hold(
        candidates.select(*LINE_KEY_COLUMNS, *EARLIER_LINE_KEY_COLUMNS).distinct()
    )
    line_keys = pairs.select(*LINE_KEY_COLUMNS).union(
        pairs.select(*EARLIER_LINE_KEY_COLUMNS)
    )
    requested_lines = checkpointer.hold(
        line_keys.groupBy(*DOC_KEY_COLUMNS).agg(collect_set("line").alias("named"))
    )
    word_sets = checkpointer.hold(_fetch_word_sets(texts, requested_lines))
    pairs_with_words = lookup(
        lookup(
            pairs,
            word_sets.toDF(*EARLIER_LINE_KEY_COLUMNS, "earlier_words"),
            EARLIER_LINE_KEY_COLUMNS,
            "inner",
        ),
        word_sets,
        LINE_KEY_COLUMNS,
        "inner",
    )
    later_words = split("words", " ")
    earlier_words = split("earlier_words", " ")
    overlap = size(array_intersect(later_words, earlier_words)).cast("bigint")
    total_size = size(later_words).cast("bigint") + size(earlier_words)
    return (
        pairs_with_words.filter(
            (threshold.top + threshold.bottom) * overlap >= threshold.top * total_size
        )
        .select(*LINE_KEY_COLUMNS)
        .distinct()
    )


def _fetch_word_sets(texts: DataFrame, requested_lines: DataFrame) -> DataFrame:
    """Return the distinct ``words`` of each requested line.

    Later iterations request few documents, so a broadcast semi-join avoids shuffling the rest.
    """

    def build_word_sets(lines: Column) -> Column:
        def build_word_set(line_index: Column) -> Column:
            distinct_words = array_distinct(words(lower_ascii(lines[line_index])))
            return struct(
                line_index.alias("line"), array_join(distinct_words, " ").alias("words")
            )

        return transform("named", build_word_set)

    if can_broadcast(requested_lines.select(*DOC_KEY_COLUMNS), FETCH_BROADCAST_BYTES):
        texts = texts.join(
            broadcast(requested_lines.select(*DOC_KEY_COLUMNS)),
            list(DOC_KEY_COLUMNS),
            "left_semi",
        )
    is_first_row = (
        row_number().over(Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("doc")) == 1
    )
    unique_docs = (
        texts.join(requested_lines, list(DOC_KEY_COLUMNS))
        .withColumn("once", is_first_row)
        .filter("once")
    )
    return unique_docs.select(
        *DOC_KEY_COLUMNS, inline(bind_once(split("text", "\n"), build_word_sets))
    )


def _pair_probes_with_slices(
    probes: DataFrame, posting_lists: DataFrame, limit: int
) -> DataFrame:
    """Group pending postings by slice and join each group to up to ``limit`` slices, starting with its own.

    The size of each group is bounded by the size of its slice.
    """
    grouped_probes = probes.groupBy("token", "slice", "slices").agg(
        collect_list("postings").alias("probes")
    )
    exploded_probes = grouped_probes.withColumn(
        "ahead", explode(sequence(lit(0), least("slices", lit(limit)) - 1))
    )
    slice_probes = exploded_probes.select(
        "token", expr("(slice + ahead) % slices").alias("slice"), "probes"
    )
    return lookup(slice_probes, posting_lists, ["token", "slice"], "inner")


@dataclass(frozen=True)
class _LineJoin:
    """Executor-side steps of the line similarity join."""

    threshold: JaccardThreshold
    min_words: int
    slice_postings: int
    buckets: int

    def post(self, batch: pa.RecordBatch, levels: np.ndarray) -> Columns:
        """Build prefix postings for a batch of documents and pack them by posting list bucket."""
        chunks = iter_chunks([batch], "text", 1 << 18)
        postings = np.concatenate(
            [
                build_prefix_postings(chunk, levels, self.threshold, self.min_words)
                for chunk in chunks
            ]
        )
        bucket_ids = (self._list_of(postings) % self.buckets).view(np.int64)
        first_indices, packed_postings = _pack_postings(postings, bucket_ids)
        return {"bucket": bucket_ids[first_indices], "postings": packed_postings}

    def scan(self, bucket: pa.Table, limit: int) -> Columns:
        """Find candidates for each posting in a bucket within its own slice.

        Identical word sets are deduplicated first, so only the earliest is scanned.
        """
        postings, duplicates = split_duplicate_postings(
            _unpack_postings(encode_utf8(bucket["postings"]))
        )
        list_keys, list_ids = np.unique(self._list_of(postings), return_inverse=True)
        limits = np.full(len(postings), limit)
        later_indices, earlier_indices, hit_limit = find_earlier_candidates(
            postings, list_ids, postings, list_ids, limits, self.threshold
        )

        is_pending = hit_limit | (self._slices(postings) > 1)
        retained_indices = np.flatnonzero(
            np.bincount(list_ids, is_pending, len(list_keys))[list_ids]
        )
        first_indices, packed_postings = _pack_postings(
            postings[retained_indices], list_ids[retained_indices]
        )
        return _build_join_results(
            {
                COPY: _fields(duplicates[duplicates["previous"] == 0]),
                PAIR: _fields(postings[later_indices])
                | _fields(postings[earlier_indices], EARLIER_LINE_KEY_COLUMNS),
                OPEN: self._open(postings[is_pending]),
                LIST: self._address(postings[retained_indices[first_indices]])
                | {"postings": packed_postings},
            }
        )

    def rescan(self, slice_probes: pa.RecordBatch, limit: int) -> Columns:
        """Probe the slices paired with each pending posting for up to ``limit`` candidates per posting."""
        packed_postings = encode_utf8(slice_probes["postings"])
        postings = _unpack_postings(packed_postings)
        list_ids = np.repeat(
            np.arange(len(packed_postings)),
            get_lengths(packed_postings) // POSTING_DTYPE.itemsize,
        )
        probes = _unpack_postings(encode_utf8(pc.list_flatten(slice_probes["probes"])))
        probe_list_ids = np.repeat(
            np.arange(len(packed_postings)),
            pc.list_value_length(slice_probes["probes"]).to_numpy(),
        )
        slice_counts = self._slices(probes)
        limits = np.maximum(limit // slice_counts, 1)
        later_indices, earlier_indices, hit_limit = find_earlier_candidates(
            postings, list_ids, probes, probe_list_ids, limits, self.threshold
        )
        return _build_join_results(
            {
                PAIR: _fields(probes[later_indices])
                | _fields(postings[earlier_indices], EARLIER_LINE_KEY_COLUMNS),
                OPEN: self._open(probes[hit_limit | (slice_counts > limit)]),
            }
        )

    def _slices(self, postings: np.ndarray) -> np.ndarray:
        return np.ceil(
            get_count_upper_bounds(postings["token"]) / self.slice_postings
        ).astype(np.int64)

    def _slice_of(self, postings: np.ndarray) -> np.ndarray:
        line_hashes = mix64(
            mix64(postings["doc"].astype(np.uint64))
            + postings["line"].astype(np.uint64)
        )
        return line_hashes % self._slices(postings).view(np.uint64)

    def _list_of(self, postings: np.ndarray) -> np.ndarray:
        return mix64(postings["token"]) + self._slice_of(postings)

    def _address(self, postings: np.ndarray) -> dict:
        return {
            "token": postings["token"].astype(np.int64),
            "slice": self._slice_of(postings).view(np.int64),
        }

    def _open(self, postings: np.ndarray) -> dict:
        serialized_postings = pa.array(
            postings.view(f"V{POSTING_DTYPE.itemsize}").tolist(), pa.binary()
        )
        return (
            _fields(postings)
            | self._address(postings)
            | {"slices": self._slices(postings), "postings": serialized_postings}
        )


def _pack_postings(
    postings: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the index of one representative posting per group and each group's postings as a binary value."""
    sort_order = np.argsort(group_ids)
    group_starts = np.flatnonzero(mark_run_starts(group_ids[sort_order]))
    return sort_order[group_starts], pa.array(
        [
            group.tobytes()
            for group in np.split(postings.take(sort_order), group_starts)[1:]
        ],
        pa.binary(),
    )


def _unpack_postings(packed_postings: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(packed_postings), POSTING_DTYPE)


def _fields(
    postings: np.ndarray, column_names: tuple[str, ...] = LINE_KEY_COLUMNS
) -> dict:
    return {
        name: postings[field]
        for name, field in zip(column_names, LINE_KEY_COLUMNS, strict=True)
    }


def _build_join_results(columns_by_role: dict[int, dict]) -> Columns:
    tables = [pa.table(columns) for columns in columns_by_role.values()]
    table = pa.concat_tables(tables, promote_options="default")
    return {"role": np.repeat(list(columns_by_role), get_lengths(tables))} | {
        name: table[name] for name in table.column_names
    }
