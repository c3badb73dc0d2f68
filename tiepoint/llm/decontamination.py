"""Benchmark decontamination of training documents: BM25 retrieval per passage, verified by n-gram overlap."""

from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    lit,
    log1p,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tiepoint.llm.arrays import (
    PUNCTUATION_TRANSLATION,
    HashedWords,
    expand_group_indices,
    normalize_texts,
    hash_words,
    get_start_offsets,
    rolling_hashes,
)
from tiepoint.llm.corpus import DOC_KEY_COLUMNS, build_doc_key, pack_row, words
from tiepoint.llm.stages import StageCheckpointer, settled
from tiepoint.llm.tasks import Columns, map_chunks
from tiepoint.llm.wand import BlockMaxIndex
from tiepoint.operators.frames import create_literal_df, union_by_name
from tiepoint.operators.joins import lookup

# Standard BM25 parameters.
K1, B = 1.2, 0.75

ITEMS_SCHEMA = "item_id bigint, question array<bigint>, answer array<bigint>"
MATCH_COLUMNS = ("item_id", "score", "question_overlap", "answer_overlap")
MATCHES_SCHEMA = "doc bigint, variant int, item_id bigint, score double, question_overlap double, answer_overlap double"


@dataclass(frozen=True)
class LeakCriteria:
    """Criteria for deciding that a document contains a benchmark item. Matching ignores case and punctuation.

    Attributes:
        stride: Step between passages, in words. Passages are twice this long and overlap by half. Longer items are
            indexed in parts of at most ``stride`` words, so each part fits entirely within some passage.
        min_score: Minimum BM25 score for a passage to retrieve an index entry, as a fraction of the entry's score
            against itself.
        gram_words: N-gram size. An item's word matches if it is in an n-gram that also occurs around the passage.
        min_overlap: Minimum matched fraction of either the question or the answer to confirm a retrieved item.
        min_words: Minimum number of matched words, so that a trivial item cannot flag an entire corpus.
        index_words: Approximate maximum number of words per index, which is sent to every task. Larger benchmarks
            are sharded into indexes that share global statistics, and the corpus is scanned once per shard.
    """

    stride: int = 64
    min_score: float = 0.4
    gram_words: int = 3
    min_overlap: float = 0.5
    min_words: int = 8
    index_words: int = 1 << 20


def find_leaks(
    docs: DataFrame, items: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Search every passage of every document for ``items``, which have an ``item_id``, ``question`` and ``answer``.

    Returns one row per input row: ``doc_id``, ``contaminated``, ``n_items`` and ``matches``, which lists each
    confirmed item with its best ``score``, its ``question_overlap`` and its ``answer_overlap``.

    Null texts, questions and answers are treated as empty and never match. Duplicate rows get the same result, and
    duplicate items are listed once. Null ids pass through and other columns are ignored. If ``items`` is empty, no
    document is flagged.
    """
    matches_by_doc = (
        _find_matches(docs, items, criteria)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(collect_set(struct(*MATCH_COLUMNS)).alias("matches"))
    )
    matches = sort_array(coalesce("matches", array()))
    return lookup(
        docs.select("doc_id", *build_doc_key()), matches_by_doc, DOC_KEY_COLUMNS
    ).select(
        "doc_id",
        (size(matches) > 0).alias("contaminated"),
        size(matches).cast("bigint").alias("n_items"),
        matches.alias("matches"),
    )


def drop_leaks(
    docs: DataFrame, items: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop the rows that :func:`find_leaks` flags as contaminated, preserving all columns."""
    keyed_docs = docs.select(*build_doc_key(), pack_row(docs).alias("row"))
    contaminated_keys = settled(
        _find_matches(docs, items, criteria).select(*DOC_KEY_COLUMNS).distinct()
    )
    return lookup(keyed_docs, contaminated_keys, DOC_KEY_COLUMNS, "left_anti").select(
        "row.*"
    )


def to_completion_tasks(benchmark: DataFrame) -> DataFrame:
    """Convert plain ``text`` items to completion tasks, using the last quarter of the words as the answer."""
    tokenized_items = benchmark.select("item_id", words("text").alias("words"))
    question_length = size("words") - expr("int(size(words) div 4)")
    return tokenized_items.select(
        "item_id",
        array_join(F.slice("words", 1, question_length), " ").alias("question"),
        array_join(F.slice("words", question_length + 1, size("words")), " ").alias(
            "answer"
        ),
    )


def _find_matches(
    docs: DataFrame, items: DataFrame, criteria: LeakCriteria
) -> DataFrame:
    doc_texts = docs.select(*build_doc_key(), make_valid_utf8("text").alias("text"))
    item_texts = items.select(
        "item_id",
        *(make_valid_utf8(field).alias(field) for field in ("question", "answer")),
    )
    match_dfs = [create_literal_df(docs.sparkSession, [], MATCHES_SCHEMA)]
    with StageCheckpointer(docs.sparkSession) as checkpointer:
        hashed_items = map_chunks(
            item_texts, "question", _hash_items, ITEMS_SCHEMA
        ).withColumn("words", concat("question", "answer"))
        keyed_items = checkpointer.hold(
            hashed_items.filter("size(words) > 0").withColumn(
                "item", monotonically_increasing_id()
            )
        )
        entries = _build_index_entries(keyed_items, criteria.stride)
        num_entries, total_words = entries.agg(count("*"), F.sum(size("words"))).first()
        num_shards = -(-(total_words or 0) // criteria.index_words)
        for shard_id in range(num_shards):
            in_shard = pmod(xxhash64("item"), lit(num_shards)) == shard_id
            postings = (
                _build_bm25_postings(entries, num_entries, total_words / num_entries)
                .filter(in_shard)
                .toArrow()
            )
            if len(postings):
                searcher = _BenchmarkSearcher(
                    postings,
                    keyed_items.filter(in_shard).drop("words").toArrow(),
                    criteria,
                )
                match_dfs.append(
                    settled(
                        map_chunks(doc_texts, "text", searcher.matches, MATCHES_SCHEMA)
                    )
                )
    return union_by_name(match_dfs)


def _build_index_entries(items: DataFrame, stride: int) -> DataFrame:
    """Split each item's ``words`` evenly into parts of at most ``stride`` words."""
    item_parts = items.withColumn("parts", ceil(size("words") / stride))
    item_parts = item_parts.withColumn(
        "part", explode(sequence(lit(0), col("parts") - 1))
    )
    start, stop = (
        expr(f"int(({part}) * size(words) div parts)") for part in ("part", "part + 1")
    )
    return item_parts.select(
        "item", "part", F.slice("words", start + 1, stop - start).alias("words")
    )


def _build_bm25_postings(
    entries: DataFrame, num_entries: int, mean_length: float
) -> DataFrame:
    """Build postings whose ``impact`` is the term's BM25 weight, normalized to sum to 1 within each entry."""
    terms = entries.select(
        "item", "part", size("words").alias("length"), explode("words").alias("term")
    )
    postings = terms.groupBy("item", "part", "length", "term").agg(
        count("*").alias("frequency")
    )
    doc_frequencies = postings.groupBy("term").agg(count("*").alias("entries"))
    idf = log1p((num_entries - col("entries") + 0.5) / (col("entries") + 0.5))
    length_norm = K1 * (1 - B + B * col("length") / mean_length)
    weight = idf * col("frequency") * (K1 + 1) / (col("frequency") + length_norm)
    impact = weight / F.sum(weight).over(Window.partitionBy("item", "part"))
    return lookup(postings, doc_frequencies, ["term"]).select(
        "item", "part", "term", impact.alias("impact")
    )


def _hash_normalized_words(texts: pa.Array) -> HashedWords:
    return hash_words(normalize_texts(texts), PUNCTUATION_TRANSLATION)


def _hash_items(chunk: pa.RecordBatch) -> Columns:
    hashed_fields = {
        field: _hash_normalized_words(chunk[field]) for field in ("question", "answer")
    }
    hash_columns = {
        field: np.split(hashes.view(np.int64), get_start_offsets(word_counts))[1:]
        for field, (hashes, word_counts) in hashed_fields.items()
    }
    return {"item_id": chunk["item_id"], **hash_columns}


class _BenchmarkSearcher:
    """Searches one index shard and verifies the candidates against its items' word hashes."""

    def __init__(self, postings: pa.Table, items: pa.Table, criteria: LeakCriteria):
        self.criteria = criteria
        self.items = items.sort_by("item").combine_chunks()
        item_indices = np.searchsorted(
            self.items["item"].to_numpy(), postings["item"].to_numpy()
        )
        entry_keys, entry_indices = np.unique(
            item_indices << 32 | postings["part"].to_numpy(), return_inverse=True
        )
        self.item_of = entry_keys >> 32
        self.index = BlockMaxIndex(
            postings["term"].to_numpy().view(np.uint64),
            entry_indices,
            postings["impact"].to_numpy(),
        )

    def matches(self, chunk: pa.RecordBatch) -> Columns:
        """Return the confirmed benchmark matches for each document in the chunk."""
        hashes, word_counts = _hash_normalized_words(chunk["text"])
        offsets = get_start_offsets(word_counts)
        stride = self.criteria.stride
        match_rows = []
        for (row_index, item_index), passage_scores in self._retrieve(
            hashes, word_counts
        ).items():
            doc_hashes = hashes[
                offsets[row_index] : offsets[row_index] + word_counts[row_index]
            ]
            contexts = [
                doc_hashes[max(passage - 1, 0) * stride : (passage + 3) * stride]
                for passage in passage_scores
            ]
            match_masks = [
                self._matched(self.items[field][item_index].values.to_numpy(), contexts)
                for field in ("question", "answer")
            ]
            overlaps = [mask.mean() if len(mask) else 0.0 for mask in match_masks]
            num_matched = np.concatenate(match_masks).sum()
            if (
                max(overlaps) >= self.criteria.min_overlap
                and num_matched >= self.criteria.min_words
            ):
                doc_key = (chunk[name][row_index].as_py() for name in DOC_KEY_COLUMNS)
                match_rows.append(
                    (
                        *doc_key,
                        self.items["item_id"][item_index].as_py(),
                        round(max(passage_scores.values()), 6),
                        *overlaps,
                    )
                )
        return {
            name: [match[i] for match in match_rows]
            for i, name in enumerate((*DOC_KEY_COLUMNS, *MATCH_COLUMNS))
        }

    def _retrieve(
        self, hashes: np.ndarray, word_counts: np.ndarray
    ) -> dict[tuple[int, int], dict[int, float]]:
        """Map each candidate (row, item) pair to the passages that retrieved it and their scores."""
        passage_counts = np.maximum(-(-word_counts // self.criteria.stride) - 1, 1)
        query_to_row, query_to_passage = expand_group_indices(passage_counts)
        term_ids = self.index.codes(hashes)
        row_indices, positions = (
            column[term_ids >= 0] for column in expand_group_indices(word_counts)
        )
        stride_indices = positions // self.criteria.stride
        query_offsets = get_start_offsets(passage_counts)[row_indices]
        query_ids = np.concatenate(
            [
                query_offsets
                + np.minimum(stride_indices, passage_counts[row_indices] - 1),
                query_offsets + np.maximum(stride_indices - 1, 0),
            ]
        )

        hits = defaultdict(partial(defaultdict, float))
        for query_id, entry_index, score in self.index.search(
            query_ids, np.tile(term_ids[term_ids >= 0], 2), self.criteria.min_score
        ):
            passage_scores = hits[
                int(query_to_row[query_id]), int(self.item_of[entry_index])
            ]
            passage_scores[query_to_passage[query_id]] = max(
                passage_scores[query_to_passage[query_id]], score
            )
        return hits

    def _matched(
        self, field_hashes: np.ndarray, contexts: list[np.ndarray]
    ) -> np.ndarray:
        """Return a mask of the question or answer words covered by an n-gram that occurs in any of ``contexts``."""
        if not len(field_hashes):
            return np.zeros(0, bool)
        ngram_size = min(self.criteria.gram_words, len(field_hashes))
        context_ngrams = np.concatenate(
            [rolling_hashes(context, ngram_size) for context in contexts]
        )
        return (
            np.convolve(
                np.isin(
                    rolling_hashes(field_hashes.view(np.uint64), ngram_size),
                    context_ngrams,
                ),
                np.ones(ngram_size),
            )
            > 0
        )
