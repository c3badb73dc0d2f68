"""Tests for repeated substring removal against a brute-force reference implementation."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    documents,
    apply_random_edits,
    generate_text,
    get_texts,
    split_words,
)
from tests.support import get_final_plan, collect_tuples
from tiepoint.llm import substrings
from tiepoint.llm.bwt import build_lcp_array, find_repeated_spans, build_suffix_array
from tiepoint.llm.queries import repeated_substrings
from tiepoint.llm.substrings import remove_repeated_substrings
from tiepoint.sources.scratch import ScratchDirectory

SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from([0, 97, 98, 255]), min_size=1, max_size=60
).map(bytes)


def compute_coverage_masks(encoded_texts: list[bytes], length: int) -> list[np.ndarray]:
    counts = Counter(
        data[start : start + length]
        for data in encoded_texts
        for start in range(len(data) - length + 1)
    )
    masks = [np.zeros(len(data), bool) for data in encoded_texts]
    for data, mask in zip(encoded_texts, masks, strict=True):
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                mask[start : start + length] = True
    return masks


def brute_force(texts: list[str | None], length: int) -> list[tuple]:
    encoded_texts = [(text or "").encode() for text in texts]
    results = []
    for data, mask in zip(
        encoded_texts, compute_coverage_masks(encoded_texts, length), strict=True
    ):
        boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
        spans = list(zip(boundaries[::2], boundaries[1::2], strict=True))
        results.append(
            (len(data), spans, np.frombuffer(data, np.uint8)[~mask].tobytes())
        )
    return results


def collect_removal_results(docs, *args) -> list[tuple]:
    rows = (
        remove_repeated_substrings(docs, *args).orderBy("doc_id", "n_bytes").collect()
    )
    return [(row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept)) for row in rows]


def find_expected_passages(texts: list[str | None], length: int) -> list[list[tuple]]:
    tokenized = [split_words(text) for text in texts]
    ngrams_by_doc = [
        [
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]
        for words in tokenized
    ]
    doc_frequencies = Counter(
        ngram for ngrams in ngrams_by_doc for ngram in set(ngrams)
    )
    results = []
    for words, ngrams in zip(tokenized, ngrams_by_doc, strict=True):
        mask = np.zeros(len(words), bool)
        for start, ngram in enumerate(ngrams):
            if doc_frequencies[ngram] > 1:
                mask[start : start + length] = True
        boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
        results.append(list(zip(boundaries[::2], boundaries[1::2], strict=True)))
    return results


def collect_removals_and_passages(
    docs, min_length: int, passage_words: int
) -> tuple[list[tuple], list[list[tuple]]]:
    rows = (
        remove_repeated_substrings(docs, min_length, passage_words=passage_words)
        .orderBy("doc_id", "n_bytes")
        .collect()
    )
    cleaned = [
        (row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept)) for row in rows
    ]
    return cleaned, [list(map(tuple, row.passages)) for row in rows]


@given(SMALL_ALPHABET_BYTES, st.integers(1, 20))
@settings(deadline=None, database=None)
def test_lcp_array_matches_common_prefix_lengths_up_to_limit(text, limit):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, limit)
    prefixes = [(text * 21)[start : start + limit] for start in suffix_array]
    assert prefixes == sorted(prefixes)
    expected = [
        next((n for n in range(limit) if a[n] != b[n]), limit)
        for a, b in zip(prefixes, prefixes[1:], strict=False)
    ]
    assert build_lcp_array(data[suffix_array - 1], limit).tolist() == [*expected, 0]


@given(st.lists(SMALL_ALPHABET_BYTES, min_size=1, max_size=5), st.integers(1, 9))
@settings(deadline=None, database=None)
def test_repeated_spans_in_single_block_match_brute_force(texts, length):
    masks = [np.zeros(len(text), bool) for text in texts]
    for text_index, start, stop in zip(
        *find_repeated_spans(texts, length), strict=True
    ):
        masks[text_index][start:stop] = True
    assert np.array_equal(
        np.concatenate(masks), np.concatenate(compute_coverage_masks(texts, length))
    )


@pytest.mark.parametrize(("length", "max_pieces"), [(400, 128), (40, 2)])
def test_removal_matches_brute_force_on_duplicates_and_edge_cases(
    spark, length, max_pieces
):
    rng = random.Random(length)
    originals = [generate_text(rng, rng.randint(5, 600)) for _ in range(12)]
    passage = generate_text(rng, length // 4)
    at_threshold = generate_text(rng, length)[:length]
    below_threshold = generate_text(rng, length)[: length - 1]
    texts = [
        *originals,
        *originals[:3],
        *(apply_random_edits(rng, text, rng.randint(1, 8)) for text in originals * 3),
        *(
            f"{generate_text(rng, 30)} {passage} {generate_text(rng, 30)}"
            for _ in range(150)
        ),
        *(
            f"{delimiter}{shared}{delimiter}"
            for shared in (at_threshold, below_threshold)
            for delimiter in "<>"
        ),
        *(
            "a" * length,
            "b" * (length + 1),
            "xyé" * 5000,
            f"{generate_text(rng, 40_000)} {originals[5]}",
        ),
        *(passage[: length // 2 + 1], passage[length // 2 + 1 :]),
        *EDGE_CASE_TEXTS,
    ]
    assert collect_removal_results(
        with_conflicting_columns(documents(spark, texts)), length, max_pieces
    ) == brute_force(texts, length)


def test_rows_with_null_or_duplicate_ids_are_separate_documents(spark):
    rng = random.Random(0)
    first, second, third = (generate_text(rng, count) for count in (10, 20, 30))
    texts = [
        first,
        f"{first} {generate_text(rng, 5)}",
        second,
        second,
        third,
        generate_text(rng, 60),
    ]
    assert collect_removal_results(
        documents(spark, texts, ids=[None, None, 1, 1, 2, 2]), 30
    ) == brute_force(texts, 30)


def test_frequent_passage_does_not_cause_join_fanout(spark, monkeypatch):
    rng = random.Random(3)
    join_row_counts = []
    original_lookup = substrings.lookup
    passage = generate_text(rng, 150)
    texts = [
        f"{generate_text(rng, 60)} {rng.random()} {passage} {rng.random()} {generate_text(rng, 60)}"
        for _ in range(200)
    ]

    def lookup_spy(*args):
        df = original_lookup(*args)
        join_row_counts.append(df.count())
        return df

    monkeypatch.setattr(substrings, "lookup", lookup_spy)
    assert collect_removal_results(documents(spark, texts), 400, 16) == brute_force(
        texts, 400
    )
    assert max(join_row_counts) == join_row_counts[0]


def test_uses_small_reader_batches_and_restores_session_config(
    spark, configure, monkeypatch
):
    batch_size_key = "spark.sql.parquet.columnarReaderBatchSize"
    batch_sizes = []
    original_hold = ScratchDirectory.hold

    def hold_spy(scratch, df):
        batch_sizes.append(int(spark.conf.get(batch_size_key)))
        return original_hold(scratch, df)

    configure({batch_size_key: "5000"})
    monkeypatch.setattr(ScratchDirectory, "hold", hold_spy)
    original_conf = spark.conf.getAll
    remove_repeated_substrings(documents(spark, ["abcd", "abce"]), 3)
    assert batch_sizes[0] <= 128 and spark.conf.getAll == original_conf


def test_spans_are_merged_and_removed_without_serializing_texts_to_python(spark):
    rng = random.Random(7)
    texts = ["".join(rng.choices("abéè€", k=size)) for size in (3000, 200, 200, 3, 0)]
    result_df = remove_repeated_substrings(documents(spark, texts), 12).orderBy(
        "doc_id"
    )
    rows = [
        (row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result_df.collect()
    ]
    assert rows == brute_force(texts, 12) and len(rows[0][1]) > 50
    assert "MapInArrow" not in get_final_plan(result_df)


def test_empty_input_returns_no_rows(spark):
    assert collect_removal_results(documents(spark, [])) == []


def test_query_matches_brute_force_on_sample_corpus(spark, small):
    texts = get_texts(pq.read_table(f"{small}/documents.parquet"))
    shared_word_counts = [
        sum(stop - start for start, stop in passages)
        for passages in find_expected_passages(texts, 51)
    ]
    assert [row[1:] for row in collect_tuples(repeated_substrings(spark, small))] == [
        (
            size,
            size - len(cleaned),
            len(spans),
            hashlib.sha256(cleaned).hexdigest(),
            cleaned.decode(errors="replace"),
            n_shared_words,
        )
        for (size, spans, cleaned), n_shared_words in zip(
            brute_force(texts, 400), shared_word_counts, strict=True
        )
    ]


def test_query_removes_shared_passage_from_text(spark, tmp_path):
    # The passage is synthetic. The characters after it share their first UTF-8 byte, so that byte is removed too.
    passage = random.Random(5).randbytes(200).hex()
    texts = [f"one<{passage}é!", f"two>{passage}è?", passage[:399], "café", None]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    assert collect_tuples(
        repeated_substrings(spark, str(tmp_path)),
        "doc_id",
        "n_bytes",
        "n_removed",
        "text",
    ) == [
        (0, 407, 401, "one<\ufffd!"),
        (1, 407, 401, "two>\ufffd?"),
        (2, 399, 0, passage[:399]),
        (3, 5, 0, "café"),
        (4, 0, 0, ""),
    ]


def test_query_counts_shared_passage_below_removal_threshold(spark, tmp_path):
    # The passages are synthetic. Each is below the 400-byte removal threshold.
    long, short, repeated = (
        " ".join(f"{size}w{n}" for n in range(size)) for size in (51, 50, 60)
    )
    texts = [
        f"a {long} b",
        long.replace(" ", "\n"),
        f"c {short}",
        f"d {short}",
        f"{repeated} {repeated}",
        None,
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    assert collect_tuples(
        repeated_substrings(spark, str(tmp_path)),
        "doc_id",
        "n_removed",
        "text",
        "n_shared_words",
    ) == [
        (doc_id, 0, text or "", 51 if doc_id < 2 else 0)
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("length", [51, 8, 1])
def test_shared_passages_match_brute_force_on_duplicates_and_edge_cases(spark, length):
    rng = random.Random(length)
    originals = [generate_text(rng, rng.randint(5, 600)) for _ in range(12)]
    shared = generate_text(rng, length + 9)
    repeated = generate_text(rng, 3 * length)
    tokens = generate_text(rng, length).split()
    texts = [
        *originals,
        *originals[:3],
        *(apply_random_edits(rng, text, rng.randint(1, 8)) for text in originals * 3),
        *(
            f"{generate_text(rng, 30)} {shared} {generate_text(rng, 30)}"
            for _ in range(150)
        ),
        *(" ".join(rng.choices("xyz", k=200)) for _ in range(8)),
        *(
            shared.upper(),
            shared.replace(" ", " \t\r\n"),
            f"{repeated} {generate_text(rng, 5)} {repeated}",
        ),
        *(
            "a " * length,
            "a " * 900,
            "b " * 900,
            "c d é " * 400,
            f"{generate_text(rng, 20_000)} {originals[5]}",
        ),
        *(
            " ".join(words)
            for words in (tokens, tokens[: length // 2], tokens[length // 2 :])
        ),
        *EDGE_CASE_TEXTS,
    ]
    expected = brute_force(texts, 400), find_expected_passages(texts, length)
    assert (
        collect_removals_and_passages(
            with_conflicting_columns(documents(spark, texts)), 400, length
        )
        == expected
    )


def test_finds_shared_passages_across_rows_with_null_or_duplicate_ids(spark):
    rng = random.Random(0)
    first, second, third = (generate_text(rng, count) for count in (10, 20, 30))
    texts = [
        first,
        f"{first} {generate_text(rng, 5)}",
        second,
        second,
        third,
        f"{generate_text(rng, 60)} {third}",
        generate_text(rng, 200),
    ]
    docs = documents(spark, texts, ids=[None, None, 1, 1, 2, 2, 2])
    assert collect_removals_and_passages(docs, 30, 10) == (
        brute_force(texts, 30),
        find_expected_passages(texts, 10),
    )


@pytest.mark.parametrize("texts", [[], [None, "", "too short", "too short"]])
def test_finds_no_passages_when_all_documents_are_too_short(spark, texts):
    assert collect_removals_and_passages(documents(spark, texts), 400, 51) == (
        brute_force(texts, 400),
        [[]] * len(texts),
    )
