"""Test near-duplicate line removal against a brute-force comparison of each line with all earlier lines."""

import random
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    documents,
    apply_random_edits,
    lower_words,
    generate_text,
    get_texts,
)
from tests.support import collect_tuples
from tiepoint.llm.lines import remove_similar_lines
from tiepoint.llm.queries import similar_lines


def brute_force(
    texts: list[str | None], threshold: str, min_words: int = 1
) -> list[tuple]:
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    seen_word_sets, results = set(), []
    for doc_id, text in enumerate(texts):
        lines, removed_indices = [] if text is None else text.split("\n"), []
        for index, line in enumerate(lines):
            if len(words := frozenset(lower_words(line))) >= min_words:
                if any(
                    denominator * len(words & other) >= numerator * len(words | other)
                    for other in seen_word_sets
                ):
                    removed_indices.append(index)
                seen_word_sets.add(words)
        deduplicated_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        results.append(
            (
                doc_id,
                text and deduplicated_text,
                len(lines),
                len(removed_indices),
                removed_indices,
            )
        )
    return results


@pytest.mark.parametrize(
    ("similarity", "options"),
    [("0.8", {}), ("0.6", {"min_words": 3, "slice_postings": 16, "first_limit": 1})],
)
def test_matches_brute_force_on_near_duplicates_frequent_words_and_edge_cases(
    spark, similarity, options
):
    rng = random.Random(similarity)
    originals = [
        generate_text(rng, count) for count in (1, 2, 4, 5, 9, 10, 20, 40, 150, 400)
    ]
    lines = [
        apply_random_edits(rng, line, rng.randint(0, 2 + len(line) // 25))
        for line in originals * 25
    ]
    lines += [
        " ".join(rng.sample("a b c d e f g h i j k L l".split(), rng.randint(0, 9)))
        for _ in range(400)
    ]
    lines += ["All rights reserved."] * 200
    rng.shuffle(lines)
    long_text = generate_text(rng, 20_000)
    texts = [
        *("\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)),
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(rng, long_text, 50),
    ]

    result_df = remove_similar_lines(
        with_conflicting_columns(documents(spark, texts)), float(similarity), **options
    )
    assert collect_tuples(result_df) == brute_force(
        texts, similarity, options.get("min_words", 1)
    )


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    texts = ["a b c d", "D c b a e\n\na b c x", "a b c d e f\n"]
    assert collect_tuples(
        remove_similar_lines(documents(spark, texts)), "doc_id", "text"
    ) == [(0, "a b c d"), (1, "\na b c x"), (2, "")]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    docs = documents(spark, ["a b\nc d", "a b\ne\ne", "a b\ne\ne"], ids=[None, -7, -7])
    assert collect_tuples(remove_similar_lines(docs), "doc_id", "text") == [
        (None, "c d"),
        (-7, "a b\ne"),
        (-7, "a b\ne"),
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input(spark, texts):
    assert collect_tuples(remove_similar_lines(documents(spark, texts))) == brute_force(
        texts, "0.8"
    )


def test_query_matches_brute_force_on_sample_corpus(spark, small):
    assert collect_tuples(similar_lines(spark, small)) == brute_force(
        get_texts(pq.read_table(f"{small}/documents.parquet")), "0.8"
    )
