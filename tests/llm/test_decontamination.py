"""Test block-max WAND against exhaustive scoring, and the detection of injected benchmark items."""

import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    documents,
    generate_text,
    get_texts,
)
from tests.support import collect_tuples
from tiepoint.llm.decontamination import (
    LeakCriteria,
    to_completion_tasks,
    drop_leaks,
    find_leaks,
)
from tiepoint.llm.queries import benchmark_leaks
from tiepoint.llm.wand import BlockMaxIndex
from tiepoint.operators.frames import create_literal_df

ITEM_SCHEMA = "item_id bigint, question string, answer string"


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.6, 1.0])
def test_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(6)
    frequency = 0.9 / np.arange(1, 121) ** 0.7
    impacts = (
        (rng.random((90, 120)) < frequency) * rng.random((90, 120)) * -np.log(frequency)
    )
    impacts /= impacts.sum(axis=1, keepdims=True)
    queries = np.vstack(
        [
            rng.random((200, 120)) < 3 * frequency,
            impacts[:20] > 0,
            np.zeros((1, 120), bool),
        ]
    )
    entry_ids, term_ids = np.nonzero(impacts)
    index = BlockMaxIndex(
        term_ids.astype(np.uint64), entry_ids, impacts[entry_ids, term_ids]
    )

    query_ids, query_terms = np.nonzero(queries)
    term_codes = index.codes(query_terms.astype(np.uint64))
    hits = sorted(
        index.search(query_ids[term_codes >= 0], term_codes[term_codes >= 0], threshold)
    )
    scores = queries @ impacts.T
    assert [hit[:2] for hit in hits] == list(
        map(tuple, np.argwhere(scores >= threshold - 1e-9).tolist())
    )
    assert hits and np.allclose(
        [hit[2] for hit in hits], [scores[hit[:2]] for hit in hits]
    )


@pytest.mark.parametrize("criteria", [LeakCriteria(), LeakCriteria(index_words=700)])
def test_detects_injected_items_but_not_word_overlap_alone(spark, criteria):
    rng = random.Random(2)
    items = [
        (item_id, generate_text(rng, 30), generate_text(rng, 6))
        for item_id in range(40)
    ] + [(40, generate_text(rng, 300), None)]
    item_texts = [f"{question} {answer or ''}" for _, question, answer in items]

    def pad_text(passage: str, prefix_words: int = 100) -> str:
        return f"{generate_text(rng, prefix_words)} {passage} {generate_text(rng, 100)}"

    cases = [
        (item_texts[0], [0]),
        *(
            (pad_text(item_texts[1], prefix_words), [1])
            for prefix_words in range(0, 140, 7)
        ),
        (pad_text(item_texts[2].upper().replace(" ", ",\n“")), [2]),
        (
            pad_text(
                " ".join(
                    "other" if i % 9 == 8 else word
                    for i, word in enumerate(item_texts[3].split())
                )
            ),
            [3],
        ),
        (pad_text(items[4][1]), [4]),
        (pad_text(f"{item_texts[5]} {item_texts[6]} {item_texts[5]}"), [5, 6]),
        (f"{generate_text(rng, 100_000)} {item_texts[40]}", [40]),
        (pad_text(items[7][2]), []),
        (pad_text(" ".join(reversed(item_texts[8].split()))), []),
        *(
            (clean_text, [])
            for clean_text in (*EDGE_CASE_TEXTS, generate_text(rng, 500), "Yes. No.")
        ),
    ]
    benchmark = create_literal_df(
        spark, [*items, items[0], (None, None, None), (41, "Yes?", "No!")], ITEM_SCHEMA
    )
    docs = with_conflicting_columns(documents(spark, [text for text, _ in cases]))
    rows = (
        find_leaks(docs, with_conflicting_columns(benchmark), criteria)
        .orderBy("doc_id")
        .collect()
    )
    assert [[match.item_id for match in row.matches] for row in rows] == [
        expected_ids for _, expected_ids in cases
    ]
    assert [(row.contaminated, row.n_items) for row in rows] == [
        (bool(expected_ids), len(expected_ids)) for _, expected_ids in cases
    ]
    matches = {match.item_id: match for row in rows for match in row.matches}
    assert matches[0][1:] == (1, 1, 1) and matches[4][2:] == (1, 0)


def test_drop_leaks_keeps_clean_rows_with_duplicate_or_null_ids(spark):
    question = generate_text(random.Random(1), 20)
    docs = with_conflicting_columns(
        documents(
            spark,
            [question, "clean", question, None, "same", "same"],
            ids=[1, 1, None, None, 2, 2],
        )
    )
    clean_df = drop_leaks(
        docs, create_literal_df(spark, [(None, question, "")], ITEM_SCHEMA)
    )
    assert clean_df.columns == docs.columns
    assert collect_tuples(clean_df, "doc_id", "text") == [
        (None, None),
        (1, "clean"),
        (2, "same"),
        (2, "same"),
    ]


def test_handles_empty_benchmark_or_corpus(spark):
    assert collect_tuples(
        find_leaks(
            documents(spark, ["text"]), create_literal_df(spark, [], ITEM_SCHEMA)
        )
    ) == [(0, False, 0, [])]
    assert (
        collect_tuples(
            find_leaks(
                documents(spark, []),
                create_literal_df(spark, [(1, "a b", "c")], ITEM_SCHEMA),
            )
        )
        == []
    )


def test_completion_task_uses_last_quarter_as_answer(spark):
    items_df = create_literal_df(
        spark,
        [(1, "a b c\nd e f g h"), (2, "a"), (3, None)],
        "item_id bigint, text string",
    )
    assert collect_tuples(to_completion_tasks(items_df)) == [
        (1, "a b c d e f", "g h"),
        (2, "a", ""),
        (3, "", ""),
    ]


def test_query_flags_contaminated_documents_in_sample_corpus(spark, medium):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = list(
        map(normalize, pq.read_table(f"{medium}/benchmark.parquet")["text"].to_pylist())
    )
    expected = [
        any(item in text for item in items)
        for text in map(
            normalize, get_texts(pq.read_table(f"{medium}/documents.parquet"))
        )
    ]
    assert any(expected)
    assert [
        contaminated
        for _, contaminated in collect_tuples(
            benchmark_leaks(spark, medium), "doc_id", "contaminated"
        )
    ] == expected
