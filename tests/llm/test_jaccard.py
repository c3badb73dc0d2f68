"""Test the shingle-based Jaccard similarity join against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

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
from tests.support import collect_tuples, work_done
from tiepoint.llm.components import find_connected_components
from tiepoint.llm.jaccard import (
    drop_near_duplicates,
    cluster_near_duplicates,
    similar_pairs,
)
from tiepoint.llm.queries import near_duplicates
from tiepoint.llm.stages import StageCheckpointer
from tiepoint.operators.frames import create_literal_df


def shingle_sets(texts: list[str | None], width: int) -> list[set]:
    tokenized = map(lower_words, texts)
    return [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]


def find_similar_pairs(sets: list[set], threshold: str) -> list[tuple[int, int, float]]:
    scored_pairs = (
        (a, b, Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]) or 1))
        for a, b in combinations(range(len(sets)), 2)
    )
    return [
        (a, b, float(jaccard))
        for a, b, jaccard in scored_pairs
        if jaccard >= Fraction(threshold)
    ]


def brute_force(texts: list[str | None], width: int, threshold: str) -> list[tuple]:
    sets = shingle_sets(texts, width)
    component_ids, degrees = list(range(len(sets))), [0] * len(sets)
    for a, b, _ in find_similar_pairs(sets, threshold):
        degrees[a] += 1
        degrees[b] += 1
        min_label, max_label = sorted((component_ids[a], component_ids[b]))
        component_ids = [
            min_label if label == max_label else label for label in component_ids
        ]
    return list(
        zip(range(len(sets)), map(len, sets), component_ids, degrees, strict=True)
    )


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(9)
    originals = [generate_text(rng, count) for count in (3, 4, 5, 23, 60, 200, 500)]
    frequent_text = generate_text(rng, 120)
    shared_prefix = generate_text(rng, 80)
    edit_chain = [generate_text(rng, 150)]
    long_text = generate_text(rng, 20_000)
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        *(
            apply_random_edits(rng, text, rng.randint(0, 1 + len(text) // 300))
            for text in originals * 8
        ),
        *(
            apply_random_edits(rng, frequent_text, rng.randint(0, 4))
            for _ in range(100)
        ),
        *(
            f"{shared_prefix} {generate_text(rng, rng.randint(2, 30))}"
            for _ in range(30)
        ),
        *(" ".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(40)),
        *(
            *edit_chain,
            frequent_text.upper(),
            "É",
            "é",
            long_text,
            apply_random_edits(rng, long_text, 40),
        ),
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "similarity", "slice_sets"),
    [(4, "0.85", 256), (5, "0.8", 8), (1, "0.5", 32)],
)
def test_clusters_and_link_counts_match_brute_force(
    spark, texts, width, similarity, slice_sets
):
    clusters_df = cluster_near_duplicates(
        with_conflicting_columns(documents(spark, texts)),
        width,
        float(similarity),
        slice_sets,
    )
    assert collect_tuples(clusters_df) == brute_force(texts, width, similarity)


@pytest.mark.parametrize(("width", "similarity"), [(5, "0.8"), (1, "0.9")])
def test_skipping_connected_pairs_preserves_clusters(spark, texts, width, similarity):
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), width, float(similarity), 4, count_links=False
    )
    assert collect_tuples(clusters_df) == [
        row[:3] for row in brute_force(texts, width, similarity)
    ]


def test_deduplication_shuffle_scales_linearly_with_cluster_size(spark):
    original = generate_text(random.Random(0), 60)
    for num_copies in (400, 3200):
        with work_done(spark) as metrics:
            deduplicated_df = drop_near_duplicates(
                documents(spark, [f"{original} {n}" for n in range(num_copies)]),
                slice_sets=8,
            )
            assert collect_tuples(deduplicated_df, "doc_id") == [(0,)]
        assert metrics["shuffled"] < 30 * num_copies


def test_returns_each_similar_pair_of_distinct_sets_once(spark, texts):
    sets = shingle_sets(texts, 5)
    expected = [
        pair
        for pair in find_similar_pairs(sets, "0.8")
        if all(sets.index(sets[doc_id]) == doc_id for doc_id in pair[:2])
    ]
    assert (
        collect_tuples(similar_pairs(documents(spark, texts), slice_sets=16))
        == expected
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{letter}{number}" for number in range(count))
        for letter, count in zip("aabb", (20, 23, 19, 23), strict=True)
    ]
    assert collect_tuples(
        cluster_near_duplicates(documents(spark, texts), 4, 0.85), "component_id"
    ) == [(0,), (0,), (2,), (3,)]


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs = with_conflicting_columns(
        documents(
            spark,
            ["a b", "A b", "a b", "c", "d", "d", None, None],
            ids=[None, 5, 5, 5, None, None, 6, 7],
        )
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_tuples(deduplicated_df.selectExpr("doc_id", "lower(text)")) == [
        (None, "d"),
        (5, "a b"),
        (5, "c"),
        (6, None),
        (7, None),
    ]


def test_handles_empty_input(spark):
    assert collect_tuples(cluster_near_duplicates(documents(spark, []))) == []


def test_path_and_star_components_are_labeled_with_min_node_id(spark):
    path = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    with StageCheckpointer(spark) as checkpointer:
        roots = collect_tuples(
            find_connected_components(
                create_literal_df(spark, edges, "node bigint, other bigint"),
                checkpointer,
            )
        )
    assert roots == [
        *((node, 0) for node in range(1, 200)),
        *((node, 500) for node in [*range(501, 600), 999]),
    ]


def test_query_matches_brute_force_on_sample_corpus(spark, small):
    assert collect_tuples(near_duplicates(spark, small)) == brute_force(
        get_texts(pq.read_table(f"{small}/documents.parquet")), 4, "0.85"
    )
