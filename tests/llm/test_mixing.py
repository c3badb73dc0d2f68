"""Tests for source mixing: target sizes, interleaved scheduling and block packing."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns, documents, has_native_plan
from tests.support import collect_tuples
from tiepoint.llm.mixing import (
    assign_cyclic_weights,
    find_golden_ratio_step,
    mix_sources,
    build_source_schedule,
    compute_source_targets,
)
from tiepoint.llm.queries import source_mix
from tiepoint.operators.frames import create_literal_df

WEIGHTS_SCHEMA = "source string, weight int"


def compute_capped_allocations(sizes: list[int], weights: list[int]) -> list[float]:
    capped = set()
    while True:
        remaining = sum(sizes) - sum(3 * sizes[index] for index in capped)
        scale = remaining / sum(
            weight for index, weight in enumerate(weights) if index not in capped
        )
        over_cap = {
            index
            for index, weight in enumerate(weights)
            if scale * weight > 3 * sizes[index]
        }
        if over_cap <= capped:
            return [
                3 * sizes[index] if index in capped else scale * weight
                for index, weight in enumerate(weights)
            ]
        capped |= over_cap


@pytest.mark.parametrize("seed", range(3))
def test_excess_over_source_cap_is_redistributed_by_weight(spark, seed):
    rng = random.Random(seed)
    sizes = [0, *(int(10 ** rng.uniform(0, 4)) for _ in range(14))]
    weights = [1, 2, 3] * 5
    sources = create_literal_df(
        spark,
        list(zip(range(15), sizes, weights, strict=True)),
        "source int, source_size long, weight int",
    )
    assert [
        target
        for _, target in collect_tuples(
            compute_source_targets(sources, 1.0, 3), "source", "target"
        )
    ] == pytest.approx(compute_capped_allocations(sizes, weights))


def test_every_schedule_prefix_preserves_source_proportions(spark):
    block_counts = {None: 3000, "a": 1, "b": 0, "c": 1700, "d": 300}
    schedule = collect_tuples(
        build_source_schedule(
            create_literal_df(
                spark, list(block_counts.items()), "source string, blocks long"
            )
        )
    )
    assert [slot for slot, _, _ in schedule] == list(range(5001))
    for source, count in block_counts.items():
        assert [
            block_index for _, name, block_index in schedule if name == source
        ] == list(range(count))
        cumulative_counts = np.cumsum([name == source for _, name, _ in schedule])
        assert np.abs(cumulative_counts - np.arange(1, 5002) * count / 5001).max() < 5


@pytest.mark.parametrize("points", [0, 1, 2, 6, 30_030, 10**13])
def test_golden_ratio_step_is_coprime_with_point_count(points):
    assert math.gcd(find_golden_ratio_step(points), points) == 1


def test_packs_fixed_size_blocks_without_reusing_words_within_an_epoch(spark):
    rng = random.Random(10)
    sizes = [*(rng.randint(0, 40) for _ in range(150)), 3000, 4]
    sources = [*rng.choices(["hot", "hot", "B", "é", None], k=150), "hot", "tiny"]
    docs = with_conflicting_columns(
        documents(spark, ["w " * size or None for size in sizes], sources=sources)
    )
    assert collect_tuples(assign_cyclic_weights(docs)) == [
        (None, 2),
        ("B", 1),
        ("hot", 2),
        ("tiny", 3),
        ("é", 1),
    ]
    mix = mix_sources(docs, assign_cyclic_weights(docs), block_words=16)
    pieces = mix.pieces.collect()
    usage = mix.usage().collect()
    assert has_native_plan(mix.usage())

    position_counts = Counter(
        (piece.slot, piece.slot_offset + offset)
        for piece in pieces
        for offset in range(piece.n_words)
    )
    usage_counts = Counter(
        (piece.doc_id, piece.epoch, piece.first_word + offset)
        for piece in pieces
        for offset in range(piece.n_words)
    )
    assert set(position_counts.values()) == set(usage_counts.values()) == {1}
    assert all(
        epoch < 3 and 0 <= word_index < sizes[doc_id]
        for doc_id, epoch, word_index in usage_counts
    )
    block_sizes = Counter(slot for slot, _ in position_counts)
    assert (
        sorted(block_sizes) == list(range(len(block_sizes)))
        and max(block_sizes.values()) == 16
        and sum(size < 16 for size in block_sizes.values()) <= 5
    )
    for source, target in {(row.source, row.target) for row in usage}:
        assert (
            abs(sum(row.taken for row in usage if row.source == source) - target) <= 0.5
        )

    repartitioned_mix = mix_sources(
        docs.repartition(5), assign_cyclic_weights(docs), block_words=16
    )
    assert collect_tuples(repartitioned_mix.pieces.drop("row")) == collect_tuples(
        mix.pieces.drop("row")
    )


def test_whole_documents_are_upsampled_or_dropped(spark):
    texts = ["a b", "a b", "c d", "", "e " * 12]
    sources = ["small"] * 4 + ["unweighted"]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[1, 1, None, 2, 3], sources=sources)
    )
    mixed_df = mix_sources(
        docs, create_literal_df(spark, [("small", 1)], WEIGHTS_SCHEMA)
    ).whole_documents(docs)
    assert mixed_df.columns == docs.columns
    assert (
        collect_tuples(mixed_df, "doc_id", "text")
        == [(None, "c d")] * 3 + [(1, "a b")] * 6
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_corpus_without_words_has_zero_usage(spark, texts):
    docs = documents(spark, texts)
    assert collect_tuples(
        mix_sources(docs, assign_cyclic_weights(docs)).usage(), "target", "taken"
    ) == [(0, 0)] * len(texts)


def test_query_meets_all_targets_on_sample_corpus(spark, small):
    usage = source_mix(spark, small)
    assert usage.filter("taken > 3 * size").isEmpty()
    assert all(
        abs(taken - target) <= 0.5
        for _, target, taken in collect_tuples(
            usage.groupBy("source", "target").sum("taken")
        )
    )
