"""Tests for text quality metrics and host-level filtering."""

import random

import numpy as np
import pytest

from tests.llm.support import (
    with_conflicting_columns,
    documents,
    generate_text,
    has_native_plan,
)
from tests.support import collect_tuples
from tiepoint.llm.quality import (
    fit_beta_prior,
    assess_quality_by_host,
    compute_text_metrics,
)
from tiepoint.operators.frames import create_literal_df

COUNTS_SCHEMA = "documents bigint, failures bigint"


def test_metrics_match_hand_computed_values(spark):
    texts = [
        None,
        " \n\n",
        "a b c x a b c",
        "a a a a",
        "é\U0001f600 <b>\n \n \né\U0001f600 <b>\né\U0001f600 <b> ",
        "w " * 50_000,
    ]
    quality_df = assess_quality_by_host(
        with_conflicting_columns(documents(spark, texts))
    )
    assert collect_tuples(
        quality_df,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "kept",
    ) == [
        (0, 0, 0, 0, 0, 0, False),
        (1, 0, 0, 0, 0, 0, False),
        (2, 7, 7, 0, 0, 6, False),
        (3, 4, 4, 0, 0, 4, False),
        (4, 6, 15, 6, 1, 6, False),
        (5, 50_000, 50_000, 0, 0, 50_000, False),
    ]


def test_quality_thresholds_are_inclusive(spark):
    def make_text(n_unique: int, n_repeated: int) -> str:
        return " ".join([*map(str, range(n_unique)), *["again"] * n_repeated])

    quality_df = assess_quality_by_host(
        documents(
            spark,
            [make_text(49, 0), make_text(50, 0), make_text(25, 25), make_text(25, 26)],
        )
    )
    assert [
        failed for _, failed in collect_tuples(quality_df, "doc_id", "base_failed")
    ] == [True, False, False, True]


def test_passing_pages_are_dropped_for_spam_host_but_kept_for_small_sample_host(spark):
    rng = random.Random(3)
    hosts = {"spam": (10, 40), "unlucky": (1, 2), None: (5, 0)} | {
        f"site{index}": (45, 5) for index in range(8)
    }
    rows = [
        (host, generate_text(rng, n_words))
        for host, (n_passing, n_failing) in hosts.items()
        for n_words in [60] * n_passing + [5] * n_failing
    ]
    docs = documents(
        spark,
        [text for _, text in rows],
        ids=[None] * len(rows),
        sources=[host for host, _ in rows],
    )
    retained_counts = dict(
        collect_tuples(
            assess_quality_by_host(docs).filter("kept").groupBy("host").count()
        )
    )
    assert retained_counts == {
        host: n_passing for host, (n_passing, _) in hosts.items() if host != "spam"
    }


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 4000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    hosts = create_literal_df(
        spark, list(zip(sizes.tolist(), failures.tolist(), strict=True)), COUNTS_SCHEMA
    )
    assert fit_beta_prior(hosts) == pytest.approx((2, 8), rel=0.1)


@pytest.mark.parametrize(
    "tallies", [[(10, 3)], [(1, 0), (1, 1)], [(5, 0), (7, 0)], [(5, 5)]]
)
def test_hosts_without_overdispersion_are_pooled(spark, tallies):
    assert sum(fit_beta_prior(create_literal_df(spark, tallies, COUNTS_SCHEMA))) == 1000


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(assess_quality_by_host(documents(spark, []))) == []


def test_text_metrics_use_no_python_udfs(spark):
    texts = spark.range(3).selectExpr("string(id) AS text")
    assert has_native_plan(texts.select(compute_text_metrics(texts.text)))
