"""Tests for URL filtering rules, and for the character n-gram models against a reference implementation."""

import math
import random
import re
from collections import Counter

import pytest

from tests.llm.support import (
    with_conflicting_columns,
    pages,
    generate_text,
    has_native_plan,
)
from tests.support import get_final_plan, collect_tuples
from tiepoint.llm.queries import URL_RULES
from tiepoint.llm.stages import StageCheckpointer
from tiepoint.llm.urls import (
    ALPHABET_SIZE,
    filter_urls,
    compute_ngram_log_ratios,
    create_rules_df,
)
from tiepoint.operators.frames import create_literal_df


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.com/en/a?b/#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://example.com/en/x": ("example.com", "/en/x", "example.com/en/", "block"),
        "http://notexample.com/en/x": ("notexample.com", "/en/x", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://net/fr/\n://com/": ("net", "/fr/\n://com/", "net/fr/", "block"),
        "http://a.net/es/"
        + "é" * 50_000: ("a.net", "/es/" + "é" * 50_000, "net/es/", "block"),
        "http://example.com?/en/": ("example.com", "", None),
        "http://É.com:80/": ("É.com:80", "/", None),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages_df = pages(spark, urls=list(cases))
    classified_df = filter_urls(
        with_conflicting_columns(pages_df.union(pages_df)),
        create_rules_df(spark, URL_RULES),
    )
    rows = collect_tuples(classified_df)
    assert rows[::2] == rows[1::2] and has_native_plan(classified_df)
    for row, expected in zip(rows[::2], cases.values(), strict=True):
        assert (
            row[1 : len(expected) + 1] == expected
            and row[4] in ("allow", "block")
            and 0 <= row[6] <= 1
        )


def test_unmatched_urls_are_classified_by_similarity_to_matched_urls(spark):
    rng = random.Random(7)
    vocabularies = {
        "allow": "news art sci doc wiki ence",
        "block": "win bet 777 xxx pill cash",
    }

    def generate_urls(domain: str, verdict: str, count: int) -> list[str]:
        return [
            f"http://{generate_text(rng, 1, vocabularies[verdict])}.{domain}/{generate_text(rng, 1, vocabularies[verdict])}"
            for _ in range(count)
        ]

    matched_urls = generate_urls("good.example", "allow", 300) + generate_urls(
        "bad.example", "block", 100
    )
    rules = create_rules_df(
        spark, [("allow", "good.example", "/"), ("block", "bad.example", "/")]
    )
    classified_df = filter_urls(
        pages(
            spark,
            urls=generate_urls("test", "allow", 50)
            + generate_urls("test", "block", 50)
            + matched_urls,
        ),
        rules,
    )
    assert [
        verdict
        for _, verdict in collect_tuples(
            classified_df.filter("rule IS NULL"), "page_id", "verdict"
        )
    ] == ["allow"] * 50 + ["block"] * 50


def test_ngram_models_use_witten_bell_interpolation(spark):
    rng = random.Random(5)
    class_counts = [
        Counter("".join(rng.choices(letters, k=3)) for _ in range(60))
        for letters in ("abc", "bcdé")
    ]
    ngrams = sorted({*class_counts[0], *class_counts[1], "zzz", "abz"})

    def compute_probability(counts: Counter, ngram: str) -> float:
        probability = 1 / ALPHABET_SIZE
        for start in (2, 1, 0):
            next_char_counts = Counter(
                other[2]
                for other in counts.elements()
                if other[start:2] == ngram[start:2]
            )
            if next_char_counts.total() >= 4:
                probability = (
                    next_char_counts[ngram[2]] + len(next_char_counts) * probability
                ) / (next_char_counts.total() + len(next_char_counts))
        return probability

    counts_df = create_literal_df(
        spark,
        [(ngram, class_counts[0][ngram], class_counts[1][ngram]) for ngram in ngrams],
        "gram string, allow long, block long",
    )
    expected = {
        ngram: math.log(
            compute_probability(class_counts[1], ngram)
            / compute_probability(class_counts[0], ngram)
        )
        for ngram in ngrams
    }
    assert dict(
        collect_tuples(compute_ngram_log_ratios(counts_df, order=2, min_context=4))
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("rules", "first"),
    [([], "allow"), ([("allow", "test", "/a"), ("block", "test", "/a")], "block")],
)
def test_unmatched_urls_are_allowed_without_examples_of_both_classes(
    spark, rules, first
):
    classified_df = filter_urls(
        pages(spark, urls=["http://test/a", "http://test/b"]),
        create_rules_df(spark, rules),
    )
    assert collect_tuples(classified_df, "page_id", "verdict", "block_probability") == [
        (0, first, None),
        (1, "allow", None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_tuples(filter_urls(pages(spark), create_rules_df(spark, URL_RULES)))
        == []
    )


def test_only_rules_are_broadcast(spark, monkeypatch):
    plans, original_hold = [], StageCheckpointer.hold
    monkeypatch.setattr(
        StageCheckpointer,
        "hold",
        lambda checkpointer, df: plans.append(get_final_plan(df))
        or original_hold(checkpointer, df),
    )
    urls = [
        f"http://{subdomain}example.com/en/{index}"
        for index in range(100)
        for subdomain in ("", "www.")
    ]
    plans.append(
        get_final_plan(
            filter_urls(pages(spark, urls=urls), create_rules_df(spark, URL_RULES))
        )
    )
    assert set(
        re.findall(r"BroadcastHashJoin \[(?:coalesce\()?([a-z_]+)", "".join(plans))
    ) == {"domain"}
