"""Tests for the corpus pipeline stages, from raw documents to shards."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    with_conflicting_columns,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import collect_tuples
from tiepoint.llm.corpus import TABLE_SCHEMAS, read_corpus
from tiepoint.llm.stages import settled
from tiepoint.operators.frames import create_literal_df


def test_each_stage_transforms_rows_and_preserves_columns(spark, tmp_path):
    rng = random.Random(11)
    benchmark_text = generate_text(rng, 40)
    clean_texts = [
        *(generate_text(rng, 200) for _ in range(59)),
        generate_text(rng, 20_000),
    ]
    texts = [
        *clean_texts,
        f"{generate_text(rng, 150)} {benchmark_text}",
        clean_texts[0],
        apply_random_edits(rng, clean_texts[1], 2),
        clean_texts[2],
        None,
        "",
        "1 2 3",
    ]
    ids = [*range(63), 2, 64, 65, None]
    sources = [*["a", "b", None] * 19, "a", "a", "a", *["b"] * 7]
    create_literal_df(
        spark, [(0, benchmark_text), (1, None)], TABLE_SCHEMAS["benchmark"]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")

    raw_docs = docs = with_conflicting_columns(
        documents(spark, texts, ids, ["en", None] * 33 + ["en"], sources)
    )
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == raw_docs.dtypes
        docs = settled(stage(spark, docs, str(tmp_path)))
        ids_by_stage.append([doc_id for (doc_id,) in collect_tuples(docs, "doc_id")])

    language_filtered, deduplicated, decontaminated, mixed, sharded = ids_by_stage
    assert (language_filtered, deduplicated, decontaminated) == (
        sorted(ids[:64]),
        list(range(61)),
        list(range(60)),
    )
    assert set(mixed) < set(decontaminated) and max(Counter(mixed).values()) == 3
    assert sharded == mixed and docs.columns == [*raw_docs.columns, "shard", "slot"]
    assert all(
        text == texts[doc_id] for doc_id, text in collect_tuples(docs, "doc_id", "text")
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", 0),
        ("near_duplicates", 1),
        ("decontamination", 2),
        ("mixing", 0),
        ("sharding", 2),
    ],
)
def test_each_stage_handles_empty_input_and_all_null_rows(spark, small, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert stage(spark, documents(spark, []), small).count() == 0
    assert (
        stage(
            spark,
            create_literal_df(spark, [[None] * 5] * 2, TABLE_SCHEMAS["documents"]),
            small,
        ).count()
        == kept
    )


def test_language_id_on_unlabelled_corpus_drops_only_texts_without_letters(
    spark, small
):
    docs = documents(spark, ["some words", "1 2 3"], langs=[None, None])
    assert collect_tuples(
        corpus_pipeline.identify_languages(spark, docs, small), "doc_id"
    ) == [(0,)]


def test_sample_corpus_yields_balanced_deduplicated_decontaminated_shards(spark, small):
    shards = corpus_pipeline.run(spark, small)
    sizes = [count for _, count in collect_tuples(shards.groupBy("shard").count())]
    assert len(sizes) == 24 and max(sizes) - min(sizes) <= 1
    texts = dict(collect_tuples(shards, "doc_id", "text"))
    benchmark_texts = [
        text
        for (text,) in collect_tuples(read_corpus(spark, small, "benchmark"), "text")
    ]
    assert len(set(texts.values())) == len(texts) and not any(
        item in text for item in benchmark_texts for text in texts.values()
    )
