"""Test language identification on held-out texts."""

import random

import pytest
from pyspark.sql.functions import avg, expr

from tests.llm.support import with_conflicting_columns, documents, generate_text
from tests.support import collect_tuples
from tiepoint.llm.corpus import read_corpus, sample_by_hash
from tiepoint.llm.language import train_language_model
from tiepoint.llm.queries import languages

# Synthetic languages. Related languages differ by only two syllables.
SYLLABLES = {
    "da": "sk je ne ter lig hed af øj",
    "no": "sk je ne ter lig het av øj",
    "sv": "sk je ne ter lig het ck ö",
    "es": "ca lo mi ra ta que ción ñ",
    "pt": "ca lo mi ra ta que ção nh",
    "xx": "ка ло ми ра",
}


def corpus(spark, seed: int, docs_per_language: int, num_words: int):
    rng = random.Random(seed)
    langs = [*SYLLABLES] * docs_per_language
    return documents(
        spark,
        [generate_text(rng, num_words, SYLLABLES[lang]) for lang in langs],
        langs=langs,
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        with_conflicting_columns(corpus(spark, 1, 120, 40)), per_language=100
    )


def test_distinguishes_languages_within_a_family(spark, model):
    assert model.families == (("da", "no", "sv"), ("es", "pt"), ("xx",))
    assert len(model.machines) == 3 + 3 + 1
    predictions_df = model.predict(corpus(spark, 2, 50, 25))
    accuracy, confidence = predictions_df.agg(
        avg(expr("int(lang = lang_pred)")), avg("score")
    ).first()
    assert accuracy > 0.98 and 0.8 < confidence <= 1


def test_ambiguous_word_gets_correct_family_with_low_confidence(spark, model):
    ((lang, score),) = collect_tuples(
        model.predict(documents(spark, ["calomira"])), "lang_pred", "score"
    )
    assert lang in ("es", "pt") and score < 0.85


def test_handles_edge_case_texts_and_uses_end_of_long_text(spark, model):
    rng = random.Random(3)
    long_text = f"{generate_text(rng, 2000, SYLLABLES['sv'])} {generate_text(rng, 100_000, SYLLABLES['pt'])}"
    docs = with_conflicting_columns(
        documents(
            spark,
            [None, "", "12 + 3 … ☕", "МИРАКАЛО", "МИРАКАЛО", long_text],
            langs=[None] * 6,
        )
    )
    predictions = collect_tuples(model.predict(docs), "doc_id", "lang_pred", "score")
    assert [lang for _, lang, _ in predictions] == [
        "und",
        "und",
        "und",
        "xx",
        "xx",
        "pt",
    ]
    assert [score for _, _, score in predictions[:3]] == [0, 0, 0] and predictions[3][
        2
    ] == predictions[4][2]


@pytest.mark.parametrize(
    ("langs", "expected"),
    [([None, None], "und"), (["de", None], "de"), (["de", "fr"], "fr")],
)
def test_trains_with_few_or_no_labels(spark, langs, expected):
    docs = documents(spark, ["der Hund", "le chien"], ids=[None, 1], langs=langs)
    assert collect_tuples(
        train_language_model(docs).predict(docs.filter("doc_id = 1")), "lang_pred"
    ) == [(expected,)]


def test_handles_empty_input(spark):
    assert (
        collect_tuples(
            train_language_model(documents(spark, [])).predict(documents(spark, []))
        )
        == []
    )


def test_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    df = spark.range(5003).selectExpr("id", "id < 3 AS rare")
    sample = collect_tuples(sample_by_hash(df, "id", 40, ["rare"]))
    assert [rare for _, rare in sample] == [True] * 3 + [False] * 40
    assert (
        collect_tuples(sample_by_hash(df.repartition(5), "id", 40, ["rare"])) == sample
    )


def test_query_is_accurate_without_held_out_label_leakage(spark, medium, tmp_path):
    docs = read_corpus(spark, medium, "documents")
    predictions_df = languages(spark, medium)
    scored_df = docs.join(predictions_df, "doc_id")
    assert (
        scored_df.filter("held_out").agg(avg(expr("int(lang = lang_pred)"))).first()[0]
        > 0.97
    )
    scored_df.withColumn("lang", expr("if(held_out, 'zz', lang)")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_tuples(languages(spark, str(tmp_path))) == collect_tuples(
        predictions_df
    )
