"""Queries that run each corpus operator with its production parameters on a full table in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length, make_valid_utf8, sha2, size

from tiepoint.llm.corpus import null_to_empty, read_corpus
from tiepoint.llm.decontamination import to_completion_tasks, find_leaks
from tiepoint.llm.extraction import extract_text, label_from_markup, train_extractor
from tiepoint.llm.jaccard import cluster_near_duplicates
from tiepoint.llm.language import train_language_model
from tiepoint.llm.lines import remove_similar_lines
from tiepoint.llm.mixing import assign_cyclic_weights, mix_sources
from tiepoint.llm.quality import assess_quality_by_host
from tiepoint.llm.substrings import remove_repeated_substrings
from tiepoint.llm.urls import ALLOW, BLOCK, filter_urls, create_rules_df

SHARDS = 24

# Verdict, host and path prefix.
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes, returning per-document counts and a digest of the remainder.

    ``text`` holds the remainder, with U+FFFD replacing any partial character left at the edge of a removed span.
    ``n_shared_words`` counts the words in passages of over 50 words that also occur in another document, whether or
    not they were removed.
    """
    return remove_repeated_substrings(
        read_corpus(spark, folder, "documents"), min_length=400, passage_words=51
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        make_valid_utf8(col("kept").cast("string")).alias("text"),
        expr(
            "aggregate(passages, 0L, (total, run) -> total + run.stop - run.start) AS n_shared_words"
        ),
    )


def similar_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines whose word set has a Jaccard similarity of at least 0.8 with an earlier line."""
    return remove_similar_lines(read_corpus(spark, folder, "documents"), similarity=0.8)


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each page using a model trained on labels derived from page markup."""
    pages = read_corpus(spark, folder, "pages")
    return extract_text(pages, train_extractor(label_from_markup(pages)))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` of training to measure accuracy."""
    docs = read_corpus(spark, folder, "documents")
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
    predictions = train_language_model(docs.filter(~is_held_out)).predict(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document for benchmark contamination and identify the matching items."""
    benchmark_items = to_completion_tasks(read_corpus(spark, folder, "benchmark"))
    return find_leaks(read_corpus(spark, folder, "documents"), benchmark_items)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents by linking pairs whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    return cluster_near_duplicates(
        read_corpus(spark, folder, "documents"), shingle_words=4, similarity=0.85
    )


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and ``kept`` flag, using its source as the host."""
    return assess_quality_by_host(read_corpus(spark, folder, "documents"), "source")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked using :data:`URL_RULES`, falling back to models trained from them."""
    return filter_urls(
        read_corpus(spark, folder, "pages"), create_rules_df(spark, URL_RULES)
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled per document, with cyclic source weights 1, 2, 3 and at most three epochs."""
    docs = read_corpus(spark, folder, "documents")
    usage = mix_sources(docs, assign_cyclic_weights(docs)).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")
