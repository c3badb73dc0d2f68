"""Pipeline that turns raw documents into training shards.

Each stage takes the Spark session, the previous stage's output DataFrame, and the source table directory.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tiepoint.llm.corpus import read_corpus, pack_row
from tiepoint.llm.decontamination import to_completion_tasks, drop_leaks
from tiepoint.llm.jaccard import drop_near_duplicates
from tiepoint.llm.language import UNDETERMINED, has_letter, train_language_model
from tiepoint.llm.mixing import assign_cyclic_weights, mix_sources
from tiepoint.llm.queries import SHARDS
from tiepoint.llm.sharding import assign_shards, write_shards
from tiepoint.llm.stages import StageCheckpointer, settled
from tiepoint.session import build_session

MIN_LANGUAGE_SCORE = 0.5


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the ``lang`` labels and keep documents scoring at least ``MIN_LANGUAGE_SCORE``.

    Texts that are null, empty or contain no letters are dropped. If no document has a ``lang``, the rest are kept.
    """
    model = train_language_model(docs)
    if not model.families:
        return docs.filter(has_letter())
    scored_df = model.predict(docs.select(pack_row(docs).alias("row"), "text"))
    return scored_df.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    ).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at Jaccard similarity >= 0.8 over five-word shingles.

    Keeps the first document in each cluster. Exact duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null text are kept."""
    return drop_leaks(
        docs, to_completion_tasks(read_corpus(spark, sf_dir, "benchmark"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match source weights that cycle through 1, 2, 3.

    Each document appears zero to three times. Documents with no words are dropped.
    """
    return mix_sources(docs, assign_cyclic_weights(docs)).whole_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle rows into shards with equal row counts, adding ``shard`` and ``slot``. Duplicates are spread apart."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to Parquet. Empty input produces empty output."""
    docs = read_corpus(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with StageCheckpointer(spark) as checkpointer:
        for _, stage in upstream_stages:
            docs = checkpointer.hold(stage(spark, docs, sf_dir))
        return settled(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line and write one directory per shard."""
    parser = ArgumentParser(description="Turn raw documents into training shards.")
    parser.add_argument("folder", help="holds documents.parquet and benchmark.parquet")
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.folder), args.output)


if __name__ == "__main__":
    main()
