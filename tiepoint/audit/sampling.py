"""Monetary unit sampling: every cent has equal selection probability, so large events are sampled more often."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, left, lit

from tiepoint.functions.money import TOTAL_TYPE, total
from tiepoint.operators.joins import lookup
from tiepoint.sources.scratch import materialize


def sample_monetary_units(
    fact: DataFrame, sample_size: int = 60, prefix_length: int = 3
) -> DataFrame:
    """Select the events that contain any of ``sample_size`` evenly spaced monetary units per currency.

    Absolute amounts are accumulated in hashed key order, which is arbitrary but deterministic. To avoid a
    full sort per currency, events are evenly bucketed by the first ``prefix_length`` characters of the key.
    Bucket totals identify which buckets contain a sampled unit, and only those are shuffled and sorted.

    ``hit_count`` is the number of sampled units an event contains.
    """
    eligible = fact.filter(isnotnull("currency") & (col("signed_net_amount") != 0))
    population = materialize(
        eligible.select(
            "currency", "settlement_event_key", "event_id", "signed_net_amount"
        )
    )
    population = population.withColumns(
        {
            "slice": left("settlement_event_key", lit(prefix_length)),
            "size": F.abs("signed_net_amount"),
        }
    )

    def count_hits(end: str, size: str) -> Column:
        """Count the sampled units in the interval of length ``size`` ending at ``end``."""
        hits_template = (
            f"((2 * {sample_size} * ({{}}) + book_value) DIV (2 * book_value))"
        )
        return expr(
            f"{hits_template.format(end)} - {hits_template.format(f'{end} - {size}')}"
        )

    currency_window = Window.partitionBy("currency")
    sampled_buckets = (
        population.groupBy("currency", "slice")
        .agg(total("size").alias("slice_size"))
        .withColumns(
            {
                "slice_end": F.sum("slice_size").over(currency_window.orderBy("slice")),
                "book_value": F.sum("slice_size").over(currency_window),
            }
        )
        .filter(count_hits("slice_end", "slice_size") > 0)
    )
    bucket_window = Window.partitionBy("currency", "slice").orderBy(
        "settlement_event_key", "event_id"
    )
    cumulative_amount = (
        col("slice_end") - col("slice_size") + F.sum("size").over(bucket_window)
    )
    return (
        lookup(population, materialize(sampled_buckets), ["currency", "slice"], "inner")
        .withColumn("cumulative_amount", cumulative_amount.cast(TOTAL_TYPE))
        .withColumn("hit_count", count_hits("cumulative_amount", "size"))
        .filter("hit_count > 0")
        .select(
            "currency",
            "event_id",
            "signed_net_amount",
            "cumulative_amount",
            "hit_count",
        )
    )
