"""Tests that the skew-resistant operators match their naive, single-window equivalents."""

import random
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, row_number, when

from tests.support import get_final_plan, collect_tuples
from tiepoint.ledger.staging import (
    JOURNAL_PRECEDENCE,
    STANDARDIZERS,
    PRECEDENCE_BY_FEED,
    standardize_journal,
)
from tiepoint.operators.chains import resolve_chain_roots
from tiepoint.operators.frames import create_literal_df
from tiepoint.operators.intervals import lookup_valid_at
from tiepoint.operators.joins import lookup, pick
from tiepoint.operators.sequences import (
    with_next,
    with_position,
    with_previous,
    with_running_totals,
)
from tiepoint.sources.raw import read_table


def stamps(spark, seed: int, count: int):
    """Generate distinct timestamps per key, microseconds to years apart, with about half skewed to key 0."""
    rng = random.Random(seed)
    rows = {
        (rng.choice([0, rng.randrange(9)]), rng.randrange(10 ** rng.randrange(1, 15)))
        for _ in range(count)
    }
    return create_literal_df(spark, sorted(rows), "key int, offset bigint").selectExpr(
        "key",
        "offset",
        "TIMESTAMP_NTZ '1969-12-31 23:59:59' + make_dt_interval(0, 0, 0, offset * 0.000001) AS at",
    )


def test_sequence_operators_match_lag_lead_and_row_number(spark):
    df = stamps(spark, 1, 800)
    value = when(col("offset") % 3 > 0, col("offset"))
    window = Window.partitionBy("key").orderBy("at")
    expected = df.select(
        "*", *(f.over(window) for f in (lag(value), lead(value), row_number()))
    )
    actual = with_next(
        with_previous(df, "key", "at", value, "previous"), "key", "at", value, "next"
    )
    assert collect_tuples(
        with_position(actual, ["key"], col("at").cast("date"), ["at"], "position")
    ) == collect_tuples(expected)


def test_running_totals_over_sampled_ranges(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = stamps(spark, 5, 500)
    expected = df.selectExpr("*", "sum(offset) OVER (PARTITION BY key ORDER BY at)")
    assert collect_tuples(
        with_running_totals(df, ["key"], None, ["at"], total=col("offset"))
    ) == collect_tuples(expected)


def test_lookup_valid_at_matches_range_join(spark):
    starts_df = stamps(spark, 2, 400)
    ranges_df = starts_df.filter("key < 8").select(
        "key",
        col("at").alias("valid_from"),
        expr("lead(at) OVER (PARTITION BY key ORDER BY at) AS valid_to"),
    )
    nulls_df = spark.sql("VALUES (NULL, 0, TIMESTAMP_NTZ '1971-01-01'), (0, 0, NULL)")
    df = stamps(spark, 3, 800).union(starts_df).union(nulls_df)
    expected = spark.sql(
        """SELECT r.key, at, valid_from FROM {rows} r LEFT JOIN {ranges} v
        ON r.key = v.key AND at >= valid_from AND (at < valid_to OR valid_to IS NULL)""",
        rows=df,
        ranges=ranges_df,
    )
    assert collect_tuples(
        lookup_valid_at(df, ranges_df, "key", "at", "r"), "key", "at", "r.valid_from"
    ) == collect_tuples(expected)


def test_resolve_chain_roots_matches_iterative_traversal(spark):
    rng = random.Random(4)
    parents = {node: rng.randrange(310) for node in range(300)} | {
        node: node + 1 for node in range(1000, 1130)
    }
    parents |= {2000: 2000, 2001: 2002, 2002: 2001, 2003: 2001}
    roots = dict.fromkeys([300, 301, 302, 303, 1130])

    def find_root(node):
        visited = set()
        while node in parents and node not in visited:
            visited.add(node)
            node = parents[node]
        return (
            (None, None, None)
            if node in visited
            else (node, node in roots, len(visited))
        )

    resolved_df = resolve_chain_roots(
        create_literal_df(
            spark, list((parents | roots).items()), "node int, parent int"
        )
    )
    assert collect_tuples(resolved_df) == [
        (node, parent, *find_root(node)) for node, parent in sorted(parents.items())
    ]


@pytest.mark.parametrize(("limit", "is_broadcast"), [(1_000, False), (100_000, True)])
def test_pick_broadcasts_keys_only_within_size_limit(
    spark, configure, limit, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    history_df = spark.range(2000).selectExpr("nullif(id DIV 2, 0) AS key")
    keys_df = history_df.filter("key IS NULL OR key % 7 = 0")
    matched_df = pick(history_df, keys_df, limit)
    assert collect_tuples(matched_df) == collect_tuples(keys_df)
    assert ("Broadcast" in get_final_plan(matched_df)) == is_broadcast
    assert pick(history_df, history_df.filter("key < 0"), limit).isEmpty()


def test_lookup_matches_null_keys_only_when_enabled(spark):
    df = spark.sql("VALUES (1), (NULL) AS t(k)")
    lookup_df = spark.sql("VALUES (1, 'a'), (NULL, 'b') AS t(k, v)")
    assert collect_tuples(lookup(df, lookup_df, ["k"])) == [(None, None), (1, "a")]
    assert collect_tuples(lookup(df, lookup_df, ["k"], match_nulls=True)) == [
        (None, "b"),
        (1, "a"),
    ]


def test_lookup_triggers_skew_join_when_plain_join_does_not(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        }
    )
    df = spark.range(0, 150_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 1)) AS k", "xxhash64(id) AS payload"
    )
    lookup_df = (
        spark.range(50_000).selectExpr("nullif(id, 1) AS k").groupBy("k").count()
    )

    def get_aggregation_plan(joined_df) -> str:
        return get_final_plan(
            joined_df.groupBy("k").agg(F.max("payload"), F.sum("count"))
        )

    assert "skew=true" not in get_aggregation_plan(df.join(lookup_df, "k", "left"))
    assert "skew=true" in get_aggregation_plan(lookup(df, lookup_df, ["k"]))


@pytest.mark.parametrize("feed", PRECEDENCE_BY_FEED)
def test_streaming_and_batch_deduplication_select_same_version(spark, hostile, feed):
    precedence = PRECEDENCE_BY_FEED[feed]
    versions_df = STANDARDIZERS[feed](read_table(spark, hostile, feed))
    min_rank_df = versions_df.groupBy(precedence.key).agg(
        F.min(precedence.ranked_version()).alias("v")
    )
    columns = (precedence.key, *precedence.columns)
    assert collect_tuples(
        min_rank_df.select(precedence.key, "v.*"), *columns
    ) == collect_tuples(precedence.latest(versions_df), *columns)


def test_timeline_matches_plain_window(spark, hostile):
    versions_df = standardize_journal(
        read_table(spark, hostile, "journal_entries")
    ).drop("landed_at")
    deduplicated_df = JOURNAL_PRECEDENCE.latest(
        versions_df.filter("created_at IS NOT NULL"), "created_at"
    )
    expected = deduplicated_df.selectExpr(
        "*", "lag(memo) OVER (PARTITION BY je_id ORDER BY created_at)"
    )
    assert collect_tuples(
        JOURNAL_PRECEDENCE.timeline(versions_df, col("memo"))
    ) == collect_tuples(expected)


@pytest.mark.parametrize("since", [None, date(2025, 4, 15), date(2025, 4, 29)])
def test_candidate_versions_give_same_latest_records_as_full_log(spark, hostile, since):
    versions_df = standardize_journal(
        read_table(spark, hostile, "journal_entries")
    ).drop("landed_at")
    predicate = expr("posting_date >= '2025-04-15'")
    candidates_df = JOURNAL_PRECEDENCE.contenders(versions_df, predicate, since)
    assert candidates_df.count() < versions_df.count()
    assert collect_tuples(
        JOURNAL_PRECEDENCE.latest(candidates_df).filter(predicate)
    ) == collect_tuples(JOURNAL_PRECEDENCE.latest(versions_df).filter(predicate))
