"""Tests for pruning rows by key with a Bloom filter before a shuffle."""

from tests.support import collect_tuples, work_done
from tiepoint.operators import joins, sieve
from tiepoint.operators.sieve import BloomFilter


def test_bloom_filter_splits_rows_without_false_negatives(spark):
    df = spark.range(5000).selectExpr("id", "string(nullif(id, 0)) AS key")
    for members_df in (df.filter("id % 10 = 0"), df.limit(0)):
        bloom_filter = BloomFilter.of(members_df.select("key"))
        positives = collect_tuples(bloom_filter.suspects(df))
        negatives = collect_tuples(bloom_filter.cleared(df))
        assert sorted(positives + negatives) == collect_tuples(df)
        assert (
            set(collect_tuples(members_df)) <= set(positives)
            and len(positives) < members_df.count() + 100
        )


def test_pick_avoids_shuffling_history_when_keys_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "KEY_OVERHEAD_BYTES", joins.MAX_BROADCAST_BYTES)
    history_df = spark.range(50_000).selectExpr("nullif(id, 0) AS key")
    keys_df = history_df.filter("key IS NULL OR key % 100 = 0")
    with work_done(spark) as metrics:
        matched_rows = collect_tuples(joins.pick(history_df, keys_df))
    assert matched_rows == collect_tuples(keys_df) and metrics["shuffled"] < 3000

    monkeypatch.setattr(sieve, "MAX_SIEVE_BYTES", sieve.BLOCK_BYTES)
    assert collect_tuples(joins.pick(history_df, keys_df)) == matched_rows
