"""Journal patterns that explain variances: duplicate postings and correction chains."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    isnotnull,
    isnull,
    lit,
    regexp_substr,
    struct,
    when,
)

from tiepoint.ledger.tieout import GRAIN
from tiepoint.operators.chains import resolve_chain_roots
from tiepoint.operators.joins import lookup


def extract_corrected_line_id(memo_column: str = "memo") -> Column:
    """Extract the ID of the corrected journal line from the memo, or return null if there is none."""
    return regexp_substr(memo_column, lit("(?<=corrects )[A-Za-z0-9_]+"))


def find_duplicate_postings(entries: DataFrame) -> DataFrame:
    """Return payable lines that duplicate an earlier line's grain, amount and memo under a different ID."""
    dedup_keys = [*GRAIN, "gl_net_amount", "memo"]
    lines = entries.filter(isnotnull("memo") & (col("gl_net_amount") != 0))
    earliest_line = F.min(struct(isnull("created_at"), "created_at", "je_id"))
    duplicate_groups = (
        lines.groupBy(*dedup_keys)
        .agg(
            earliest_line["je_id"].alias("original_je_id"),
            count("*").alias("group_size"),
        )
        .filter("group_size > 1")
    )
    return (
        lookup(lines, duplicate_groups, dedup_keys, "inner", match_nulls=True)
        .filter(~equal_null("je_id", "original_je_id"))
        .select("je_id", "original_je_id", *GRAIN, "gl_net_amount", "group_size")
    )


def trace_correction_chains(staged_journal: DataFrame) -> DataFrame:
    """Trace each correction to its original line (ROOTED), a missing line (DANGLING) or a cycle (CIRCULAR)."""
    edges = staged_journal.select(
        col("je_id").alias("node"), extract_corrected_line_id().alias("parent")
    )
    chain_state = (
        when(isnull("end"), "CIRCULAR")
        .when(col("end_exists"), "ROOTED")
        .otherwise("DANGLING")
    )
    return resolve_chain_roots(edges).select(
        col("node").alias("je_id"),
        col("parent").alias("corrects_je_id"),
        chain_state.alias("chain_state"),
        col("end").alias("root_je_id"),
        col("depth").cast("int"),
    )
