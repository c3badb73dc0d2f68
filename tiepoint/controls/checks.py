"""Define and evaluate data quality checks."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum, auto
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tiepoint.operators.frames import create_literal_df, union_by_name
from tiepoint.operators.sieve import BloomFilter
from tiepoint.sources.scratch import ScratchDirectory

PASS, WARN, ERROR = "pass", "warn", "error"
WHOLE_ROW = "*"

# Row-level checks share this ID and emit a single finding per row, listing the check numbers that the row fails.
_ROW_CHECKS_ID = -1

_DECLARED_SCHEMA = (
    "relation_name string, check_no int, declared struct<check_name string, column_name string, severity string>, "
    "checked_rows bigint, found bigint"
)


class FailureCountMode(StrEnum):
    """How a check's findings are aggregated into a failure count."""

    ROWS = auto()
    DISTINCT_VALUES = auto()
    REPEATED_VALUES = auto()
    EXCESS_SHARE = auto()


@dataclass(frozen=True)
class Check:
    """A data quality check definition.

    Attributes:
        finding: SQL expression returning the string to count for a row, or null to skip the row.
        max_pct: For :attr:`FailureCountMode.EXCESS_SHARE`, the maximum percentage of rows that may have a finding.
    """

    name: str
    column: str
    finding: str
    tally: FailureCountMode
    severity: str = ERROR
    max_pct: float | None = None

    @property
    def counts_rows(self) -> bool:
        """Whether this is a row-level check, whose findings can be counted without grouping by value."""
        return self.tally in (FailureCountMode.ROWS, FailureCountMode.EXCESS_SHARE)


class _Finding(NamedTuple):
    """A per-row SQL expression and the number of occurrences ``allowed`` for each of its values."""

    check_no: int
    allowed: int
    sql: str


def not_null(column: str) -> Check:
    """Build a check that counts one failure per row where ``column`` is null."""
    return Check(
        "not_null", column, _flag_sql(f"`{column}` IS NULL"), FailureCountMode.ROWS
    )


def unique(column: str) -> Check:
    """Build a check that counts one failure per duplicated non-null value."""
    return Check(
        "unique",
        column,
        f"CAST(`{column}` AS STRING)",
        FailureCountMode.REPEATED_VALUES,
    )


def accepted_values(column: str, values: Sequence[str]) -> Check:
    """Build a check that counts one failure per distinct non-null value not in ``values``."""
    values_sql = ", ".join(map(_quote_sql_string, values))
    finding_sql = f"if(`{column}` IN ({values_sql}), NULL, CAST(`{column}` AS STRING))"
    return Check(
        "accepted_values", column, finding_sql, FailureCountMode.DISTINCT_VALUES
    )


def unique_combination(columns: Sequence[str]) -> Check:
    """Build a check that counts one failure per duplicated composite key, treating nulls as equal."""
    casts_sql = ", ".join(f"CAST(`{column}` AS STRING)" for column in columns)
    return Check(
        "unique_combination",
        WHOLE_ROW,
        f"to_json(array({casts_sql}))",
        FailureCountMode.REPEATED_VALUES,
    )


def fail_if(name: str, condition: str, severity: str = ERROR) -> Check:
    """Build a check that counts one failure per row matching the SQL ``condition``."""
    return Check(name, WHOLE_ROW, _flag_sql(condition), FailureCountMode.ROWS, severity)


def fail_above_pct(
    name: str, condition: str, max_pct: float, severity: str = ERROR
) -> Check:
    """Build a check that counts one failure if more than ``max_pct`` percent of rows match the SQL ``condition``."""
    return Check(
        name,
        WHOLE_ROW,
        _flag_sql(condition),
        FailureCountMode.EXCESS_SHARE,
        severity,
        max_pct,
    )


def evaluate_checks(
    relations: Mapping[str, DataFrame],
    checks: Mapping[str, Sequence[Check]],
    scratch: ScratchDirectory | None = None,
) -> DataFrame:
    """Return one row per check on ``relations``, with its checked row count, failure count and status.

    Each relation is scanned once. Each row emits its keys, its invalid codes and a list of failed row-level checks.
    Map-side aggregation reduces frequent values, such as the empty list, to one row per partition before the shuffle.

    Pass ``scratch`` for relations that have long keys and are cheap to rescan. Key hashes are then counted
    first, and only candidate duplicates are shuffled and counted as strings.
    """
    findings = {name: _build_findings(checks[name]) for name in relations}
    findings_df = union_by_name(
        _extract_finding_values(name, df, findings[name])
        for name, df in relations.items()
    )
    key_findings = {
        name: [finding for finding in findings[name] if finding.allowed]
        for name in relations
    }
    if scratch is not None and any(key_findings.values()):
        keys_df = union_by_name(
            _extract_finding_values(name, df, key_findings[name])
            for name, df in relations.items()
            if key_findings[name]
        )
        findings_df = BloomFilter.of_repeats(keys_df.drop("allowed"), scratch).suspects(
            findings_df, also=col("allowed") == 0
        )
    occurrences_df = (
        findings_df.groupBy("relation_name", "check_no", "allowed", "finding")
        .count()
        .filter("count > allowed")
    )
    applicable_checks = {name: checks[name] for name in relations}
    return _build_check_results(
        _count_rows(occurrences_df, max(map(len, applicable_checks.values()))),
        applicable_checks,
    )


def find_violations(df: DataFrame, check: Check) -> DataFrame:
    """Return the failing rows for a row-level check, or otherwise the failing values with their counts."""
    finding = expr(check.finding)
    candidates_df = df.filter(finding.isNotNull())
    if check.counts_rows:
        return candidates_df
    value_counts_df = candidates_df.groupBy(finding.alias("value")).agg(
        count("*").alias("row_count")
    )
    return (
        value_counts_df.filter("row_count > 1")
        if check.tally is FailureCountMode.REPEATED_VALUES
        else value_counts_df
    )


def find_failing_records(
    df: DataFrame, key_col: str, checks: Sequence[Check]
) -> DataFrame:
    """Return the records that fail any of ``checks``, identified by ``key_col``, with their invalid values.

    Duplicate values span multiple records, so they are reported with a null record ID. Percentage threshold
    checks are skipped because they apply to the relation as a whole.
    """
    check_structs = (
        struct(
            lit(check.name).alias("check_name"),
            lit(check.column).alias("column_name"),
            lit(check.tally.value).alias("tally"),
            expr(check.finding).alias("finding"),
        )
        for check in checks
        if check.tally is not FailureCountMode.EXCESS_SHARE
    )
    is_per_record = col("tally") != FailureCountMode.REPEATED_VALUES.value
    record_id = when(is_per_record, col("record_id")).alias("record_id")
    bad_value = when(col("tally") != FailureCountMode.ROWS.value, col("finding")).alias(
        "bad_value"
    )
    return (
        df.select(col(key_col).alias("record_id"), inline(array(*check_structs)))
        .filter(isnotnull("finding"))
        .groupBy("check_name", "column_name", "tally", record_id, bad_value)
        .agg(count("*").alias("row_count"))
        .filter(is_per_record | (col("row_count") > 1))
        .drop("tally")
    )


def summarize_results(results_df: DataFrame) -> DataFrame:
    """Aggregate the results of :func:`evaluate_checks` by relation, reporting the most severe status."""
    summary_df = results_df.groupBy("relation_name").agg(
        count("*").alias("check_count"),
        *(
            count_if(col("status") == status).alias(f"{status}_count")
            for status in (PASS, WARN, ERROR)
        ),
        F.sum("failures").alias("failures"),
    )
    worst_status = (
        when(col("error_count") > 0, ERROR)
        .when(col("warn_count") > 0, WARN)
        .otherwise(PASS)
    )
    return summary_df.withColumn("status", worst_status)


def _flag_sql(condition: str) -> str:
    return f"if({condition}, '', NULL)"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_findings(checks: Sequence[Check]) -> list[_Finding]:
    """Build one combined finding expression for the row-level checks and one for each remaining check."""
    row_check_exprs = [
        f"nvl2({check.finding}, '{check_no}', NULL)"
        for check_no, check in enumerate(checks)
        if check.counts_rows
    ]
    value_findings = [
        _Finding(
            check_no,
            int(check.tally is FailureCountMode.REPEATED_VALUES),
            check.finding,
        )
        for check_no, check in enumerate(checks)
        if not check.counts_rows
    ]
    return [
        _Finding(
            _ROW_CHECKS_ID, 0, f"concat_ws(',', {', '.join(row_check_exprs) or 'NULL'})"
        ),
        *value_findings,
    ]


def _extract_finding_values(
    relation_name: str, df: DataFrame, findings: Sequence[_Finding]
) -> DataFrame:
    """Evaluate ``findings`` on each row and return the non-null values with their ``allowed`` occurrence counts."""
    projections = [
        (f"{check_no} AS check_no", f"{allowed} AS allowed", f"{sql} AS finding")
        for check_no, allowed, sql in findings
    ]
    structs_sql = ", ".join(f"struct({', '.join(fields)})" for fields in projections)
    select_exprs = (
        projections[0] if len(projections) == 1 else [f"inline(array({structs_sql}))"]
    )
    return df.selectExpr(
        f"{_quote_sql_string(relation_name)} AS relation_name", *select_exprs
    ).filter(isnotnull("finding"))


def _count_rows(occurrences_df: DataFrame, check_count: int) -> DataFrame:
    """Count the checked rows and the failing rows or values (``found``) per non-empty relation and check number."""

    def count_violations(check_no: int) -> Column:
        failed_rows_sql = f"if(check_no = {_ROW_CHECKS_ID} AND find_in_set('{check_no}', finding) > 0, count, 0)"
        return expr(
            f"sum(if(check_no = {check_no}, 1, {failed_rows_sql})) AS `{check_no}`"
        )

    checked_rows = expr(
        f"sum(if(check_no = {_ROW_CHECKS_ID}, count, 0)) AS checked_rows"
    )
    totals_df = occurrences_df.groupBy("relation_name").agg(
        checked_rows, *map(count_violations, range(check_count))
    )
    counts_df = totals_df.unpivot(
        ["relation_name", "checked_rows"], None, "check_no", "found"
    )
    return counts_df.withColumn("check_no", col("check_no").cast("int"))


def _build_check_results(
    counts_df: DataFrame, checks: Mapping[str, Sequence[Check]]
) -> DataFrame:
    """Build one result row per check. Checks on empty relations, which are absent from ``counts_df``, pass."""
    check_rows, failure_count = [], col("found")
    for name, relation_checks in checks.items():
        for check_no, check in enumerate(relation_checks):
            check_rows.append(
                (name, check_no, (check.name, check.column, check.severity), 0, 0)
            )
            if check.tally is FailureCountMode.EXCESS_SHARE:
                is_current_check = (col("relation_name") == name) & (
                    col("check_no") == check_no
                )
                exceeds_threshold = expr(
                    f"BIGINT(100 * found > {check.max_pct} * checked_rows)"
                )
                failure_count = when(is_current_check, exceeds_threshold).otherwise(
                    failure_count
                )
    return (
        union_by_name(
            [
                create_literal_df(counts_df.sparkSession, check_rows, _DECLARED_SCHEMA),
                counts_df,
            ]
        )
        .groupBy("relation_name", "check_no")
        .agg(
            F.max("declared").alias("declared"),
            *(F.sum(name).alias(name) for name in ("checked_rows", "found")),
        )
        .filter(isnotnull("declared"))
        .select(
            *(
                "relation_name",
                "declared.check_name",
                "declared.column_name",
                "checked_rows",
            ),
            failure_count.alias("failures"),
            when(failure_count > 0, col("declared.severity"))
            .otherwise(PASS)
            .alias("status"),
        )
    )
