"""Document quality filters based on text metrics and host-level failure rates."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    count_if,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from tiepoint.llm.corpus import WORD_PATTERN, bind_once, null_to_empty, words
from tiepoint.llm.stages import settled
from tiepoint.operators.joins import lookup

SYMBOL_PATTERN = r"[#*$%&|<>]"

# Lower and upper bounds on the prior's effective sample size, in documents.
PRIOR_STRENGTH = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Text quality thresholds. The first two reject a document; any violation counts toward its host's failure rate."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.3
    word_length: tuple[float, float] = (2.0, 12.0)
    max_host_failure_rate: float = 0.5

    def rejects(self) -> Column:
        """Return a predicate on the text metrics for documents too short or repetitive to keep, regardless of host."""
        n_words = col("n_words")
        return (n_words < self.min_words) | (
            100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        )

    def faults(self) -> Column:
        """Return a predicate on the text metrics for documents that violate any rule."""
        n_words = col("n_words")
        return (
            self.rejects()
            | (col("n_symbols") > self.max_symbols_per_word * n_words)
            | (col("n_dup_lines") > self.max_duplicate_line_share * col("n_lines"))
            | ~col("word_chars").between(
                self.word_length[0] * n_words, self.word_length[1] * n_words
            )
        )


def assess_quality_by_host(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute text metrics and host scores, and flag documents that pass the base rules and have an unblocked host.

    Returns one row per input row: ``doc_id``, the fields of :func:`compute_text_metrics`, ``base_failed``, ``kept``,
    ``any_failed``, ``host``, and the ``host_rate`` and ``host_blocked`` from :func:`score_hosts`.

    Null text is treated as empty and fails. Documents with a null host are grouped as one host. Duplicate rows are
    counted separately, null ids pass through, other columns are ignored, and empty input returns no rows. Text is
    read once and never shuffled.
    """
    host = col(host) if isinstance(host, str) else host
    metrics = docs.select(
        "doc_id", host.alias("host"), inline(array(compute_text_metrics(col("text"))))
    )
    flagged_docs = settled(
        metrics.withColumns(
            {"base_failed": rules.rejects(), "any_failed": rules.faults()}
        )
    )
    host_scores = score_hosts(flagged_docs, rules.max_host_failure_rate)
    return lookup(flagged_docs, host_scores, ["host"], match_nulls=True).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        expr("NOT base_failed AND NOT host_blocked").alias("kept"),
        *("n_lines", "any_failed", "host", "host_rate", "host_blocked"),
    )


def score_hosts(flagged_docs: DataFrame, max_failure_rate: float) -> DataFrame:
    """Return the ``documents`` and ``failures`` counts, smoothed ``host_rate`` and ``host_blocked`` flag per ``host``.

    The rate is the posterior mean under a beta prior fitted to all hosts, so a few failures do not block a small
    host unless failure rates are strongly polarized across hosts.
    """
    aggregations = F.count("*").alias("documents"), count_if("any_failed").alias(
        "failures"
    )
    host_counts = settled(flagged_docs.groupBy("host").agg(*aggregations))
    alpha, beta = fit_beta_prior(host_counts)
    smoothed_rate = (col("failures") + alpha) / (col("documents") + alpha + beta)
    return host_counts.withColumns(
        {"host_rate": smoothed_rate, "host_blocked": smoothed_rate > max_failure_rate}
    )


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Fit a beta-binomial to the overdispersion of host failure rates by the method of moments (Kleinman, 1973)."""
    doc_count = col("documents").cast("double")
    failures = col("failures").cast("double")
    (
        num_hosts,
        total_docs,
        total_failures,
        sum_squared_counts,
        weighted_squared_rates,
    ) = host_counts.agg(
        F.count("*"),
        F.sum(doc_count),
        F.sum(failures),
        F.sum(doc_count * doc_count),
        F.sum(failures * failures / doc_count),
    ).first()
    if not num_hosts:
        return 1.0, 1.0
    mean = total_failures / total_docs
    overdispersion = (
        weighted_squared_rates
        - total_docs * mean**2
        - mean * (1 - mean) * (num_hosts - 1)
    )
    max_overdispersion = (
        mean
        * (1 - mean)
        * (total_docs - sum_squared_counts / total_docs - (num_hosts - 1))
    )
    min_strength, max_strength = PRIOR_STRENGTH
    is_overdispersed = min(overdispersion, max_overdispersion) > 1e-9
    strength = (
        min(max(max_overdispersion / overdispersion - 1, min_strength), max_strength)
        if is_overdispersed
        else max_strength
    )
    return round(mean * strength, 6), round((1 - mean) * strength, 6)


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of quality metrics for the full text, computed in ``O(n log n)`` time.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (lines containing a
    word), ``n_dup_lines`` (those that duplicate an earlier line) and ``n_repeat_words`` (words in a repeated trigram).
    """
    text = null_to_empty(text)

    def build_metrics(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(array_join(tokens, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": bind_once(
                _build_sorted_trigrams(tokens), _count_words_in_repeated_trigrams
            ),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        words(text),
        lambda tokens: bind_once(
            non_blank_lines, lambda lines: build_metrics(tokens, lines)
        ),
    )


def _build_sorted_trigrams(tokens: Column) -> Column:
    def build_trigram(third_token: Column, start: Column) -> Column:
        return struct(
            concat_ws(" ", tokens[start], tokens[start + 1], third_token).alias("text"),
            start.alias("start"),
        )

    return sort_array(transform(F.slice(tokens, 3, size(tokens)), build_trigram))


def _count_words_in_repeated_trigrams(windows: Column) -> Column:
    def is_repeated(trigram: Column, index: Column) -> Column:
        return (trigram.text == get(windows, index - 1).text) | (
            trigram.text == get(windows, index + 1).text
        )

    covered_positions = transform(
        F.filter(windows, is_repeated),
        lambda trigram: sequence(trigram.start, trigram.start + 2),
    )
    return size(array_distinct(flatten(covered_positions)))
