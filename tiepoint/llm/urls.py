"""URL filtering with allow/block rules, falling back to character n-gram models trained on the rule-labelled URLs."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    explode,
    greatest,
    isnull,
    least,
    left,
    length,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from tiepoint.llm.calibration import fit_sigmoid
from tiepoint.llm.corpus import bind_once, create_literal_df, lower_ascii, null_to_empty
from tiepoint.llm.stages import StageCheckpointer, settled
from tiepoint.operators.joins import lookup

ALLOW, BLOCK = VERDICTS = ("allow", "block")
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Control characters used as the start padding and end marker of a URL.
BEFORE, END = "\x02", "\x03"
# Unseen characters back off to a uniform distribution over this many characters.
ALPHABET_SIZE = 256
# One in this many labelled URLs is held out from training to calibrate the scores.
CALIBRATION_FOLDS = 5
# Calibration clips scores to plus or minus this bound and collects a histogram with a bin width of 0.01.
SCORE_BOUND = 20.0


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of ``(verdict, host, path)``. Long lists can come from any source."""
    records = [
        {"verdict": verdict, "host": host, "path": path}
        for verdict, host, path in rules
    ]
    return create_literal_df(spark, records, "verdict string, host string, path string")


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    order: int = 5,
    min_context: int = 3,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Classify each page as allowed or blocked based on its ``url``.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The longest rule takes
    precedence, and ties resolve to block. One Markov model is trained on the distinct URLs that rules allow and one on
    those they block; see :func:`compute_ngram_log_ratios`. An unmatched URL is blocked if its calibrated block
    probability exceeds ``block_threshold``.

    Returns one row per input row: ``page_id``, ``host``, ``path``, the matching ``rule`` or null, the ``verdict``, the
    per-character ``log_ratio`` in favour of blocking, and ``block_probability``.

    A URL that is null or has no ``://`` gets an empty host and path, and is scored as is. Unless the rules label
    examples of both verdicts, the probability is null and unmatched URLs are allowed. Duplicate URLs count once in
    training and share one verdict. Other columns are ignored, and empty input gives empty output.
    """
    page_urls = pages.select("page_id", null_to_empty("url").alias("url"))
    with StageCheckpointer(pages.sparkSession) as stages:
        urls = stages.hold(
            _assign_training_split(
                apply_rules(page_urls.select("url").distinct(), rules)
            )
        )
        ngrams = urls.select(
            "number",
            "teaches",
            explode(_extract_ngrams(col("url"), order)).alias("gram"),
        )
        count_exprs = (
            count_if(col("teaches") == verdict).alias(verdict) for verdict in VERDICTS
        )
        ratios = stages.hold(
            compute_ngram_log_ratios(
                stages.hold(ngrams.groupBy("gram").agg(*count_exprs)),
                order,
                min_context,
            )
        )
        # Decimal sums are order-independent, so verdicts do not depend on partitioning.
        mean = (
            avg(col("log_ratio").cast("decimal(11,8)"))
            .cast("double")
            .alias("log_ratio")
        )
        scores = (
            lookup(
                ngrams.drop("teaches"), _hint_shuffle_join(ratios), ["gram"], "inner"
            )
            .groupBy("number")
            .agg(mean)
        )
        scored = settled(urls.join(_hint_shuffle_join(scores), "number"))

    calibrated = scored.withColumn("block_probability", _calibrate_scores(scored))
    model_verdict = when(col("block_probability") > block_threshold, BLOCK).otherwise(
        ALLOW
    )
    return lookup(page_urls, _hint_shuffle_join(calibrated), ["url"]).select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("verdict", model_verdict).alias("verdict"),
        "log_ratio",
        "block_probability",
    )


def apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path`` and the best matching ``rule`` and ``verdict`` (or nulls) to each distinct ``url``."""
    host, path = (
        regexp_extract("url", HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed = urls.select("url", lower_ascii(host).alias("host"), path.alias("path"))
    normalized_rules = rules.select(
        lower_ascii("host").alias("domain"),
        null_to_empty("path").alias("prefix"),
        "verdict",
    )
    max_labels = (
        normalized_rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    )

    domains = array_distinct(
        array(*(substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    url_domains = parsed.select("url", "path", explode(domains).alias("domain"))
    matches = lookup(
        url_domains,
        normalized_rules,
        ["domain"],
        "inner",
        condition=col("path").startswith(col("prefix")),
    )
    rule = concat("domain", "prefix")
    best_matches = matches.groupBy("url").agg(
        F.max(struct(length(rule), "verdict", rule.alias("rule"))).alias("best")
    )
    return parsed.join(
        _hint_shuffle_join(best_matches.select("url", "best.rule", "best.verdict")),
        "url",
        "left",
    )


def compute_ngram_log_ratios(
    counts: DataFrame, order: int, min_context: int
) -> DataFrame:
    """Compute each ``gram``'s block-to-allow ``log_ratio`` for the conditional probability of its last character.

    ``counts`` holds each n-gram's frequency per model. Each model interpolates contexts of up to ``order`` characters
    with Witten-Bell smoothing. Models are variable-order: contexts seen fewer than ``min_context`` times are skipped.
    """
    suffixes = counts.withColumn("length", explode(sequence(lit(1), lit(order + 1))))
    suffixes = suffixes.withColumn("ending", right("gram", "length"))
    suffix_counts = suffixes.groupBy("ending").agg(
        *(F.sum(verdict).alias(f"{verdict}_count") for verdict in VERDICTS)
    )
    suffix_counts = suffix_counts.withColumn(
        "context", left("ending", length("ending") - 1)
    )
    context_stats = suffix_counts.groupBy("context").agg(
        *(F.sum(f"{verdict}_count").alias(f"{verdict}_total") for verdict in VERDICTS),
        *(
            count_if(col(f"{verdict}_count") > 0).alias(f"{verdict}_kinds")
            for verdict in VERDICTS
        ),
    )
    stat_cols = [
        f"{verdict}_{stat}"
        for verdict in VERDICTS
        for stat in ("count", "total", "kinds")
    ]
    suffix_stats = lookup(suffix_counts, _hint_shuffle_join(context_stats), ["context"])
    ngram_stats = lookup(
        suffixes.select("gram", "length", "ending"),
        _hint_shuffle_join(suffix_stats),
        ["ending"],
    )
    levels = ngram_stats.groupBy("gram").agg(
        sort_array(collect_list(struct("length", *stat_cols))).alias("levels")
    )

    def compute_log_prob(verdict: str) -> Column:
        def interpolate(backoff: Column, level: Column) -> Column:
            count, total, n_types = (
                level[f"{verdict}_{stat}"] for stat in ("count", "total", "kinds")
            )
            return when(
                total >= max(min_context, 1),
                (count + n_types * backoff) / (total + n_types),
            ).otherwise(backoff)

        return log(aggregate("levels", lit(1 / ALPHABET_SIZE), interpolate))

    return levels.select(
        "gram", (compute_log_prob(BLOCK) - compute_log_prob(ALLOW)).alias("log_ratio")
    )


def _hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join where both sides grow with the URL count, so neither is broadcast through the driver.

    The planner estimates size from compressed files and does not account for each URL exploding into dozens of
    n-grams. Without the hint, it broadcasts tables that are a hundred times larger than estimated.
    """
    return df.hint("merge")


def _assign_training_split(urls: DataFrame) -> DataFrame:
    is_holdout = pmod(xxhash64("url"), lit(CALIBRATION_FOLDS)) == 0
    training_label = when(~is_holdout, col("verdict"))
    return urls.withColumns(
        {"number": monotonically_increasing_id(), "teaches": training_label}
    )


def _extract_ngrams(url: Column, order: int) -> Column:
    def build_ngrams(chars: Column) -> Column:
        starts = sequence(lit(1), size(chars) - order)
        return transform(
            starts, lambda start: array_join(F.slice(chars, start, order + 1), "")
        )

    return bind_once(
        split(concat(lit(BEFORE * order), lower(url), lit(END)), ""), build_ngrams
    )


def _calibrate_scores(scored: DataFrame) -> Column:
    """Return the block probability, fitted on the holdout set, or on all labelled URLs if it lacks either class."""
    score = F.round(
        greatest(least("log_ratio", lit(SCORE_BOUND)), lit(-SCORE_BOUND)), 2
    )
    count_exprs = (count_if(col("verdict") == verdict) for verdict in (BLOCK, ALLOW))
    bins = (
        scored.filter("verdict IS NOT NULL")
        .groupBy(isnull("teaches"), score)
        .agg(*count_exprs)
        .collect()
    )
    histogram = np.array(sorted(bins), np.float64).reshape(-1, 4)
    for examples in (histogram[histogram[:, 0] == 1], histogram):
        _, scores, blocked, allowed = examples.T
        if blocked.any() and allowed.any():
            slope, intercept = fit_sigmoid(scores, blocked, allowed)
            return 1 / (1 + exp(-(slope * col("log_ratio") + intercept)))
    return lit(None).cast("double")
