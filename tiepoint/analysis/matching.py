"""Match an exception's settlement events to the journal lines that posted them.

Journal lines carry no event IDs. The ledger's nightly run posts the previous day's payment system writes,
summed by merchant and posting date, so matching starts at that grain. Looser rules are then applied to the
remainder. All rules compare sums rather than enumerating subsets of records, and every match nets to exactly
zero. An exception's unmatched records therefore sum to its variance.

Rules operate on *items*: single records or aggregated groups. An item's ``imbalance`` is its contribution to the
variance, and its ``name`` is the minimum name of its records. A match ID is the minimum name of the matched items.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tiepoint.analysis.exceptions import posting_run_date
from tiepoint.functions.clock import SECONDS_PER_HOUR, period_number
from tiepoint.functions.money import AMOUNT_TYPE
from tiepoint.ledger.subledger import GL_SIDE
from tiepoint.ledger.tieout import GRAIN, has_complete_grain, with_hashes
from tiepoint.operators.frames import union_by_name
from tiepoint.operators.joins import lookup
from tiepoint.operators.sequences import with_position, with_running_totals
from tiepoint.sources.scratch import checkpoint

UNMATCHED = "UNMATCHED"

_MERCHANT_KEYS = (*GRAIN, "merchant_id")
_POSTING_RUN_KEYS = (*_MERCHANT_KEYS, "run_day")

# Equal amounts written in the same hour are salted into this many buckets to distribute row numbering across tasks.
_SALT_BUCKETS = 256

# Maximum number of a merchant's events or lines collected into one row during the range search.
_BLOCK_SIZE = 1024

# A rule adds a match_id column, which is null for unmatched items.
MatchRule = Callable[[DataFrame], DataFrame]


def match_items(exception_records: DataFrame) -> DataFrame:
    """Return one row per record, with the rule that matched it and a match ID shared with its counterparts.

    Rules are applied in this order:

    * ``POSTING_RUN``: a merchant's events for one day sum to its lines from the following nightly run.
    * ``MERCHANT_TOTAL``: a merchant's remaining events and lines net to zero, for example after a correction.
    * ``BATCH_AMOUNT``: a line equals its merchant's event total for one day, or reverses another line.
    * ``SINGLE_AMOUNT``: two individual records for the same merchant offset each other.
    * ``CONSECUTIVE_EVENTS``: a line equals the sum of any number of consecutive events for its merchant.
    * ``UNNAMED_LINE``: a line with no merchant ID offsets one merchant's remaining variance.

    ``unexplained_amount`` is an unmatched record's contribution to the variance.
    """
    is_gl_line = col("side") == GL_SIDE
    checkpointed = checkpoint(
        exception_records.select(
            *_MERCHANT_KEYS, "side", "record_id", "amount", "written_at"
        )
    )
    records = checkpointed.withColumns(
        {
            "name": concat_ws(":", "side", "record_id"),
            "run_day": posting_run_date(),
            "imbalance": when(is_gl_line, -col("amount")).otherwise(col("amount")),
            "line_id": when(is_gl_line, concat_ws(":", "side", "record_id")),
        }
    )
    # If a grain column is null, each side is a separate exception and has no counterpart to match.
    is_matchable = isnotnull("amount") & has_complete_grain()

    # The batch-level rules never split a posting run's events, so aggregate those into a single item.
    batch_keys = (*_POSTING_RUN_KEYS, "line_id")
    matched_batches, _ = _apply(
        _aggregate_items(records.filter(is_matchable), batch_keys),
        {
            "POSTING_RUN": partial(_match_zero_sum_groups, keys=_POSTING_RUN_KEYS),
            "MERCHANT_TOTAL": partial(_match_zero_sum_groups, keys=_MERCHANT_KEYS),
            "BATCH_AMOUNT": _match_offsetting_pairs,
        },
    )
    match_lookup = matched_batches.select(*batch_keys, "match_rule", "match_id")
    batch_results = checkpoint(
        lookup(records.filter(is_matchable), match_lookup, batch_keys, match_nulls=True)
    )
    record_matches, remaining = _apply(
        batch_results.filter(isnull("match_id")).select(*records.columns),
        {
            "SINGLE_AMOUNT": _match_offsetting_pairs,
            "CONSECUTIVE_EVENTS": _match_consecutive_events,
            "UNNAMED_LINE": _match_items_without_merchant,
        },
    )
    unmatched = union_by_name([remaining, records.filter(~is_matchable)]).withColumn(
        "match_rule", lit(UNMATCHED)
    )

    all_records = union_by_name(
        [batch_results.filter(isnotnull("match_id")), record_matches, unmatched]
    )
    unexplained_amount = zeroifnull(when(isnull("match_id"), col("imbalance")))
    return with_hashes(all_records, "tieout_key").select(
        "tieout_key",
        *GRAIN,
        "side",
        "record_id",
        "merchant_id",
        "amount",
        "match_rule",
        "match_id",
        unexplained_amount.cast(AMOUNT_TYPE).alias("unexplained_amount"),
    )


def _apply(
    items: DataFrame, rules: Mapping[str, MatchRule]
) -> tuple[DataFrame, DataFrame]:
    """Apply each rule in order to the items that are still unmatched. Return the matched and unmatched items."""
    matches = []
    for rule_name, rule in rules.items():
        result = checkpoint(rule(items))
        matches.append(
            result.filter(isnotnull("match_id")).withColumn(
                "match_rule", lit(rule_name)
            )
        )
        items = result.filter(isnull("match_id")).drop("match_id")
    return union_by_name(matches), items


def _aggregate_items(items: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group items by ``keys`` and aggregate each group into a single item."""
    return items.groupBy(*keys).agg(
        F.sum("imbalance").alias("imbalance"),
        F.min("name").alias("name"),
        F.min("written_at").alias("written_at"),
    )


def _match_zero_sum_groups(items: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Match each group of items that nets to zero."""
    zero_sum_groups = (
        _aggregate_items(items, keys)
        .filter("imbalance = 0")
        .select(*keys, col("name").alias("match_id"))
    )
    return lookup(items, zero_sum_groups, keys, match_nulls=True)


def _match_offsetting_pairs(items: DataFrame) -> DataFrame:
    """Match pairs of offsetting items for the same merchant."""
    return _match_one_to_one(items, _MERCHANT_KEYS, col("imbalance") > 0)


def _match_consecutive_events(items: DataFrame) -> DataFrame:
    """Match a line to a contiguous range of its merchant's events, ordered by write time.

    When ranges overlap, any range that starts inside another is discarded.
    """
    keyed_items = items.select(
        struct(*_MERCHANT_KEYS).alias("merchant"),
        isnotnull("line_id").alias("is_line"),
        "*",
    )
    increments = {"place": lit(1), "through": col("amount")}
    prefix_sums = with_running_totals(
        keyed_items, ["merchant", "is_line"], None, ["written_at", "name"], **increments
    )
    prefix_sums = checkpoint(
        prefix_sums.select("merchant", "is_line", "name", "amount", *increments)
    )

    bounds_expr = "stack(2, first, 1, last + 1, -1) AS (place, step)"
    bounds = checkpoint(_find_event_ranges(prefix_sums).selectExpr("*", bounds_expr))
    ends_first_order = ["place", "step", "line"]
    depths = with_running_totals(
        bounds,
        ["merchant"],
        expr("place div 4096"),
        ends_first_order,
        depth=col("step"),
    )
    positions = depths.filter("step = 1 AND depth = 1").withColumn(
        "place", explode(sequence("first", "last"))
    )
    matched_events = prefix_sums.filter("NOT is_line").join(
        positions, ["merchant", "place"]
    )
    member_names = explode(
        expr("if(place = first, array(name, line), array(name))")
    ).alias("name")
    return items.join(
        matched_events.select(member_names, col("line").alias("match_id")),
        "name",
        "left",
    )


def _find_event_ranges(prefix_sums: DataFrame) -> DataFrame:
    """For each ``line``, find the ``first`` and ``last`` positions of an event range that sums to its amount.

    A range is defined by two prefix sums that differ by the line's amount, so it can have any length. Candidates are
    tried in order: offsets implied by the preceding or following lines, either end of the day, then a full search.
    """
    offsets = prefix_sums.withColumn("start", expr("through - amount"))
    events = offsets.filter("NOT is_line")
    lines = offsets.filter("is_line").withColumnRenamed("name", "line")
    totals = prefix_sums.groupBy("merchant").agg(
        expr("sum(amount) FILTER (WHERE NOT is_line) AS settled"),
        expr("sum(amount) FILTER (WHERE is_line) AS posted"),
    )
    candidates_expr = "posexplode(array(start, settled - posted + start, 0, settled - amount)) AS (guess, start)"
    candidates = lookup(lines, totals, ["merchant"]).selectExpr(
        "merchant", "line", "amount", candidates_expr
    )

    starts = events.groupBy("merchant", "start").agg(F.min("place").alias("first"))
    ends = events.groupBy("merchant", "through").agg(F.max("place").alias("last"))
    end_matches = lookup(
        candidates.withColumn("through", expr("start + amount")),
        ends,
        ["merchant", "through"],
        "inner",
    )
    valid_ranges = lookup(end_matches, starts, ["merchant", "start"], "inner").filter(
        "first <= last"
    )
    heuristic_matches = checkpoint(
        valid_ranges.groupBy("merchant", "line").agg(_best_range())
    )

    unmatched = lines.join(heuristic_matches, ["merchant", "line"], "left_anti")
    fallback_matches = lookup(
        unmatched,
        _search_ranges_by_block(events, unmatched),
        ["merchant", "amount"],
        "inner",
    ).select(*heuristic_matches.columns)
    return heuristic_matches.union(fallback_matches).select(
        "merchant", "line", "best.first", "best.last"
    )


def _search_ranges_by_block(events: DataFrame, lines: DataFrame) -> DataFrame:
    """Search all of a merchant's events for the ``best`` range per line ``amount``, preferring short, early ranges.

    Events and lines are split into blocks. A range starts in one block and ends in the same or a later one, so the
    blocks' min/max prefix sums bound the amounts each block pair can match. Prefix sum arrays are joined and
    intersected only after pruning on those bounds, so no row is generated for a non-matching line and event.
    """
    block_id = expr(f"place div {_BLOCK_SIZE}")
    sorted_events = sort_array(collect_list(struct("place", "start", "through")))
    blocks = checkpoint(
        events.groupBy("merchant", block_id.alias("block")).agg(
            sorted_events.alias("events")
        )
    )
    start_blocks = blocks.selectExpr(
        "merchant",
        "block AS opening",
        "events.start AS starts",
        "events[0].place AS head",
    )
    end_blocks = blocks.selectExpr(
        "merchant",
        "block AS closing",
        "reverse(events.through) AS ends",
        "array_max(events.place) AS tail",
    )
    pair_bounds = lookup(
        start_blocks.selectExpr(
            "merchant",
            "opening",
            "array_min(starts) AS low",
            "array_max(starts) AS high",
        ),
        end_blocks.selectExpr(
            "merchant",
            "closing",
            "array_min(ends) AS low_end",
            "array_max(ends) AS high_end",
        ),
        ["merchant"],
        "inner",
        condition=expr("opening <= closing"),
    )
    line_amounts = lines.groupBy("merchant", block_id).agg(
        collect_set("amount").alias("amounts")
    )
    prune_expr = "filter(amounts, amount -> amount >= low_end - high AND amount <= high_end - low) AS amounts"
    block_pairs = lookup(pair_bounds, line_amounts, ["merchant"], "inner").selectExpr(
        "merchant", "opening", "closing", prune_expr
    )
    block_pairs = lookup(
        block_pairs.filter("size(amounts) > 0"),
        start_blocks,
        ["merchant", "opening"],
        "inner",
    )
    block_pairs = lookup(
        block_pairs, end_blocks, ["merchant", "closing"], "inner"
    ).withColumn("amount", explode("amounts"))

    target_sums = transform(
        "starts",
        lambda start: (start + col("amount")).cast(events.schema["through"].dataType),
    )
    matches = block_pairs.withColumn("reached", target_sums).withColumn(
        "through", explode(array_intersect("reached", "ends"))
    )
    first_pos = expr("head + array_position(reached, through) - 1")
    last_pos = expr("tail - array_position(ends, through) + 1")
    valid_ranges = matches.withColumns(
        {"first": first_pos, "last": last_pos, "guess": lit(0)}
    ).filter("first <= last")
    return valid_ranges.groupBy("merchant", "amount").agg(_best_range())


def _best_range() -> Column:
    return F.min(
        struct("guess", expr("last - first AS length"), "first", "last")
    ).alias("best")


def _match_items_without_merchant(items: DataFrame) -> DataFrame:
    """Match an item with no merchant ID to all items of a merchant whose total it offsets."""
    has_no_merchant = isnull("merchant_id")
    keys = (*_MERCHANT_KEYS, "unnamed")
    keyed_items = items.withColumn("unnamed", when(has_no_merchant, col("name")))
    matches = _match_one_to_one(
        _aggregate_items(keyed_items, keys), GRAIN, has_no_merchant
    ).filter(isnotnull("match_id"))
    return lookup(
        keyed_items, matches.select(*keys, "match_id"), keys, match_nulls=True
    ).drop("unnamed")


def _match_one_to_one(
    items: DataFrame, group_keys: Sequence[str], is_left_side: Column
) -> DataFrame:
    """Within each group, match items that satisfy ``is_left_side`` one-to-one with offsetting items that do not.

    Each side's items are numbered per amount, oldest hour first, and items with the same row number are paired.
    """
    keyed_items = items.withColumns(
        {
            "queue": is_left_side,
            "size": when(is_left_side, col("imbalance")).otherwise(-col("imbalance")),
        }
    )
    salted_hour = struct(
        period_number("written_at", SECONDS_PER_HOUR),
        pmod(F.hash("name"), _SALT_BUCKETS),
    )
    ranked_items = with_position(
        keyed_items, [*group_keys, "size", "queue"], salted_hour, ["name"], "turn"
    )
    pair_window = Window.partitionBy(*group_keys, "size", "turn")
    match_id = when(count("*").over(pair_window) == 2, F.min("name").over(pair_window))
    return ranked_items.select(*items.columns, match_id.alias("match_id"))
