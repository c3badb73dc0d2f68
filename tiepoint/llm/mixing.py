"""Mix sources by target weight, interleaving them so that the proportions hold throughout the training order."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    try_divide,
    xxhash64,
)

from tiepoint.llm.copies import (
    collapse_duplicates,
    join_document_rows,
    expand_duplicates,
)
from tiepoint.llm.corpus import (
    DOC_KEY_COLUMNS,
    build_doc_key,
    get_shuffle_partitions,
    words,
)
from tiepoint.llm.ordering import (
    explode_intervals_to_bins,
    get_bin_index,
    with_shuffled_offset,
)
from tiepoint.llm.stages import settled
from tiepoint.operators.joins import lookup
from tiepoint.operators.sequences import with_position, with_running_totals


@dataclass(frozen=True)
class TrainingMix:
    """An ordered training data mixture.

    Attributes:
        documents: Each input row's ``doc_id``, ``size`` and ``source``, with the ``source_size`` and ``target``.
        pieces: The document segments in each ``slot``. A segment covers ``n_words`` words starting at ``first_word``
            and is placed at ``slot_offset``.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the number of words sampled from each, including repeats."""
        sampled_counts = self.pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
        return self.documents.join(sampled_counts, "row", "left").fillna({"taken": 0})

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of ``docs``, once per occurrence in the mix.

        A source's final, truncated occurrence is included if it covers at least half of the document.
        """
        num_copies = expr("(2 * taken + size) div (2 * size)")
        copy_counts = (
            self.usage()
            .filter("taken > 0")
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(F.sum(num_copies).alias("copies"))
        )
        return expand_duplicates(
            join_document_rows(docs, settled(copy_counts)), DOC_KEY_COLUMNS
        ).select("row.*")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> TrainingMix:
    """Sample a ``share`` of the corpus's words according to the ``weight`` of each ``source`` in ``weights``.

    Each source's documents are randomly ordered, repeated up to its target (rounded to a whole word), and split into
    blocks of ``block_words``; only the last block can be shorter. :func:`build_source_schedule` assigns slots to
    sources, and a source's n-th slot gets the n-th of its randomly ordered blocks. The result is deterministic. Only
    document sizes are shuffled, never the text.

    A null source is treated as its own source, and sources without a weight are not sampled. Null and empty texts
    have size 0 and are never sampled. Long texts span blocks. Duplicate rows are counted and ordered independently,
    other columns are ignored, and an empty corpus returns an empty mix.
    """
    word_count = size(words("text")).cast("bigint").alias("size")
    deduplicated = collapse_duplicates(
        docs.select("doc_id", *build_doc_key(), "source", word_count)
    )
    doc_sizes = settled(
        expand_duplicates(deduplicated, DOC_KEY_COLUMNS).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    weighted_sources = lookup(source_sizes, weights, ["source"], match_nulls=True)
    targets = compute_source_targets(weighted_sources, share, max_repeats).withColumn(
        "quota", F.round("target").cast("bigint")
    )
    targets = settled(
        targets.withColumn(
            "blocks", get_bin_index(f"quota + {block_words - 1}", block_words)
        )
    )

    hashed_docs = doc_sizes.filter("size > 0").withColumn(
        "draw", xxhash64(lit(seed), *DOC_KEY_COLUMNS, "copy")
    )
    doc_offsets = with_shuffled_offset(
        hashed_docs, "source", ["draw", *DOC_KEY_COLUMNS, "row"], "offset", col("size")
    )
    doc_intervals = (
        lookup(doc_offsets, targets, ["source"], match_nulls=True)
        .withColumn("epoch", explode(sequence(lit(0), lit(max_repeats - 1))))
        .withColumn("start", expr("epoch * source_size + offset"))
        .withColumn("stop", expr("least(start + size, quota)"))
    )

    schedule = settled(build_source_schedule(targets))
    blocks = schedule.selectExpr("source", "turn AS cell").withColumn(
        "draw", xxhash64(lit(seed), "source", "cell")
    )
    shuffled_blocks = with_shuffled_offset(
        blocks, "source", ["draw", "cell"], "turn"
    ).drop("draw")
    block_slots = lookup(
        shuffled_blocks, schedule, ["source", "turn"], "inner", match_nulls=True
    )

    block_start = col("cell") * block_words
    segment_start = greatest("start", block_start)
    segments = lookup(
        explode_intervals_to_bins(doc_intervals, block_words),
        block_slots,
        ["source", "cell"],
        "inner",
        match_nulls=True,
    ).select(
        "slot",
        (segment_start - block_start).alias("slot_offset"),
        *("source", "doc_id", "row", "epoch"),
        (segment_start - col("start")).alias("first_word"),
        (least("stop", block_start + block_words) - segment_start).alias("n_words"),
    )
    return TrainingMix(
        lookup(
            doc_sizes,
            targets.select("source", "source_size", "target"),
            ["source"],
            match_nulls=True,
        ),
        segments,
    )


def compute_source_targets(
    sources: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Add each source's ``target`` word count, proportional to ``weight`` and capped at ``max_repeats`` epochs.

    Water-filling redistributes the excess to the other sources. Sources saturate in order of capacity per unit
    weight. Assuming that the first k are saturated gives a candidate level (words per unit weight) for the rest, and
    the actual level is the maximum over all k.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    capacity = col("source_size") * max_repeats
    sources = settled(sources.withColumn("full_at", try_divide(capacity, weight)))
    total_words, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    running_totals = with_running_totals(
        sources.filter(weight > 0),
        [],
        None,
        ["full_at", "source"],
        held=capacity,
        gone=weight,
    )
    remaining_words = lit(total_words) * share - (col("held") - capacity)
    remaining_weight = greatest(lit(total_weight) - (col("gone") - weight), weight)
    words_per_weight = (
        running_totals.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    return sources.withColumn(
        "target", least(capacity.cast("double"), words_per_weight * weight)
    ).drop("full_at")


def build_source_schedule(sources: DataFrame) -> DataFrame:
    """Assign each ``slot`` a ``source`` and a ``turn``, its zero-based position among that source's slots.

    Slot i maps to the low-discrepancy point i / phi mod 1, which falls in one source's cumulative weight interval.
    The points lie on a lattice sized to the total number of ``blocks``, so each source gets exactly one slot per block.
    """
    total_blocks = sources.agg(F.sum("blocks")).first()[0] or 0
    bin_width = total_blocks // (4 * get_shuffle_partitions(sources)) + 1
    running_totals = with_running_totals(
        sources.select("source", "blocks"), [], None, ["source"], stop=col("blocks")
    )
    source_intervals = explode_intervals_to_bins(
        running_totals.withColumn("start", expr("stop - blocks")), bin_width
    )

    point = (
        col("id").cast("decimal(18,0)")
        * find_golden_ratio_step(total_blocks)
        % max(total_blocks, 1)
    )
    points = sources.sparkSession.range(total_blocks).select(
        col("id").alias("slot"), point.cast("bigint").alias("point")
    )
    in_interval = expr("point >= start AND point < stop")
    assigned_slots = lookup(
        points.withColumn("cell", get_bin_index("point", bin_width)),
        source_intervals,
        ["cell"],
        "inner",
        condition=in_interval,
    )
    ranked_slots = with_position(
        assigned_slots.select("slot", "source"),
        ["source"],
        get_bin_index("slot", bin_width),
        ["slot"],
        "turn",
    )
    return ranked_slots.withColumn("turn", col("turn") - 1)


def find_golden_ratio_step(num_points: int) -> int:
    """Return a step near ``num_points / phi`` that is coprime to ``num_points``, so it visits every point.

    Minimizes the sum of the continued-fraction terms, since small terms give a more uniform sequence.
    """

    def sum_continued_fraction_terms(step: int) -> int:
        total, dividend = 0, num_points
        while step:
            total, dividend, step = total + dividend // step, step, dividend % step
        return total

    ideal_step = round(num_points * (math.sqrt(5) - 1) / 2)
    candidates = sorted(
        range(max(1, ideal_step - 64), ideal_step + 65),
        key=lambda step: abs(step - ideal_step),
    )
    return min(
        (step for step in candidates if math.gcd(step, num_points) == 1),
        key=sum_continued_fraction_terms,
    )


def assign_cyclic_weights(docs: DataFrame, max_weight: int = 3) -> DataFrame:
    """Assign weights 1 to ``max_weight`` round-robin to sources sorted in code point order, nulls last."""
    sources = docs.select("source", isnull("source").alias("unnamed")).distinct()
    ranked_sources = with_running_totals(
        sources, [], None, ["unnamed", "source"], place=lit(1)
    )
    return ranked_sources.select(
        "source", ((col("place") - 1) % max_weight + 1).alias("weight")
    )
