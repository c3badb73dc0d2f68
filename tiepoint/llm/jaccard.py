"""Exact Jaccard similarity self-join on word shingles, and near-duplicate clustering of documents.

1. Compute each shingle's document frequency and sort each set with its rarest shingles first. A document whose
   prefix contains only shingles unique to it cannot match any other, so most documents are pruned here.
2. Deduplicate identical sets into a single *node*.
3. Join nodes on their prefix shingles. All shingles with the same minimum node form one *group*, so a set is
   shuffled once for comparison with its near duplicates, rather than once per shingle.
4. Split large groups into slices. Each pair of slices is a :class:`~tiepoint.llm.tiles.Tile` of bounded size.
   A pair of nodes is verified only in the group of its rarest shared shingle.

Shingles are compared by 56 bits of their hash.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from tiepoint.llm.arrays import (
    GOLDEN,
    encode_utf8,
    expand_group_indices,
    hash_words,
    get_lengths,
    get_start_offsets,
    mix64,
    rolling_hashes,
)
from tiepoint.llm.components import find_connected_components
from tiepoint.llm.copies import (
    collapse_duplicates,
    join_document_rows,
    expand_duplicates,
)
from tiepoint.llm.corpus import DOC_KEY_COLUMNS, build_doc_key, get_shuffle_partitions
from tiepoint.llm.prefixes import (
    JaccardThreshold,
    quantize_counts,
    build_rarity_keys,
    sort_distinct_pairs,
)
from tiepoint.llm.stages import StageCheckpointer, settled
from tiepoint.llm.tasks import ROW_BYTES, Columns, map_cogroups, map_groups
from tiepoint.llm.tiles import Tile
from tiepoint.operators.frames import union_by_name
from tiepoint.operators.joins import lookup

SHINGLE_COUNTS_SCHEMA = "bucket bigint, block bigint, shingles binary, counts binary"
LEVELS_SCHEMA = "block bigint, bucket bigint, levels binary"
SETS_SCHEMA = (
    "doc_id bigint, doc bigint, variant int, repeats bigint, n_shingles bigint, digest binary, keys binary, "
    "prefix array<bigint>"
)
PAIRS_SCHEMA = "node bigint, other bigint, similarity double"
STARS_SCHEMA = "node bigint, other bigint, links bigint"

# Target bytes of input text per document block and per shingle-count bucket.
BLOCK_BYTES, BUCKET_BYTES = 3 << 20, 12 << 20
# Approximate maximum number of shingles per slice, even if the slice then holds very few sets.
SHINGLES_PER_SLICE = 1 << 18


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    slice_sets: int = 256,
    *,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets meet the Jaccard ``similarity`` threshold and find the connected components.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``shingle_words`` words is
    a single shingle. A text that is null or has no words has no shingles and is never linked.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum ``doc_id`` in the
    component) and ``n_links`` (the number of other rows directly linked to it). Duplicate rows link to each other.
    A null ``doc_id`` is the minimum only if all are null. Other columns are ignored, and empty input gives empty
    output. ``slice_sets`` limits the comparisons per task and does not affect the result.

    Counting links requires verifying each one, which is quadratic in the size of a near-duplicate group. If
    ``count_links`` is false, ``n_links`` is omitted and most comparisons within such a group are skipped.
    """
    clusters = _build_clusters(
        docs, shingle_words, JaccardThreshold.of(similarity), slice_sets, count_links
    )
    rows = expand_duplicates(
        clusters.withColumnRenamed("repeats", "copies"), DOC_KEY_COLUMNS
    )
    return rows.select(
        "doc_id", "n_shingles", "component_id", *["n_links"] * count_links
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    slice_sets: int = 256,
) -> DataFrame:
    """Keep the full row with the minimum ``doc_id`` in each cluster found by :func:`cluster_near_duplicates`."""
    representatives = _build_clusters(
        docs,
        shingle_words,
        JaccardThreshold.of(similarity),
        slice_sets,
        count_links=False,
    ).filter("is_first")
    return join_document_rows(
        docs, representatives.select(*DOC_KEY_COLUMNS).distinct()
    ).select("row.*")


def similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    slice_sets: int = 256,
) -> DataFrame:
    """Return each similar pair of distinct sets: their minimum IDs as ``doc_id`` and ``other_id``, and ``similarity``.

    Unlike the clustering output, the number of pairs grows quadratically with the size of a near-duplicate group.
    """
    threshold = JaccardThreshold.of(similarity)
    with StageCheckpointer(docs.sparkSession) as checkpointer:
        sets, nodes = _build_sets_and_nodes(
            docs, shingle_words, threshold, checkpointer
        )
        members = checkpointer.hold(_build_candidate_groups(sets, nodes, slice_sets))
        pairs = map_groups(
            _build_tiles(_assign_slices(members), sets, nodes),
            lambda tile: Tile(tile, threshold).pairs(),
            PAIRS_SCHEMA,
        )
        for endpoint in ("node", "other"):
            pairs = lookup(
                pairs,
                nodes.selectExpr(
                    f"node AS {endpoint}", f"first.doc_id AS {endpoint}_id"
                ),
                [endpoint],
            )
        ids = array_sort(array("node_id", "other_id"))
        return settled(
            pairs.select(ids[0].alias("doc_id"), ids[1].alias("other_id"), "similarity")
        )


def _build_clusters(
    docs: DataFrame,
    width: int,
    threshold: JaccardThreshold,
    slice_sets: int,
    count_links: bool,
) -> DataFrame:
    with StageCheckpointer(docs.sparkSession) as checkpointer:
        sets, nodes = _build_sets_and_nodes(docs, width, threshold, checkpointer)
        members = checkpointer.hold(_build_candidate_groups(sets, nodes, slice_sets))

        def find_star_edges(sliced_members: DataFrame) -> DataFrame:
            tiles = _build_tiles(sliced_members, sets, nodes)
            return checkpointer.hold(
                map_groups(
                    tiles, lambda tile: Tile(tile, threshold).stars(), STARS_SCHEMA
                )
            )

        star_edges = find_star_edges(
            _assign_slices(members)
            if count_links
            else _assign_slices(members).withColumn("open_slices", lit(1))
        )
        roots = find_connected_components(star_edges, checkpointer)
        if not count_links:
            # The first pass compared each group only against its first slice, which connects most near duplicates.
            remaining_edges = find_star_edges(
                _assign_slices(
                    _flag_outside_largest_component(members, roots), col("is_outsider")
                )
            )
            roots = find_connected_components(
                remaining_edges.drop("links").union(roots), checkpointer
            )

        link_counts = star_edges.groupBy("node").agg(F.sum("links").alias("links"))
        nodes_with_roots = nodes.join(roots, "node", "left").join(
            link_counts, "node", "left"
        )
        nodes_with_roots = nodes_with_roots.withColumn("root", coalesce("root", "node"))
        clusters = lookup(
            nodes_with_roots,
            nodes_with_roots.groupBy("root").agg(F.min("first").alias("leader")),
            ["root"],
        )
        return settled(
            _assign_document_clusters(
                sets, clusters.select("digest", "leader", "copies", "links")
            )
        )


def _assign_document_clusters(sets: DataFrame, clusters: DataFrame) -> DataFrame:
    rows = sets.select("doc_id", *DOC_KEY_COLUMNS, "repeats", "n_shingles", "digest")
    representative = coalesce("leader", struct(*DOC_KEY_COLUMNS, "doc_id"))
    return union_by_name(
        [
            lookup(rows.filter("digest IS NOT NULL"), clusters, ["digest"]),
            rows.filter("digest IS NULL"),
        ]
    ).select(
        *("doc_id", *DOC_KEY_COLUMNS, "repeats", "n_shingles"),
        representative.doc_id.alias("component_id"),
        expr(
            "coalesce(copies, if(n_shingles > 0, repeats, 1)) - 1 + coalesce(links, 0)"
        ).alias("n_links"),
        (
            (representative.doc == col("doc"))
            & (representative.variant == col("variant"))
        ).alias("is_first"),
    )


def _build_sets_and_nodes(
    docs: DataFrame,
    width: int,
    threshold: JaccardThreshold,
    checkpointer: StageCheckpointer,
) -> tuple[DataFrame, DataFrame]:
    """Build each document's sorted shingle set, and one node per distinct set.

    Each document block sends partial counts of its distinct shingles to the buckets and gets their frequency levels
    back in the same order. Even a very common shingle is thus shuffled only once per block, as a four-byte hash.
    """
    texts, total_bytes = _deduplicate_documents(docs, checkpointer)
    block_count, bucket_count = (
        max(get_shuffle_partitions(docs), total_bytes // limit)
        for limit in (BLOCK_BYTES, BUCKET_BYTES)
    )
    blocks = texts.withColumn(
        "block", pmod(xxhash64(*DOC_KEY_COLUMNS), lit(block_count))
    ).groupBy("block")

    partial_counts = map_groups(
        blocks,
        partial(_count_shingles, width=width, buckets=bucket_count),
        SHINGLE_COUNTS_SCHEMA,
    )
    levels = map_groups(
        partial_counts.groupBy("bucket"), _merge_shingle_counts, LEVELS_SCHEMA
    )
    sorted_sets = map_cogroups(
        blocks,
        levels.groupBy("block"),
        partial(_sort_sets, width=width, threshold=threshold),
        SETS_SCHEMA,
    )
    sets = checkpointer.hold(
        sorted_sets.withColumn("node", monotonically_increasing_id())
    )
    nodes = (
        sets.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("node").alias("node"),
            F.sum("repeats").alias("copies"),
            F.min(struct(*DOC_KEY_COLUMNS, "doc_id")).alias("first"),
        )
    )
    return sets, checkpointer.hold(nodes)


def _deduplicate_documents(
    docs: DataFrame, checkpointer: StageCheckpointer
) -> tuple[DataFrame, int]:
    """Return the distinct documents, with their row counts as ``repeats``, and their total size in bytes.

    Duplicates would otherwise skew one block. They are detected by document key, so only their texts are aggregated.
    """
    texts = docs.select("doc_id", *build_doc_key(), "text")
    row_size = coalesce(octet_length("text"), lit(0)).cast("bigint") + ROW_BYTES
    key_stats = checkpointer.hold(
        texts.groupBy(*DOC_KEY_COLUMNS).agg(
            count("*").alias("rows"), F.max(row_size).alias("weight")
        )
    )
    duplicate_keys = checkpointer.hold(
        key_stats.filter("rows > 1").select(*DOC_KEY_COLUMNS)
    )
    unique_docs = lookup(
        texts, duplicate_keys, DOC_KEY_COLUMNS, "left_anti"
    ).withColumn("copies", lit(1).cast("bigint"))
    deduplicated = unique_docs.unionByName(
        collapse_duplicates(lookup(texts, duplicate_keys, DOC_KEY_COLUMNS, "left_semi"))
    )
    return (
        deduplicated.withColumnRenamed("copies", "repeats"),
        key_stats.agg(F.sum("weight")).first()[0] or 0,
    )


def _build_candidate_groups(
    sets: DataFrame, nodes: DataFrame, slice_sets: int
) -> DataFrame:
    """Return the nodes of each ``group``, with the prefix ``tokens`` they joined on and their ``load`` on a slice."""
    load = least(
        greatest(col("n_shingles") / SHINGLES_PER_SLICE, lit(1 / slice_sets)), lit(1.0)
    )
    distinct_sets = sets.filter("digest IS NOT NULL").join(nodes, "node", "left_semi")
    postings = distinct_sets.select(
        "node",
        load.cast("decimal(7,6)").alias("load"),
        explode("prefix").alias("token"),
    )
    token_groups = postings.groupBy("token").agg(
        F.min("node").alias("group"), count("*").alias("nodes")
    )
    shared_postings = lookup(
        postings, token_groups.filter("nodes > 1").drop("nodes"), ["token"], "inner"
    )
    return shared_postings.groupBy("group", "node", "load").agg(
        collect_list("token").alias("tokens")
    )


def _assign_slices(members: DataFrame, is_open: Column | None = None) -> DataFrame:
    """Hash-partition each group's members, adding the ``slice`` index and the group's number of ``slices``.

    Members matching ``is_open`` (default: all) fill the first ``open_slices``. The rest are compared only to those.
    """
    is_open = lit(True) if is_open is None else is_open
    slice_counts = members.groupBy("group").agg(
        ceil(F.sum(col("load") * is_open.cast("int")))
        .cast("bigint")
        .alias("open_slices"),
        ceil(F.sum(col("load") * (~is_open).cast("int")))
        .cast("bigint")
        .alias("closed_slices"),
    )
    # The node whose ID is the group ID hashes to zero, so the first slice is never empty.
    slice_hash = xxhash64("node").bitwiseXOR(xxhash64("group"))
    open_slice = pmod(slice_hash, "open_slices")
    closed_slice = col("open_slices") + pmod(slice_hash, "closed_slices")
    return lookup(
        members, slice_counts.filter("open_slices > 0"), ["group"], "inner"
    ).select(
        *("group", "node", "tokens", "open_slices"),
        expr("open_slices + closed_slices").alias("slices"),
        when(is_open, open_slice).otherwise(closed_slice).alias("slice"),
    )


def _build_tiles(
    sliced_members: DataFrame, sets: DataFrame, nodes: DataFrame
) -> GroupedData:
    """Group the sets into tiles, one for each pair of slices in a group where at least one slice is open."""
    set_keys = sets.filter("digest IS NOT NULL").select("node", "n_shingles", "keys")
    paired_slices = expr(
        "sequence(0, if(slice < open_slices, slices, open_slices) - 1)"
    )
    return (
        sliced_members.join(nodes.select("node", "copies"), "node")
        .join(set_keys, "node")
        .withColumn("opposite", explode(paired_slices))
        .withColumns(
            {"low": least("slice", "opposite"), "high": greatest("slice", "opposite")}
        )
        .groupBy("group", "low", "high")
    )


def _flag_outside_largest_component(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return members of multi-slice groups, with ``is_outsider`` set if outside their group's largest component."""
    large_groups = (
        members.groupBy("group")
        .agg(F.sum("load").alias("load"))
        .filter("load > 1")
        .select("group")
    )
    members_with_roots = lookup(members, large_groups, ["group"], "left_semi").join(
        roots, "node", "left"
    )
    members_with_roots = members_with_roots.withColumn("root", coalesce("root", "node"))
    component_sizes = members_with_roots.groupBy("group", "root").count()
    largest_components = component_sizes.groupBy("group").agg(
        F.max(struct("count", "root")).alias("most")
    )
    return lookup(members_with_roots, largest_components, ["group"]).withColumn(
        "is_outsider", expr("root != most.root")
    )


def _build_shingle_sets(
    block: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's sorted shingle vocabulary and the distinct (row, vocabulary index) pairs."""
    hashes, counts = hash_words(encode_utf8(block["text"]))
    padded_counts = np.where(counts > 0, np.maximum(counts, width), 0)
    padded_hashes = np.insert(
        hashes, np.repeat(np.cumsum(counts), padded_counts - counts), np.uint64(GOLDEN)
    )
    row_indices, offsets = expand_group_indices(
        np.maximum(padded_counts - width + 1, 0)
    )
    shingles = mix64(
        rolling_hashes(padded_hashes, width)[
            get_start_offsets(padded_counts)[row_indices] + offsets
        ]
    )
    vocabulary, codes = np.unique(shingles, return_inverse=True)
    return vocabulary, *sort_distinct_pairs(row_indices, codes)


def _count_shingles(block: pa.Table, width: int, buckets: int) -> Columns:
    vocabulary, _, codes = _build_shingle_sets(block, width)
    # Shingles that collide on both bucket and low bits are counted together, which only affects their sort order.
    short_hashes = vocabulary.astype(np.uint32)
    counts = np.bincount(codes).astype(np.uint32)
    bucket_ids, starts = np.unique(
        (vocabulary >> 32) * buckets >> 32, return_index=True
    )
    return {
        "bucket": bucket_ids.view(np.int64),
        "block": np.full(len(bucket_ids), block["block"][0].as_py()),
        "shingles": [part.tobytes() for part in np.split(short_hashes, starts)[1:]],
        "counts": [part.tobytes() for part in np.split(counts, starts)[1:]],
    }


def _merge_shingle_counts(tallies: pa.Table) -> Columns:
    packed_hashes = encode_utf8(tallies["shingles"])
    _, codes = np.unique(
        np.frombuffer(b"".join(packed_hashes), np.uint32), return_inverse=True
    )
    levels = quantize_counts(
        np.bincount(
            codes, np.frombuffer(b"".join(encode_utf8(tallies["counts"])), np.uint32)
        )
    )[codes]
    packed_levels = [
        part.tobytes()
        for part in np.split(
            levels, get_start_offsets(get_lengths(packed_hashes) // 4)
        )[1:]
    ]
    return {
        "block": tallies["block"],
        "bucket": tallies["bucket"],
        "levels": packed_levels,
    }


def _sort_sets(
    block: pa.Table, answers: pa.Table, width: int, threshold: JaccardThreshold
) -> Columns:
    """Return each document's set size and, if a match is possible, its digest and shared ``keys`` and ``prefix``."""
    vocabulary, row_indices, codes = _build_shingle_sets(block, width)
    levels = np.frombuffer(
        b"".join(encode_utf8(answers.sort_by("bucket")["levels"])), np.uint8
    )
    sizes = np.bincount(row_indices, minlength=len(block))
    shared_counts = np.bincount(row_indices[levels[codes] > 0], minlength=len(block))
    prefix_lengths = np.where(
        sizes > 0, shared_counts - threshold.smallest_partner(sizes) + 1, 0
    )

    digests, keys, prefixes = ([None] * len(block) for _ in range(3))
    ends = np.cumsum(sizes)
    for index in np.flatnonzero(prefix_lengths > 0):
        doc_codes = codes[ends[index] - sizes[index] : ends[index]]
        sorted_keys = np.sort(
            build_rarity_keys(vocabulary[doc_codes], levels[doc_codes])
        )
        digests[index] = hashlib.sha256(sorted_keys).digest()[:16]
        keys[index] = sorted_keys[-shared_counts[index] :].tobytes()
        prefixes[index] = sorted_keys[-shared_counts[index] :][
            : prefix_lengths[index]
        ].view(np.int64)
    doc_columns = {
        name: block[name] for name in ("doc_id", *DOC_KEY_COLUMNS, "repeats")
    }
    return doc_columns | {
        "n_shingles": sizes,
        "digest": digests,
        "keys": keys,
        "prefix": prefixes,
    }
