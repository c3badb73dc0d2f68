"""A broadcast Bloom filter for pruning rows before a shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    get,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tiepoint.sources.scratch import ScratchDirectory

# Per block: the number of 64-bit words, the target number of keys, and the size in bytes in a hash table.
BLOCK_WORDS, BLOCK_KEYS, BLOCK_BYTES = 16, 64, 256
MAX_SIEVE_BYTES = 48 << 20

# Hashes are truncated to reduce shuffle size. At this width, about 0.1% of a billion keys have a hash collision.
HASH_BITS = 40


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over key ``columns``, stored as a table of ``size`` blocks that is small enough to broadcast.

    There are no false negatives, and the false positive rate is about 0.5%. Beyond twelve million keys the size is
    capped and the rate rises. Callers must verify possible matches exactly, so results never depend on the rate.
    Null is treated as a regular key. The columns must have the same types wherever the filter is used.
    """

    columns: Sequence[str]
    blocks: DataFrame
    size: int

    @classmethod
    def of(cls, keys: DataFrame) -> Self:
        """Build a filter from ``keys``, which must contain only the key columns and is scanned twice."""
        return cls._of_hashes(
            keys.columns, keys.select(_hash(keys.columns).alias("hash"))
        )

    @classmethod
    def of_repeats(cls, keys: DataFrame, scratch: ScratchDirectory) -> Self:
        """Eagerly build a filter of the duplicate ``keys``, shuffling only their hashes."""
        hash_counts = keys.groupBy(_hash(keys.columns).alias("hash")).count()
        bloom_filter = cls._of_hashes(
            keys.columns, scratch.hold(hash_counts.filter("count > 1").select("hash"))
        )
        return replace(bloom_filter, blocks=scratch.hold(bloom_filter.blocks))

    def suspects(self, rows: DataFrame, also: Column | None = None) -> DataFrame:
        """Return the rows whose key may be in the filter, plus those where ``also`` is true."""
        return self._sift(rows, True, also)

    def cleared(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._sift(rows, False)

    @classmethod
    def _of_hashes(cls, columns: Sequence[str], hashes: DataFrame) -> Self:
        size = min(hashes.count() // BLOCK_KEYS + 1, MAX_SIEVE_BYTES // BLOCK_BYTES)
        block_index, word_index, mask = _place(xxhash64("hash"), size)
        # Empty blocks need a row too, or the semi-join in cleared() would drop the rows that hash to them.
        all_blocks = hashes.sparkSession.range(size, numPartitions=1).toDF("_block")
        block_hashes = hashes.withColumn("_block", block_index).unionByName(
            all_blocks, allowMissingColumns=True
        )
        words = array(
            *(
                bit_or(when(word_index == i, mask).otherwise(0))
                for i in range(BLOCK_WORDS)
            )
        )
        return cls(
            columns,
            block_hashes.repartition("_block")
            .groupBy("_block")
            .agg(words.alias("_words")),
            size,
        )

    def _sift(
        self, rows: DataFrame, keep_matches: bool, also: Column | None = None
    ) -> DataFrame:
        block_index, word_index, mask = _place(col("_hash"), self.size)
        might_contain = get("_words", word_index).bitwiseAND(mask) == mask
        predicate = might_contain if keep_matches else ~might_contain
        join_condition = (block_index == col("_block")) & (
            predicate if also is None else also | predicate
        )
        hashed = rows.withColumn("_hash", xxhash64(_hash(self.columns)))
        return hashed.join(broadcast(self.blocks), join_condition, "left_semi").drop(
            "_hash"
        )


def _hash(columns: Sequence[str]) -> Column:
    return shiftrightunsigned(xxhash64(*columns), 64 - HASH_BITS)


def _place(key_hash: Column, size: int) -> tuple[Column, Column, Column]:
    """Derive a key's block index, word index and mask of up to four bits from disjoint parts of its 64-bit hash."""

    def extract_bits(offset: int, width: int) -> Column:
        return (
            shiftrightunsigned(key_hash, offset)
            .bitwiseAND((1 << width) - 1)
            .cast("int")
        )

    mask = lit(0).cast("bigint")
    for offset in range(0, 24, 6):
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), extract_bits(offset, 6))
        )
    return (
        shiftrightunsigned(key_hash, 32) % size,
        extract_bits(24, 8) % BLOCK_WORDS,
        mask,
    )
