"""Array operations that tasks use to work on many texts at once."""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Byte translations. Each turns whatever separates words into a space and A to Z into lower case.
WHITESPACE_TRANSLATION = bytes.maketrans(b"\t\n\v\f\r", b" " * 5).lower()
PUNCTUATION_TRANSLATION = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
NON_LETTER_TRANSLATION = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters else 32
    for byte in range(256)
).lower()

# The constants of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
FIRST_STIR = 0xBF58476D1CE4E5B9
SECOND_STIR = 0x94D049BB133111EB

LEADING_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class HashedWords(NamedTuple):
    """The words of several texts: a 64-bit hash of each in order, and how many each text has."""

    hashes: np.ndarray
    counts: np.ndarray


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Texts as UTF-8, with null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def normalize_texts(texts: pa.Array) -> list[bytes]:
    """Texts in lower case, with spaces for the punctuation and symbols beyond ASCII."""
    return encode_utf8(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pN\pM]", " ")
    )


def hash_words(
    texts: list[bytes], separation: bytes = WHITESPACE_TRANSLATION
) -> HashedWords:
    """Split texts into words and hash every byte of each, eight at a time."""
    data = b" ".join([b"", *texts, b" " * 8]).translate(separation)
    inside = np.frombuffer(data, np.uint8) != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts = edges[0::2]
    lengths = edges[1::2] - edges[0::2]
    eights = np.ndarray(len(data) - 8, "<u8", data, 1, (1,))

    hashes = (
        mix64(eights[starts] & LEADING_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN
    )
    long = np.flatnonzero(lengths > 8)
    owner, step = expand_group_indices((lengths[long] - 1) // 8)
    word, offset = long[owner], 8 * (step + 1)
    tails = mix64(
        eights[starts[word] + offset]
        & LEADING_BYTE_MASKS[np.minimum(lengths[word] - offset, 8)]
    )
    np.add.at(hashes, word, mix64(tails + offset.view(np.uint64)))
    return HashedWords(
        hashes,
        np.diff(np.searchsorted(starts, np.cumsum(get_lengths(texts) + 1)), prepend=0),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values."""
    values = (values ^ (values >> 30)) * FIRST_STIR
    values = (values ^ (values >> 27)) * SECOND_STIR
    return values ^ (values >> 31)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A polynomial hash of every ``width`` consecutive 64-bit values, built by doubling the width."""
    if len(values) < width:
        return values[:0]
    hashes, covered = values, 1
    for digit in bin(width)[3:]:
        hashes = hashes[:-covered] * pow(GOLDEN, covered, 2**64) + hashes[covered:]
        covered = 2 * covered
        if digit == "1":
            hashes = hashes[:-1] * GOLDEN + values[covered:]
            covered = covered + 1
    return hashes


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def get_lengths(items: list) -> np.ndarray:
    """The length of each item."""
    return np.fromiter(map(len, items), np.int64, len(items))


def get_start_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each group begins when groups of these sizes are laid end to end."""
    return np.cumsum(counts) - counts


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of these sizes laid end to end: each element's group, and its place within it."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - get_start_offsets(counts)[group]


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive stretches that each weigh at most ``limit``, or are a single heavier element."""
    ends, start = np.cumsum(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - weights[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop
