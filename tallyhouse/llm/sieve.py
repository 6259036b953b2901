"""Split rows by approximate membership in a hash set of any size, without shuffling them.

The set is reduced to a Bloom filter, stored as a bounded-size table and broadcast. The false
positive rate grows with the set, but there are no false negatives.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
)

# The filter has at most 2**SIEVE_BITS rows, each a 64-bit word. For a set that is known to be
# larger, the filter size doubles up to MAX_DOUBLINGS times.
SIEVE_BITS, MAX_DOUBLINGS = 21, 2
BITS_PER_HASH = 3


def temp_column_name() -> str:
    """Return a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def split_by_bloom_filter(
    rows: DataFrame, row_hash: Column, wanted: DataFrame, n_wanted: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches against the hashes in ``wanted``.

    ``wanted`` must have a single column of type long.
    """
    (wanted_hash,) = map(col, wanted.columns)
    shift = 64 - SIEVE_BITS - min((n_wanted >> SIEVE_BITS).bit_length(), MAX_DOUBLINGS)
    build_index, probe_index = (
        shiftrightunsigned(hash_value, shift) for hash_value in (wanted_hash, row_hash)
    )
    bloom_filter = wanted.groupBy(build_index).agg(bit_or(_bloom_mask(wanted_hash)))
    index_col = temp_column_name()
    word_col = temp_column_name()
    bloom_filter = broadcast(bloom_filter.toDF(index_col, word_col))
    probe_mask = _bloom_mask(row_hash)
    might_contain = (probe_index == col(index_col)) & (
        probe_mask.bitwiseAND(col(word_col)) == probe_mask
    )
    return rows.join(bloom_filter, might_contain, "semi"), rows.join(
        bloom_filter, might_contain, "anti"
    )


def bitwise_or_all(masks: list[Column]) -> Column:
    """Return the bitwise OR of all masks."""
    return reduce(lambda left, right: left.bitwiseOR(right), masks)


def _bloom_mask(value: Column) -> Column:
    bit_positions = [
        shiftright(value, 6 * n).bitwiseAND(63).cast("int")
        for n in range(BITS_PER_HASH)
    ]
    return bitwise_or_all(
        [call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions]
    )
