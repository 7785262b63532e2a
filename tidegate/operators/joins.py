"""Joins with lookup tables, which are usually small enough to broadcast but are never assumed to be."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

BROADCAST_ROWS = 200_000

_SIEVE_ROWS = 2**17


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a DataFrame has at most `BROADCAST_ROWS` rows. The scan stops once the limit is exceeded."""
    return len(rows.select(lit(True)).take(BROADCAST_ROWS + 1)) <= BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame, at_most: int | None = None) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough; otherwise the join shuffles as usual.

    `at_most` is a known upper bound on the row count. If it is within the limit, the size check is skipped.
    """
    known_small = at_most is not None and at_most <= BROADCAST_ROWS
    return broadcast(rows) if known_small or fits_broadcast(rows) else rows


def approx_semi_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose `keys` occur in `lookup`, plus some false positives, without shuffling `rows`.

    This prefilters the large side of an exact join. The lookup keys are broadcast as a fixed-size Bloom
    filter. Its false positive rate keeps rising beyond a million keys, but it has no false negatives.
    """
    key_hash = xxhash64(*(col(key).cast(rows.schema[key].dataType) for key in keys))
    word_index = pmod(shiftright(key_hash, 12), lit(_SIEVE_ROWS))
    one = lit(1).cast("long")
    first_bit, second_bit = (
        call_function(
            "shiftleft", one, pmod(shiftright(key_hash, shift), 64).cast("int")
        )
        for shift in (0, 6)
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def semi_join(rows: DataFrame, lookup: DataFrame, count: int) -> DataFrame:
    """Semi join on all `lookup` columns, broadcasting if its row `count` allows and Bloom prefiltering otherwise."""
    if count <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup), lookup.columns, "left_semi")
    return approx_semi_join(rows, lookup, lookup.columns).join(
        lookup, lookup.columns, "left_semi"
    )
