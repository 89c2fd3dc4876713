"""Overflow-safe sums and means that are independent of row order."""

from collections.abc import Iterable, Sequence
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    isnull,
    lit,
    shiftright,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

SLICE_BITS = 21
FIXED_POINT_UNIT = float(2**50)


def array_literal(
    values: Iterable[float | Decimal], element_type: str = "double"
) -> Column:
    """Build an array literal, sending all values in one JVM call; `lit` makes several calls per element."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact integer quotient as a bigint, truncated towards zero."""
    return call_function("div", dividend, divisor)


def overflow_safe_sum(value: Column) -> Column:
    """Sum up to 2^42 bigints exactly, returning a 38-digit decimal.

    A 64-bit sum overflows on the durations of 50 million deliveries in microseconds. Each value is split
    into three bit slices that are summed separately, which is much faster than summing wide decimals.
    """
    mask = 2**SLICE_BITS - 1
    low, middle = (
        shiftright(value, shift).bitwiseAND(mask) for shift in (0, SLICE_BITS)
    )
    high = shiftright(value, 2 * SLICE_BITS)
    return (
        F.sum(high).cast("decimal(38,0)") * 2**SLICE_BITS + F.sum(middle)
    ) * 2**SLICE_BITS + F.sum(low)


def rounded_mean(total: Column, count: Column) -> Column:
    """Compute `total / count` exactly and round half away from zero to a bigint; null when `count` is 0."""
    rounding_offset = when(total < 0, -count).otherwise(count)
    return when(count > 0, integer_divide(total * 2 + rounding_offset, count * 2))


def to_fixed_point(value: Column) -> Column:
    """Convert a double to fixed point (units of 2^-50) for exact summation. Requires `abs(value) < 8192`."""
    return (value * FIXED_POINT_UNIT).cast("bigint").cast("decimal(20,0)")


def from_fixed_point(value: Column) -> Column:
    """Convert a value from `to_fixed_point` back to a double."""
    return value.cast("double") / FIXED_POINT_UNIT


def deterministic_sum(value: Column, times: Column | None = None) -> Column:
    """Sum doubles, optionally weighted by `times`, with a bitwise-identical result on every run."""
    if times is None:
        return from_fixed_point(
            overflow_safe_sum((value * FIXED_POINT_UNIT).cast("bigint"))
        )
    return from_fixed_point(F.sum(to_fixed_point(value) * times))


def deterministic_mean(value: Column) -> Column:
    """Return the mean of the non-null doubles using `deterministic_sum`, or null if there are none."""
    return try_divide(deterministic_sum(value), F.count(value))


def multiset_fingerprint(*columns: Column | str) -> Column:
    """Compute an order-independent fingerprint of a group's rows, including duplicates.

    Sums two independent 64-bit hashes, so the collision probability for different groups is about 2^-128.
    """
    return struct(
        *[
            overflow_safe_sum(row_hash).alias(name)
            for name, row_hash in _row_hashes(columns).items()
        ]
    )


def row_fingerprint(*columns: Column | str) -> Column:
    """Compute a null-safe 128-bit row hash, which is much cheaper to shuffle than the full row."""
    return struct(
        *[row_hash.alias(name) for name, row_hash in _row_hashes(columns).items()]
    )


def fraction_to_count(count: int, fraction: float | Decimal) -> int:
    """Return `count * fraction`, computed with decimal arithmetic and rounded half up."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A fraction lies between 0 and 1, not at {fraction}")
    return int((count * Decimal(str(fraction))).to_integral_value(ROUND_HALF_UP))


def _row_hashes(columns: Sequence[Column | str]) -> dict[str, Column]:
    """Return two independent 64-bit row hashes. `xxhash64` skips nulls, so null indicators are hashed too."""
    hash_inputs = [*columns, *map(isnull, columns)]
    return {salt: xxhash64(lit(salt), *hash_inputs) for salt in ("high", "low")}
