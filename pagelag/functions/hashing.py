"""Deterministic pseudo-random numbers and set fingerprints. Both depend only on input values, so task retries are safe."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_hash(*columns: Column | str, seed: int = 0) -> Column:
    """Hash ``columns`` to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def set_fingerprint(*columns: Column | str) -> Column:
    """Aggregate a group's rows, which must be distinct, into an order-independent 128-bit fingerprint.

    This allows sets of any size to be compared without collecting them in a single task.
    """
    halves = (
        F.bit_xor(F.xxhash64(F.lit(half), *columns)).alias(half)
        for half in ("high", "low")
    )
    return F.struct(*halves)
