"""Shuffle keys: a repeatable hash-based key and Spark's uniform random key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**52: thirteen hex digits span [0, 2**52), so dividing maps them into [0, 1).
_HEX13_RANGE = float(2**52)


def random_key(seed: int | None = None, keys: list[str] | None = None) -> Column:
    """A key in [0, 1) for shuffling rows.

    With ``keys`` the value is repeatable: the first 13 hex digits of
    ``md5("<seed>:<k1>:<k2>...")`` read as an integer over 2**52. It is
    the same for equal keys whatever the partitioning or run, which
    ``rand(seed)`` is not. Without keys it is ``rand(seed)``.
    """
    if not keys:
        return F.rand(seed) if seed is not None else F.rand()
    prefix = F.lit(f"{seed if seed is not None else 0}:")
    parts = [F.col(k).cast("string") for k in keys]
    text = F.concat(prefix, F.concat_ws(":", *parts)) if len(parts) > 1 else F.concat(prefix, parts[0])
    hex13 = F.substring(F.md5(text), 1, 13)
    return F.conv(hex13, 16, 10).cast("bigint").cast("double") / F.lit(_HEX13_RANGE)
