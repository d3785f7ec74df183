"""Repeatable pseudo-random numbers from keys.

A draw is the first 8 hex digits of ``md5('<seed>:<salt>:<key>')`` read as
an unsigned 32-bit integer. It depends only on seed, salt and key, never on
row order or partitioning, and the same text gives the same number in any
SQL engine with md5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = float(2 ** 32)


def key_hash(key: Column | str, seed: int, salt: str) -> Column:
    """Unsigned 32-bit integer drawn from ``md5('<seed>:<salt>:<key>')``."""
    key = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:{salt}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def key_uniform(key: Column | str, seed: int, salt: str) -> Column:
    """A draw in [0, 1) from :func:`key_hash`."""
    return key_hash(key, seed, salt) / F.lit(TWO_32)


def key_uniform_expr(key: Column | str, seed: Column, salt: str) -> Column:
    """Like :func:`key_uniform` with the seed given as a column."""
    key = F.col(key) if isinstance(key, str) else key
    text = F.concat(seed.cast("string"), F.lit(f":{salt}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(TWO_32)
