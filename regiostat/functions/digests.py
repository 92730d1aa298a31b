"""Digests that stand for whole rows where only their equality matters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_digest(columns: list[str]) -> list[Column]:
    """128 bits, as ``_hash1`` and ``_hash2``, that tell rows apart in ``columns``.

    NULLs are hashed by place, since the hash itself skips them.
    """
    nulls = [F.isnull(c) for c in columns]
    return [F.xxhash64(F.lit(seed), *nulls, *columns).alias(f"_hash{seed}") for seed in (1, 2)]
