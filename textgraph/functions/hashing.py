"""Repeatable pseudo-random numbers derived from ids.

Sampling and splitting use a hash of the id instead of ``rand()`` so that the result
does not depend on partitioning, retries or the engine that evaluates it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_TO_32 = 4294967296.0


def unit_hash(id_col: Column | str, seed: int = 1) -> Column:
    """``u(seed, id)``: the first 32 bits of ``md5(seed || ':' || id)`` scaled to [0, 1)."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(_TWO_TO_32)
