"""Stable hashing of users to experiment buckets."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The five multipliers of XXH64.
_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _rotate(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


@F.pandas_udf(T.LongType())
def xxh64_seed0(values: pd.Series) -> pd.Series:
    """XXH64 with seed 0 of each long's 8-byte little-endian two's-complement encoding, as signed long."""
    x = values.to_numpy(dtype=np.int64).view(np.uint64)
    with np.errstate(over="ignore"):
        h = _rotate(x * _P2, 31) * _P1 ^ (_P5 + np.uint64(8))
        h = _rotate(h, 27) * _P1 + _P4
        h = (h ^ (h >> np.uint64(33))) * _P2
        h = (h ^ (h >> np.uint64(29))) * _P3
        h ^= h >> np.uint64(32)
    return pd.Series(h.view(np.int64))


def hash_bucket(user: Column | str, buckets: int) -> Column:
    """Bucket number ``XXH64_seed0(user) mod buckets``, reading the hash as unsigned."""
    h = xxh64_seed0(F.col(user) if isinstance(user, str) else user)
    # For a negative signed hash the unsigned value is h + 2^64.
    shift = (2**64) % buckets
    return F.when(h >= 0, F.pmod(h, F.lit(buckets))).otherwise(
        F.pmod(F.pmod(h, F.lit(buckets)) + F.lit(shift), F.lit(buckets))
    ).cast("int")
