"""Hashes that assign users to buckets and make random draws reproducible.

* ``xxh64_bucket``: the unsigned 64-bit XXH64 (seed 0) of a user id's 8-byte little-endian
  encoding, modulo the bucket count. It is computed in NumPy inside a pandas UDF because Spark's
  built-in ``xxhash64`` is seeded with 42 and signed. Constants and steps follow the published
  XXH64 specification for an 8-byte input.
* ``uniform``: a uniform number in [0, 1) from Spark's ``xxhash64`` over (seed, keys...), so a
  draw depends only on its keys and never on partitioning or row order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# XXH64 primes from the xxHash specification.
PRIME64_1 = np.uint64(0x9E3779B185EBCA87)
PRIME64_2 = np.uint64(0xC2B2AE3D27D4EB4F)
PRIME64_3 = np.uint64(0x165667B19E3779F9)
PRIME64_4 = np.uint64(0x85EBCA77C2B2AE63)
PRIME64_5 = np.uint64(0x27D4EB2F165667C5)


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << np.uint64(r)) | (x >> np.uint64(64 - r))


def xxh64_int64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """XXH64 of each int64's 8-byte little-endian two's-complement encoding, as uint64."""
    with np.errstate(over="ignore"):
        lane = np.asarray(values, dtype=np.int64).view(np.uint64)
        h = np.full(lane.shape, np.uint64(seed), dtype=np.uint64) + PRIME64_5 + np.uint64(8)
        k = _rotl(lane * PRIME64_2, 31) * PRIME64_1
        h = h ^ k
        h = _rotl(h, 27) * PRIME64_1 + PRIME64_4
        h = h ^ (h >> np.uint64(33))
        h = h * PRIME64_2
        h = h ^ (h >> np.uint64(29))
        h = h * PRIME64_3
        h = h ^ (h >> np.uint64(32))
    return h


@F.pandas_udf(T.IntegerType())
def _xxh64_bucket_udf(ids: pd.Series, buckets: pd.Series) -> pd.Series:
    h = xxh64_int64(ids.fillna(0).astype("int64").to_numpy())
    n = buckets.astype("int64").to_numpy().astype(np.uint64)
    out = pd.Series((h % n).astype("int64"), index=ids.index)
    return out.where(ids.notna(), None)


def xxh64_bucket(user_id: Column, buckets: int) -> Column:
    """Bucket 0..buckets-1 of a user id: unsigned XXH64 (seed 0) of its int64 bytes, modulo buckets."""
    return _xxh64_bucket_udf(user_id.cast("long"), F.lit(int(buckets)))


_TWO_53 = 1 << 53


def uniform(seed: int, *keys: Column | str) -> Column:
    """Uniform [0, 1) draw determined by (seed, keys); identical under any partitioning."""
    h = F.xxhash64(F.lit(int(seed)).cast("long"), *keys)
    return F.pmod(h, F.lit(_TWO_53)).cast("double") / float(_TWO_53)
