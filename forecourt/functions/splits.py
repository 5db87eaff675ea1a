"""Deterministic splitting of rows into training and held-out sets.

Rows are assigned by a hash of their key rather than a random generator, so the split is
independent of partitioning and stable across task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    lit,
    md5,
    pmod,
    substring,
    xxhash64,
)

from forecourt.functions.cells import customer_id

SEED = 1
TRAINING_PERCENT = 80


def split_bucket(key: Column, seed: int = SEED) -> Column:
    """Hash the key to a bucket from 0 to 99, reproducible in any system with MD5. Null keys map to 0."""
    digest = md5(concat(lit(f"{seed}:"), key.cast("string")))
    hash_prefix = conv(substring(digest, 1, 8), 16, 10).cast("bigint")
    return coalesce((hash_prefix % 100).cast("int"), lit(0))


def lead_bucket(seed: int = SEED) -> Column:
    """Bucket leads by customer id to prevent leakage between the training and held-out sets."""
    return split_bucket(customer_id(), seed)


def sale_bucket(seed: int = SEED) -> Column:
    """Bucket each sale independently by ``row_seq``."""
    return split_bucket(col("row_seq"), seed)


def is_held_out(bucket: Column, training_percent: int = TRAINING_PERCENT) -> Column:
    return bucket >= training_percent


def is_lead_held_out() -> Column:
    return is_held_out(lead_bucket())


def is_sale_held_out() -> Column:
    return is_held_out(sale_bucket())


def is_sampled(*keys: str, chance: float, seed: int = SEED) -> Column:
    """Return true with probability ``chance``, independently for each distinct combination of ``keys``."""
    num_buckets = 1 << 53
    return pmod(xxhash64(lit(seed), *keys), lit(num_buckets)) < int(
        chance * num_buckets
    )
