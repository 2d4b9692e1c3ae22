"""Deterministic sampling and train/test splits.

Every random choice is a hash of the seed and the row ID. Unlike ``rand``, ``sample`` and
``randomSplit``, the result is independent of storage layout and partitioning, and stable across task retries.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundstop.errors import InvalidSetting

RANDOM_SEED_SENTINEL = -1


def resolve_seed(seed: int) -> int:
    """Return ``seed``, or generate a random seed if it is ``RANDOM_SEED_SENTINEL``."""
    return secrets.randbits(31) if seed == RANDOM_SEED_SENTINEL else seed


def seeded_hash(ids: Sequence[str], seed: int, namespace: str) -> Column:
    """Return a pseudorandom 63-bit value per row. ``namespace`` keeps uses of the same seed independent."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(f"{namespace} {seed}"), *ids), 1)


def _bernoulli_mask(
    ids: Sequence[str], fraction: float, seed: int, namespace: str
) -> Column:
    return seeded_hash(ids, seed, namespace) < fraction * 2.0**63


def in_sample(ids: Sequence[str], fraction: float, seed: int) -> Column:
    """Flag each row with probability ``fraction``."""
    return _bernoulli_mask(ids, fraction, seed, "sample")


def in_training_set(ids: Sequence[str], fraction: float, seed: int) -> Column:
    """Flag each row for training with probability ``fraction``, independently of any earlier sampling."""
    if not 0 < fraction < 1:
        raise InvalidSetting(
            f"The training share must lie strictly between 0 and 1, not {fraction}"
        )
    return _bernoulli_mask(ids, fraction, seed, "split")


def sample_rows(
    rows: DataFrame, ids: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Keep each row with probability ``fraction``. A fraction not strictly between 0 and 1 keeps every row."""
    return rows.where(in_sample(ids, fraction, seed)) if 0 < fraction < 1 else rows


def draw(rows: DataFrame, ids: Sequence[str], sample_size: int, seed: int) -> DataFrame:
    """Sample ``sample_size`` rows without replacement. Each task emits only its local top ``sample_size`` rows."""
    return rows.orderBy(seeded_hash(ids, seed, "draw"), *ids).limit(sample_size)
