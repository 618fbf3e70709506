"""Train/test splits.

``hash_split`` depends only on each row's key, so it is reproducible across
partitionings, file orders and scales.  ``random_split`` is the seeded
per-row Bernoulli draw of ``DataFrame.randomSplit`` (XORShift per partition,
seeded by seed and partition index), so it is fixed for a fixed layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 70% of the 32-bit range, as eight lower-case hex digits.
SEVENTY_PERCENT_HEX = "b3333333"


def hash_train_flag(key: Column, seed: int = 1234,
                    threshold_hex: str = SEVENTY_PERCENT_HEX) -> Column:
    """True when md5('<seed>:<key>')[:8] sorts below the threshold."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.substring(digest, 1, 8) < F.lit(threshold_hex)


def share_to_hex(share: float) -> str:
    """The 8-hex-digit threshold for a training share in [0, 1]."""
    return format(min(int(round(share * 2 ** 32)), 2 ** 32 - 1), "08x")


def hash_split(df: DataFrame, key: str, seed: int = 1234, share: float = 0.7) -> DataFrame:
    """Add ``is_train`` from a seeded hash of ``key`` (share 0.7 by default)."""
    threshold = SEVENTY_PERCENT_HEX if abs(share - 0.7) < 1e-12 else share_to_hex(share)
    return df.withColumn("is_train", hash_train_flag(F.col(key), seed, threshold))


def random_split(df: DataFrame, weights=(0.7, 0.3), seed: int = 1234) -> DataFrame:
    """Flag rows as training with probability weights[0] / sum(weights)."""
    share = weights[0] / float(sum(weights))
    return df.withColumn("is_train", F.rand(seed) < share)
