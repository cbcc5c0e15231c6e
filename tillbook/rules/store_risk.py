"""Assign store risk profiles in fixed proportions."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from tillbook.functions.expressions import case_when
from tillbook.operators.ordered import with_row_numbers

HIGH_SHARE = Fraction(1, 10)
MEDIUM_SHARE = Fraction(3, 10)
SEED = 42


def reassign_profiles(stores: DataFrame, seed: int = SEED) -> DataFrame:
    """Assign each store a new `risk_profile`, keeping the old one as `previous_risk_profile`.

    Stores are ordered by a seeded hash of their id, so the assignment is independent of row order
    and partitioning, and is deterministic across task retries.
    """
    store_count = stores.count()
    high_count = max(round(store_count * HIGH_SHARE), 1)
    medium_count = round(store_count * MEDIUM_SHARE)
    hashed_stores = stores.withColumn("lot", xxhash64(lit(seed), "store_id"))
    profile_conditions = {
        "High": f"place <= {high_count}",
        "Medium": f"place <= {high_count + medium_count}",
    }
    return (
        with_row_numbers(hashed_stores, [], ["lot", "store_id"], "place")
        .withColumn("previous_risk_profile", col("risk_profile"))
        .withColumn("risk_profile", case_when(profile_conditions, "Low"))
        .drop("lot", "place")
    )
