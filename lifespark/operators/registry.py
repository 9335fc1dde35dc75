"""Audits of the registry of first-seen dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifespark.functions.dates import age_days, is_new


def user_ages(registry: DataFrame, as_of, new_days: int = 5) -> DataFrame:
    """Every registry row with its age in days at ``as_of`` (negative for a
    future date, null for a null one) and whether that age still makes the
    user new."""
    return registry.select(
        "user_id",
        "birthdate",
        age_days("birthdate", as_of).alias("age_days"),
        is_new("birthdate", as_of, new_days).alias("is_new"),
    )


def cohort_sizes(registry: DataFrame) -> DataFrame:
    """Distinct non-null users per valid birthdate; a user with rows on two
    dates counts on both."""
    rows = registry.where(F.col("user_id").isNotNull() & F.col("birthdate").isNotNull())
    return rows.groupBy("birthdate").agg(F.count_distinct("user_id").alias("n_users"))


def duplicates_audit(raw_registry: DataFrame) -> DataFrame:
    """Non-null users with two or more registry rows: row count, distinct
    non-null stored birthdates, and whether those dates conflict."""
    rows = raw_registry.where(F.col("user_id").isNotNull())
    per_user = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("birthdate").alias("n_dates")
    )
    return per_user.where(F.col("n_rows") >= 2).select(
        "user_id", "n_rows", "n_dates", (F.col("n_dates") > 1).alias("conflicting")
    )
