"""Approximate counts and quantiles that stay cheap at any scale.

HyperLogLog++ sketches and Greenwald-Khanna summaries merge map-side, so a
month or a state never sends its raw values through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.functions.columns import month_start, trimmed_upper, vintage_year


def approx_distinct_loans_by_month(performance: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct loans per reporting month (relative std. error `rsd`)."""
    return (
        performance.withColumn("month", month_start("reporting_period"))
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.approx_count_distinct("id", rsd).cast("bigint").alias("loans_estimate"))
    )


def approx_credit_score_quantiles(acquisition: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated 10th, 50th and 90th percentile credit scores by origination year."""
    q = F.percentile_approx("borrower_credit_score", [0.1, 0.5, 0.9], accuracy)
    return (
        acquisition.where(F.col("borrower_credit_score").isNotNull())
        .groupBy(vintage_year("origination_date").alias("vintage"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("scores"), q.alias("_q"))
        .select(
            "vintage",
            "scores",
            F.col("_q")[0].cast("int").alias("p10"),
            F.col("_q")[1].cast("int").alias("p50"),
            F.col("_q")[2].cast("int").alias("p90"),
        )
    )


def approx_balance_quantiles_by_state(acquisition: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 99th percentile original balance by property state."""
    q = F.percentile_approx("balance", [0.5, 0.99], accuracy)
    return (
        acquisition.where(F.col("balance").isNotNull())
        .groupBy(trimmed_upper("property_state").alias("property_state"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("loans_rows"), q.alias("_q"))
        .select(
            "property_state",
            "loans_rows",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p99"),
        )
    )
