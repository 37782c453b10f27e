"""Combinations of loan attributes that many foreclosed loans share."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.functions.columns import normalize_name, trimmed_upper
from loanscope.operators.labels import foreclosed_ids
from loanscope.operators.merge import consolidated_winners
from loanscope.operators.rates import credit_band, ltv_band
from loanscope.session import materialize

ATTRIBUTES = ["channel", "first_time_homebuyer", "loan_purpose", "property_type", "occupancy_status", "property_state"]
LEAST_PERCENT = 10


def loan_profiles(acquisition: DataFrame, performance: DataFrame) -> DataFrame:
    """items, loans and foreclosed: how many loans have the same attributes, and how many of them foreclosed."""
    values = {
        **{c: trimmed_upper(c) for c in ATTRIBUTES},
        "seller": normalize_name("seller"),
        "credit_band": credit_band(F.col("borrower_credit_score")),
        "ltv_band": ltv_band(F.col("ltv")),
    }
    items = [F.when(value != "", F.concat(F.lit(f"{name}="), value)) for name, value in values.items()]
    loans = consolidated_winners(acquisition).select("id", F.array_sort(F.array_compact(F.array(*items))).alias("items"))
    flagged = foreclosed_ids(performance).withColumn("foreclosed", F.lit(1))
    return loans.join(flagged.hint("merge"), "id", "left").groupBy("items").agg(
        F.count("*").alias("loans"), F.count("foreclosed").alias("foreclosed")
    )


def frequent_risk_profiles(acquisition: DataFrame, performance: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Every set of attributes that at least `least_percent` of the foreclosed loans have, with all loans that have it.

    FP-growth finds the sets among the foreclosed loans.  A loan has nine
    attributes and so 511 sets at most, which bounds the frequent ones at 511
    * 100 / `least_percent`.  They meet the loans, equal ones counted once, by
    a set's first attribute.
    """
    found = materialize(loan_profiles(acquisition, performance))
    total = found.agg(F.coalesce(F.sum("foreclosed"), F.lit(0))).first()[0]
    repeated = found.where("foreclosed > 0").select("items", F.explode(F.sequence(F.lit(1), "foreclosed")).alias("n"))
    # Half a loan below the least whole number, so that rounding can't lose a set.
    least = (-(-total * least_percent // 100) - 0.5) / max(1, total)
    sets = FPGrowth(itemsCol="items", minSupport=max(0.0, least)).fit(repeated.select("items")).freqItemsets
    sets = sets.select(F.array_sort("items").alias("profile"), F.col("freq").alias("foreclosed_loans"))
    rows = found.select("items", "loans", F.explode("items").alias("first"))
    return (
        rows.join(F.broadcast(sets.withColumn("first", F.col("profile")[0])), "first")
        .where(F.size(F.array_except("profile", "items")) == 0)
        .groupBy("profile", "foreclosed_loans")
        .agg(F.sum("loans").alias("loans"))
        .select(
            F.array_join("profile", "|").alias("profile"),
            F.size("profile").alias("items"),
            "foreclosed_loans",
            "loans",
            (F.col("foreclosed_loans") / F.col("loans")).alias("rate"),
        )
    )
