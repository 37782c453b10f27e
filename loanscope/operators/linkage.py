"""Which acquired loan each entry of a servicer's tape is, without a common id.

Entries and loans are compared in ten fields.  How much a field's agreement
says is learned from the tables (Fellegi and Sunter's model): how often values
agree by chance follows from their frequencies, how often they agree for the
same loan from expectation-maximisation over the compared pairs.  Only pairs
that agree in all fields of one of `BLOCKS` are compared.  Two blocks have no
field in common, so a pair that differs in one field is always compared, and
the others find most pairs that differ in more.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.functions.columns import trimmed_upper
from loanscope.operators.merge import consolidated_winners
from loanscope.session import materialize

FIELDS = [
    "seller",
    "interest_rate",
    "balance",
    "loan_term",
    "origination_date",
    "ltv",
    "borrower_credit_score",
    "property_type",
    "property_state",
    "zip",
]
BLOCKS = [
    ["balance", "origination_date", "zip"],
    ["seller", "interest_rate", "ltv", "borrower_credit_score"],
    ["balance", "borrower_credit_score", "interest_rate"],
    ["origination_date", "interest_rate", "ltv", "zip"],
    ["balance", "ltv", "interest_rate", "property_state"],
    ["origination_date", "borrower_credit_score", "zip"],
]
LEAST_AGREEING = 5
LEAST_PROBABILITY = 0.5
ROUNDS = 100


def comparable(rows: DataFrame, key: str) -> DataFrame:
    """The key and the compared fields, text trimmed and in upper case."""
    types = dict(rows.dtypes)
    return rows.select(key, *[(trimmed_upper(c) if types[c] == "string" else F.col(c)).alias(c) for c in FIELDS])


def chance_agreement(tape: DataFrame, loans: DataFrame) -> np.ndarray:
    """Per field, how often the values of two arbitrary rows agree, from the values' frequencies."""

    def frequencies(rows: DataFrame, name: str) -> DataFrame:
        values = F.array(*[F.struct(F.lit(i).alias("field"), F.col(c).cast("string").alias("value")) for i, c in enumerate(FIELDS)])
        counts = rows.select(F.inline(values)).where("value is not null").groupBy("field", "value")
        return counts.agg(F.count("*").cast("double").alias(name))

    one, other = frequencies(tape, "one"), frequencies(loans, "other")
    totals = one.groupBy("field").agg(F.sum("one").alias("ones")).join(
        other.groupBy("field").agg(F.sum("other").alias("others")), "field"
    )
    both = one.join(other, ["field", "value"]).groupBy("field").agg(F.sum(F.col("one") * F.col("other")).alias("same"))
    found = np.full(len(FIELDS), 1e-9)
    for row in both.join(totals, "field").collect():
        found[row.field] = row.same / (row.ones * row.others)
    return np.clip(found, 1e-9, 1 - 1e-9)


def compared_pairs(tape: DataFrame, loans: DataFrame) -> DataFrame:
    """tape_id, id and pattern of the pairs that share a block and agree in enough fields.

    A pattern has a character per field: 1 agrees, 0 differs, - a value is missing.
    """

    def keyed(rows: DataFrame) -> DataFrame:
        def key(i: int, block: list[str]) -> Column:
            known = F.forall(F.array(*[F.col(c).isNotNull() for c in block]), lambda c: c)
            return F.when(known, F.xxhash64(F.lit(i), *[F.col(c).cast("string") for c in block]))

        keys = F.array_compact(F.array(*[key(i, block) for i, block in enumerate(BLOCKS)]))
        return rows.withColumn("block", F.explode(keys))

    one, other = keyed(tape).alias("t"), keyed(loans).alias("l")
    same = [F.col(f"t.{c}") == F.col(f"l.{c}") for c in FIELDS]
    pattern = F.concat(*[F.when(s, "1").when(~s, "0").otherwise("-") for s in same])
    agreeing = F.length(F.translate("pattern", "0-", ""))
    pairs = one.join(other, F.col("t.block") == F.col("l.block")).select("tape_id", "id", pattern.alias("pattern"))
    return pairs.where(agreeing >= LEAST_AGREEING).distinct()


def learned_weights(patterns: dict[str, int], chance: np.ndarray, entries: int, loans: int) -> tuple[dict[str, float], float]:
    """How many times likelier each pattern is for the same loan than by chance, and the share of entries with a loan.

    `patterns` counts the compared pairs by pattern; there are at most 3**10.
    """
    marks = np.array([list(p) for p in patterns]).reshape(-1, len(FIELDS))
    counts = np.array(list(patterns.values()), float)
    agrees, differs = marks == "1", marks == "0"
    same, share = np.full(len(FIELDS), 0.9), 0.5
    for _ in range(ROUNDS):
        ratios = np.where(agrees, same / chance, np.where(differs, (1 - same) / (1 - chance), 1)).prod(axis=1)
        odds = share / loans * ratios
        matched = counts * odds / (1 - share / loans + odds)
        known = (matched[:, None] * (agrees | differs)).sum(axis=0)
        before = same
        same = np.clip((matched[:, None] * agrees).sum(axis=0) / np.maximum(known, 1e-9), 0.01, 0.999)
        share = float(np.clip(matched.sum() / entries, 1e-6, 1 - 1e-6))
        if np.abs(same - before).max() < 1e-9:
            break
    return dict(zip(patterns, ratios.tolist())), share


def link_records(tape: DataFrame, acquisition: DataFrame) -> DataFrame:
    """tape_id, the id of the loan it most probably is, and match_probability; null where none reaches a half."""
    spark = tape.sparkSession
    entries = materialize(comparable(tape, "tape_id"))
    loans = materialize(comparable(consolidated_winners(acquisition), "id"))
    pairs = materialize(compared_pairs(entries, loans))
    patterns = {r.pattern: r.pairs for r in pairs.groupBy("pattern").agg(F.count("*").alias("pairs")).collect()}
    known = (entries.count(), max(1, loans.count()))
    ratios, share = learned_weights(patterns, chance_agreement(entries, loans), *known) if patterns else ({}, 0.5)
    # An entry is one of its candidates or none of them.
    weights = [(p, ratio * share / known[1] / (1 - share)) for p, ratio in ratios.items()]
    odds = spark.createDataFrame(weights, "pattern string, odds double")
    best = (
        pairs.join(F.broadcast(odds), "pattern")
        .groupBy("tape_id")
        .agg(F.sum("odds").alias("all"), F.max(F.struct("odds", (-F.col("id")).alias("minus_id"))).alias("best"))
        .withColumn("match_probability", F.col("best.odds") / (1 + F.col("all")))
        .where(F.col("match_probability") >= LEAST_PROBABILITY)
        .select("tape_id", (-F.col("best.minus_id")).alias("id"), "match_probability")
    )
    return entries.select("tape_id").join(best, "tape_id", "left")
