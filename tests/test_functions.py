"""Column rules on small rows built here, odd values included."""

from pyspark.sql import functions as F

from loanscope.functions.columns import (
    date_part,
    foreclosure_flag,
    month_start,
    normalize_name,
    read_decimal_int,
    read_money,
    vintage_year,
    whole_number,
)
from loanscope.functions.split import train_flag
from loanscope.model.features import model_feature_casts


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {typ}")


def test_date_parts(spark):
    df = one_col(spark, ["03/2012", "03", None, "2012-03", "", "3/2012", "x/2012"])
    got = [tuple(r) for r in df.select(date_part("x", 0), date_part("x", 1)).collect()]
    assert got == [(3, 2012), (3, None), (None, None), (None, None), (None, None), (3, 2012), (None, 2012)]


def test_month_start_reads_both_period_forms(spark):
    import datetime as dt

    df = one_col(spark, ["05/2013", "05/01/2013", "13/2013", "2013-05", "05", None, " 5/2013"])
    got = [r[0] for r in df.select(month_start("x")).collect()]
    d = dt.date(2013, 5, 1)
    assert got == [d, d, None, None, None, None, d]


def test_foreclosure_status_blank_and_null_are_zero(spark):
    df = one_col(spark, ["05/2013", "", " ", None])
    assert [r[0] for r in df.select(foreclosure_flag("x")).collect()] == [1, 0, 0, 0]


def test_whole_number_ignores_unknown(spark):
    df = one_col(spark, ["0", " 3 ", "X", None, "1.5", "-1"])
    assert [r[0] for r in df.select(whole_number("x")).collect()] == [0, 3, None, None, None, None]


def test_truncating_reads(spark):
    df = one_col(spark, ["12.7", "007", "x", None, "-2.9", "99999999999"])
    assert [r[0] for r in df.select(read_decimal_int("x")).collect()] == [12, 7, None, None, -2, None]


def test_vintage_year(spark):
    df = one_col(spark, ["03/2012", "3/2012", "2012-03", "03", "", None])
    assert [r[0] for r in df.select(vintage_year("x")).collect()] == [2012, 2012, None, None, None, None]


def test_seller_normalisation(spark):
    df = one_col(spark, ["  Blue  Heron bank ", "BLUE HERON BANK", "blue heron\tbank"])
    got = [r[0] for r in df.select(normalize_name("x")).collect()]
    assert got[0] == got[1] == "BLUE HERON BANK"


def test_money_is_exact_and_unreadable_is_zero(spark):
    df = one_col(spark, ["1234.56", "12,500", None, " 7.10 "])
    got = [str(r[0]) for r in df.select(read_money("x")).collect()]
    assert got == ["1234.56", "0.00", "0.00", "7.10"]


def test_feature_casts_keep_zip_text_and_rate(spark):
    rows = [(1, "007", "12.7", 3.99)]
    df = spark.createDataFrame(rows, "id bigint, zip string, insurance_percentage string, interest_rate double")
    for c, t in [("balance", "bigint"), ("loan_term", "int"), ("ltv", "int"), ("cltv", "int"),
                 ("borrower_count", "int"), ("dti", "int"), ("borrower_credit_score", "int"), ("unit_count", "int")]:
        df = df.withColumn(c, F.lit(None).cast(t))
    r = model_feature_casts(df).first()
    assert r["zip_int"] == 7
    assert r["insurance_percentage_double"] == 12.7
    assert r["insurance_percentage_int"] == 12
    assert r["interest_rate_double"] == 3.99
    assert r["dti_int"] is None


def test_split_is_independent_of_partitioning(spark):
    ids = spark.range(0, 5000).withColumnRenamed("id", "id")
    one = {r.id: r.f for r in ids.coalesce(1).select("id", train_flag("id").alias("f")).collect()}
    four = {r.id: r.f for r in ids.repartition(4).select("id", train_flag("id").alias("f")).collect()}
    assert one == four
    share = sum(one.values()) / len(one)
    assert 0.65 < share < 0.75


def test_split_matches_salted_md5_rule(spark):
    import hashlib

    from loanscope.functions.split import hash_bucket

    ids = [1, 100695393240, 987654321012]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    got = [r[0] for r in df.select(hash_bucket("id")).collect()]
    want = [int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 100 for i in ids]
    assert got == want
