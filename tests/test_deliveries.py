"""Line checks and parsing on made-up delivered lines (invented for the test)."""

import datetime as dt

from loanscope.operators import deliveries, merge
from loanscope.sources.deliveries import check_lines

T1 = dt.datetime(2017, 1, 18, 6, 0, 0)
T2 = dt.datetime(2017, 1, 27, 6, 0, 0)

GOOD_ACQ = "100000000001|R|A BANK, N.A.|3.99|200000|360|11/2016|01/2017|80|80|1|30|700|N|P|SF|1|P|CA|945|NA|FRM|NA"
GOOD_PERF = "100000000001|01/2017|NA|3.990|199500.5|1|359|31080|0|N|NA|NA|NA|NA|NA|NA|NA|NA|NA|NA|NA|NA|NA|NA|NA|NA"


def lines(spark, rows):
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string, delivered_at timestamp")


def test_reasons(spark):
    acq, perf = "Acquisition_2016Q4_000.txt", "Performance_201701_000.txt"
    perf_fields = GOOD_PERF.split("|")
    rows = [
        (acq, 1, GOOD_ACQ, T1),
        (acq, 2, "   ", T1),
        (acq, 3, GOOD_ACQ + "|extra", T1),
        (acq, 4, "|".join(GOOD_ACQ.split("|")[:-1]), T1),
        (acq, 5, GOOD_ACQ.replace("100000000001", "100000000001.5"), T1),
        (acq, 6, GOOD_ACQ.replace("|200000|", "|2OOOOO|"), T1),
        (acq, 7, GOOD_ACQ.replace("|200000|", "|200,000|"), T1),
        (acq, 8, GOOD_ACQ.replace("100000000001", " 100000000001 "), T1),
        (acq, 9, GOOD_ACQ + "\r", T1),
        (acq, 10, "﻿" + GOOD_ACQ, T1),
        (acq, 11, GOOD_ACQ.replace("|360|", "|99999999999|"), T1),
        (acq, 12, GOOD_ACQ.replace("|3.99|", "|NA|").replace("|80|80|", "||80|"), T1),
        (perf, 1, "LOAN_ID|" + "|".join(f"FIELD_{i}" for i in range(2, 24)), T1),
        (perf, 2, GOOD_PERF, T1),
        (perf, 3, "|".join(perf_fields[:4] + ["-1.5"] + perf_fields[5:]), T1),
        (perf, 4, "", T1),
    ]
    checked = {(r.source_file, r.line_no): r.reason for r in check_lines(lines(spark, rows)).collect()}
    assert checked[(acq, 1)] is None
    assert checked[(acq, 2)] == "blank"
    assert checked[(acq, 3)] == "field_count"
    assert checked[(acq, 4)] == "field_count"
    for n in (5, 6, 7, 8, 10, 11):
        assert checked[(acq, n)] == "bad_number", n
    assert checked[(acq, 9)] is None
    assert checked[(acq, 12)] is None
    assert checked[(perf, 1)] == "field_count"
    assert checked[(perf, 2)] is None
    assert checked[(perf, 3)] == "bad_number"
    assert checked[(perf, 4)] == "blank"


def test_parse_binds_by_position_and_keeps_text(spark):
    acq = "Acquisition_2016Q4_000.txt"
    rows = [(acq, 1, GOOD_ACQ.replace("|CA|", "| ca |") + "\r", T1)]
    out = deliveries.assemble_raw_deliveries(lines(spark, rows)).first()
    assert out.id == 100000000001 and out.interest_rate == 3.99 and out.balance == 200000
    assert out.seller == "A BANK, N.A." and out.property_state == " ca "
    assert out.insurance_percentage is None and out.co_borrower_credit_score is None
    assert out.zip == "945"


def test_only_latest_delivery_counts_and_report_flags_redelivery(spark):
    perf = "Performance_201701_000.txt"
    changed = GOOD_PERF.replace("199500.5", "199000")
    rows = [(perf, 1, GOOD_PERF, T1), (perf, 2, "x", T1), (perf, 1, changed, T2)]
    parsed = deliveries.parse_performance_lines(lines(spark, rows)).collect()
    assert [(r.balance, r.delivered_at) for r in parsed] == [(199000.0, T2)]
    report = {r.delivered_at: r for r in deliveries.delivery_file_report(lines(spark, rows)).collect()}
    assert (report[T1].lines, report[T1].good_lines, report[T1].bad_lines, report[T1].redelivered) == (2, 1, 1, False)
    assert (report[T2].lines, report[T2].loans, report[T2].redelivered) == (1, 1, True)


def test_upsert_prefers_delivered_then_latest(spark):
    from loanscope.schemas import ACQUISITION_FIELDS

    ddl = ", ".join(f"{n} {t}" for n, t in ACQUISITION_FIELDS) + ", source_file string"
    base = [None] * len(ACQUISITION_FIELDS)
    old_a = tuple([7, "R", "OLD"] + base[3:]) + ("Acquisition_2012Q1_000.txt",)
    old_b = tuple([7, "R", "NEWER QUARTER"] + base[3:]) + ("Acquisition_2012Q3_000.txt",)
    only_old = tuple([8, "C", "KEEP"] + base[3:]) + ("Acquisition_2011Q4_000.txt",)
    acq = spark.createDataFrame([old_a, old_b, only_old], ddl)
    delivered = GOOD_ACQ.replace("100000000001", "7").replace("A BANK, N.A.", "DELIVERED")
    later = GOOD_ACQ.replace("100000000001", "7").replace("A BANK, N.A.", "LATER")
    dl = lines(spark, [("Acquisition_2016Q4_000.txt", 1, delivered, T1),
                       ("Acquisition_2017Q1_000.txt", 5, later, T2)])
    out = {r.id: r for r in merge.upsert_acquisition(acq, dl).collect()}
    assert out[7].seller == "LATER" and out[7].source_file == "Acquisition_2017Q1_000.txt"
    assert out[8].seller == "KEEP"
    old_only = {r.id: r.seller for r in merge.consolidated_winners(acq).collect()}
    assert old_only[7] == "NEWER QUARTER"
    diff = {(r.column_name, r.old_value, r.new_value) for r in merge.acquisition_restatement_diff(acq, dl).collect()}
    assert ("seller", "NEWER QUARTER", "LATER") in diff
    assert ("interest_rate", None, "3.99") in diff
    assert ("loan_term", None, "360") in diff
