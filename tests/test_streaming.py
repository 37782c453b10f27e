"""The delivery stream processor on made-up deliveries (invented for the test):
restarts, replays, re-deliveries and late lines."""

import datetime as dt
import tempfile

from loanscope import streaming
from loanscope.streaming import DeliveryProcessor


def perf_line(loan, period, status="0", fc="NA"):
    fields = [str(loan), period, "NA", "3.5", "1000.5", "1", "359", "31080", status, "N",
              "NA", "NA", "NA", fc] + ["NA"] * 12
    return "|".join(fields)


D1 = ("Performance_201701_000.txt", dt.datetime(2017, 2, 20))
D2 = ("Performance_201705_000.txt", dt.datetime(2017, 6, 20))
D3 = ("Performance_201706_000.txt", dt.datetime(2017, 7, 20))
D4 = ("Performance_201701_000.txt", dt.datetime(2017, 7, 29))

DELIVERIES = [
    (D1, [perf_line(1, "01/2017"), perf_line(2, "01/2017", "2"), "bad|line"]),
    (D2, [perf_line(1, "05/2017", "3", "05/2017"), perf_line(2, "05/2017")]),
    (D3, [perf_line(1, "06/2017", "4", "06/2017"), perf_line(2, "02/2017", "2"), perf_line(3, "03/2017", "2")]),
    (D4, [perf_line(9, "01/2017", "7", "01/2017")]),
]


def frame(spark, group):
    rows = [(f, i + 1, line, t) for (f, t), ls in group for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string, delivered_at timestamp")


def run(spark, groups):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    proc = DeliveryProcessor(spark, f"{root}/landing", f"{root}/state")
    for g in groups:
        frame(spark, g).write.mode("append").parquet(f"{root}/landing")
        proc.run_available()
    return proc


def results(spark, state):
    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    return {
        "history": rows(streaming.read_stream_history(spark, state)),
        "quarantine": rows(streaming.read_quarantine(spark, state)),
        "alerts": rows(streaming.read_alerts(spark, state)),
        "late": rows(streaming.read_late_lines(spark, state)),
        "counts": rows(streaming.read_delinquency_counts(spark, state)),
        "status": rows(streaming.read_latest_status(spark, state)),
        "silent": rows(streaming.read_silent_loans(spark, state)),
    }


def test_stream_results_and_restarts(spark):
    once = results(spark, run(spark, [DELIVERIES]).state_dir)
    state = run(spark, [[d] for d in DELIVERIES]).state_dir
    assert once == results(spark, state)
    # The third delivery has all loans, and the fourth is a repeat, so no part is older or newer.
    assert all("batch_id=2/" in file for file in streaming.read_latest_status(spark, state).inputFiles())

    assert len(once["history"]) == 7
    assert all(r[-2] != "Performance_201701_000.txt" or r[0] != 9 for r in once["history"])
    assert once["quarantine"] == [("Performance_201701_000.txt", 3, "bad|line", "field_count", D1[1])]
    assert [(r[0], r[1], r[2]) for r in once["alerts"]] == [(1, "05/2017", "Performance_201705_000.txt")]
    assert once["late"] == [("Performance_201706_000.txt", 2, 2, dt.date(2017, 2, 1), dt.date(2017, 3, 1))]
    counts = {r[0]: r[1:] for r in once["counts"]}
    assert counts == {
        dt.date(2017, 1, 1): (2, 1),
        dt.date(2017, 3, 1): (1, 1),
        dt.date(2017, 5, 1): (2, 1),
        dt.date(2017, 6, 1): (1, 1),
    }
    assert once["silent"] == []
    status = {r[0]: (r[1], r[2]) for r in once["status"]}
    assert status == {1: (dt.date(2017, 6, 1), "4"), 2: (dt.date(2017, 5, 1), "0"), 3: (dt.date(2017, 3, 1), "2")}


def test_replayed_batch_rewrites_only_its_own_output(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    proc = DeliveryProcessor(spark, f"{root}/landing", f"{root}/state")
    proc.process_batch(frame(spark, DELIVERIES[:2]), 0)
    proc.process_batch(frame(spark, DELIVERIES[2:]), 1)
    first = results(spark, proc.state_dir)
    proc.process_batch(frame(spark, DELIVERIES[2:]), 1)
    assert results(spark, proc.state_dir) == first


def test_loans_that_stop_being_reported_raise_one_alert_per_last_month(spark):
    def delivery(month, loans, code="NA"):
        lines = [perf_line(i, f"{month:02d}/2017").replace("|N|NA|", f"|N|{code if i == 4 else 'NA'}|") for i in loans]
        return ((f"Performance_2017{month:02d}_000.txt", dt.datetime(2017, month + 1, 20)), lines)

    # Loan 2 stops in January and again in May, loan 3 in February, loan 4 ends in January.
    deliveries = [delivery(1, [1, 2, 3, 4], "01"), delivery(2, [1, 3]), delivery(3, [1]), delivery(4, [1])]
    deliveries += [delivery(5, [1, 2]), delivery(6, [1]), delivery(7, [1]), delivery(8, [1]), delivery(9, [1])]
    expected = [(2, 1, 4), (2, 5, 8), (3, 2, 5)]
    for groups in ([deliveries], [[d] for d in deliveries[:4]] + [deliveries[4:]]):
        found = streaming.read_silent_loans(spark, run(spark, groups).state_dir).collect()
        assert sorted((r.id, r.last_month.month, r.latest_month.month) for r in found) == expected
        assert all(r.alerted_at == dt.datetime(2017, r.latest_month.month + 1, 20) for r in found)


def test_a_batch_rewrites_only_the_parts_of_its_loans(spark):
    first = ((D1[0], D1[1]), [perf_line(i, "01/2017") for i in range(200)])
    second = ((D2[0], D2[1]), [perf_line(7, "02/2017")])
    files = streaming.read_latest_status(spark, run(spark, [[first], [second]]).state_dir).inputFiles()
    assert len({f.split("part=")[1].split("/")[0] for f in files if "batch_id=1/" in f}) == 1
    assert len({f.split("part=")[1].split("/")[0] for f in files if "batch_id=0/" in f}) > 40
