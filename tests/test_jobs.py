"""Output jobs: write modes, raw file scans and restartable runs."""

import datetime
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from loanscope.operators import deliveries, labels, merge, quality
from loanscope.plans import jobs
from loanscope.schemas import ACQUISITION_SCHEMA
from loanscope.sources import scan_acquisition, scan_header_csv, write_csv
from loanscope.sources.sinks import write_delimited
from loanscope.sources.storage import publish, read_current
from loanscope.sources.tables import load_tables


def test_existing_target_fails_unless_overwrite(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/events"
    perf = load_tables(spark, sf001).performance
    jobs.extract_foreclosures_job(perf, out)
    with pytest.raises(AnalysisException):
        jobs.extract_foreclosures_job(perf, out)
    jobs.extract_foreclosures_job(perf, out, mode="overwrite")
    assert spark.read.parquet(out).count() == perf.where("foreclosure_date IS NOT NULL").count()


def test_raw_scan_pads_short_rows_and_reads_wide_ids(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up delivery lines for the test: one full, one short, one with a bad number.
    full = "123456789012|R|A BANK, N.A.|3.99|200000|360|11/2016|01/2017|80|80|1|30|700|N|P|SF|1|P|CA|007|12.7|FRM|NA"
    short = "123456789013|C|B BANK|4.5"
    bad = full.replace("123456789012", "123456789014").replace("|30|", "|x|")
    with open(os.path.join(folder, "Acquisition_2016Q4.txt"), "w") as f:
        f.write("\n".join([full, short, bad]) + "\n")
    rows = {r.id: r for r in scan_acquisition(spark, os.path.join(folder, "Acquisition_*.txt")).collect()}
    assert rows[123456789012].interest_rate == 3.99 and rows[123456789012].zip == "007"
    assert rows[123456789012].co_borrower_credit_score is None
    assert rows[123456789013].balance is None
    assert rows[123456789014].dti is None
    out = folder + "/csv"
    write_csv(scan_acquisition(spark, os.path.join(folder, "Acquisition_*.txt")), out)
    back = {r.id: r.seller for r in scan_header_csv(spark, out).collect()}
    assert back["123456789012"] == "A BANK, N.A."


def test_publish_switches_versions_only_when_complete(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    publish(spark.createDataFrame([(1,)], "x int"), base)
    publish(spark.createDataFrame([(2,), (3,)], "x int"), base)
    assert sorted(r.x for r in read_current(spark, base).collect()) == [2, 3]


def test_end_to_end_resumes_after_a_stop(spark, sf001):
    t = load_tables(spark, sf001)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/e2e"
    first = jobs.end_to_end_job(spark, t.acquisition, t.performance, t.delivery_lines, work).first()
    # A stopped run: the last two stages lost their outputs' commit markers.
    os.remove(f"{work}/metrics/_SUCCESS")
    mtime = os.path.getmtime(f"{work}/training_table/_SUCCESS")
    again = jobs.end_to_end_job(spark, t.acquisition, t.performance, t.delivery_lines, work).first()
    assert os.path.getmtime(f"{work}/training_table/_SUCCESS") == mtime
    assert (again.n_train, again.n_test, again.test_positives) == (first.n_train, first.n_test, first.test_positives)
    assert abs(again.auc_score - first.auc_score) < 1e-12
    with pytest.raises(FileExistsError):
        jobs.end_to_end_job(spark, t.acquisition, t.performance, t.delivery_lines, work, resume=False)
    # Other inputs never give the stored results.
    half = t.acquisition.where("id % 2 = 0")
    with pytest.raises(FileExistsError):
        jobs.end_to_end_job(spark, half, t.performance, t.delivery_lines, work)
    changed = jobs.end_to_end_job(spark, half, t.performance, t.delivery_lines, work, mode="overwrite").first()
    assert changed.n_train < first.n_train


def test_compacting_keeps_rows_in_one_file(spark, sf001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.createDataFrame([(1, ""), (2, None), (2, None), (3, " É ")], "id long, v string")
    rows.repartition(3).write.parquet(f"{work}/many")
    target = jobs.compact_job(spark, f"{work}/many", f"{work}/one")
    assert len([f for f in os.listdir(target) if f.endswith(".parquet")]) == 1
    assert sorted(map(str, spark.read.parquet(target).collect())) == sorted(map(str, rows.collect()))
    with pytest.raises(AnalysisException):
        jobs.compact_job(spark, f"{work}/many", target)
    loans = jobs.run_compact_files(spark, sf001)
    assert loans.exceptAll(load_tables(spark, sf001).acquisition).isEmpty()
    assert jobs.run_scan_parquet(spark, sf001).count() == jobs.run_project_model_columns(spark, sf001).count()


def test_compressed_raw_files_scan_back_whole(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.range(5000).selectExpr("id", *[f"cast(null as {f.dataType.simpleString()}) {f.name}" for f in ACQUISITION_SCHEMA[1:]])
    rows = rows.withColumns({"channel": F.lit(""), "seller": F.lit(" É | \"x\" ")}).coalesce(1)
    sizes = {}
    for kind in ("none", "gzip"):
        write_delimited(rows, f"{work}/{kind}", rows_per_file=2000, compression=kind)
        files = [f for f in os.listdir(f"{work}/{kind}") if f.startswith("part-")]
        assert len(files) == 3
        sizes[kind] = sum(os.path.getsize(f"{work}/{kind}/{f}") for f in files)
        found = scan_acquisition(spark, f"{work}/{kind}/part-*")
        assert sorted(map(str, found.collect())) == sorted(map(str, rows.collect()))
    assert sizes["gzip"] < sizes["none"] / 5


def test_numbers_are_read_strictly(spark):
    from loanscope.functions import date_part

    rows = spark.createDataFrame([(t,) for t in ("03/2012", "3f/2012", "12d/1", "0x1p3/1", "NaN/1", "1.5/1")], "t string")
    assert [r[0] for r in rows.select(date_part("t", 0)).collect()] == [3, None, None, None, None, 1]


def test_one_carriage_return_is_removed(spark):
    from loanscope.sources.deliveries import _text

    rows = spark.createDataFrame([("a\r",), ("a\r\r",), ("a",)], "t string")
    assert [r[0] for r in rows.select(_text(rows.t)).collect()] == ["a", "a\r", "a"]


def test_assemble_deliveries_writes_loans_events_and_quarantine(spark, sf001):
    lines = load_tables(spark, sf001).delivery_lines
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/assembled"
    paths = jobs.assemble_deliveries_job(lines, out)
    assert spark.read.parquet(paths["loans"]).count() == deliveries.assemble_raw_deliveries(lines).count()
    assert spark.read.parquet(paths["quarantine"]).count() == deliveries.reject_malformed_lines(lines).count()
    events = spark.read.parquet(paths["foreclosure_events"])
    assert events.columns == ["id", "foreclosure_date"]
    assert events.count() == deliveries.delivered_foreclosure_events(lines).count()
    with pytest.raises(AnalysisException):
        jobs.assemble_deliveries_job(lines, out)


def test_refresh_publishes_the_merged_training_table(spark, sf001):
    t = load_tables(spark, sf001)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/training"
    jobs.refresh_training_job(t.acquisition, t.performance, t.delivery_lines, base)
    current = read_current(spark, base)
    loans = merge.upsert_acquisition(t.acquisition, t.delivery_lines)
    expected = labels.annotate_training_table(loans, merge.merge_performance_history(t.performance, t.delivery_lines))
    assert current.count() == expected.count()
    assert current.exceptAll(expected).count() == 0


def test_stream_processor_runs_continuously(spark):
    import time

    from loanscope.streaming import DeliveryProcessor

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # A made-up one-line delivery for the test.
    line = "7|01/2017|NA|3.5|1000|1|359|31080|0|N|" + "|".join(["NA"] * 16)
    spark.createDataFrame(
        [("Performance_201701_000.txt", 1, line, datetime.datetime(2017, 2, 1))],
        "source_file string, line_no bigint, line string, delivered_at timestamp",
    ).write.parquet(f"{root}/landing")
    query = DeliveryProcessor(spark, f"{root}/landing", f"{root}/state").start(every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    time.sleep(0.1)
    assert spark.read.parquet(f"{root}/state/history").count() == 1


def test_parsed_history_fails_on_an_existing_target_and_reruns_whole(spark, sf001, scratch):
    lines = load_tables(spark, sf001).delivery_lines
    target = f"{scratch}/parsed-history"
    count = spark.read.parquet(jobs.parse_history_job(lines, target)["history"]).count()
    with pytest.raises(AnalysisException):
        jobs.parse_history_job(lines, target)
    again = jobs.parse_history_job(lines, target, mode="overwrite")
    assert spark.read.parquet(again["history"]).count() == count > 0
    assert spark.read.parquet(again["quarantine"]).count() > 0


def test_checked_and_merged_lines_are_stored_beside_what_is_set_aside(spark, sf001, scratch):
    lines = load_tables(spark, sf001).delivery_lines
    paths = jobs.check_lines_job(lines, f"{scratch}/checked")
    counts = {name: spark.read.parquet(path).count() for name, path in paths.items()}
    assert counts == {
        "quarantine": deliveries.reject_malformed_lines(lines).count(),
        "loans": deliveries.assemble_raw_deliveries(lines).count(),
        "history": deliveries.parse_performance_lines(lines).count(),
    }

    # Made-up lines for the test: one names a loan, two don't.
    tail = "|R|A BANK|3.99|200000|360|11/2016|01/2017|80|80|1|30|700|N|P|SF|1|P|CA|007|12.7|FRM|NA"
    rows = [("Acquisition_2016Q4_000.txt", i, text + tail, datetime.datetime(2017, 1, 1)) for i, text in enumerate(["7", "NA", ""])]
    made = spark.createDataFrame(rows, lines.schema)
    loans = load_tables(spark, sf001).acquisition.limit(0)
    paths = jobs.upsert_job(loans, made, f"{scratch}/merged")
    assert [r.id for r in spark.read.parquet(paths["loans"]).collect()] == [7]
    assert sorted(r.line_no for r in spark.read.parquet(paths["lines_without_id"]).collect()) == [1, 2]


def test_a_line_break_after_a_date_is_malformed(spark, sf001):
    t = load_tables(spark, sf001)
    rows = t.acquisition.limit(3).selectExpr("* except (origination_date)", "'03/2012\n' as origination_date")
    found = quality.malformed_date_values({"acquisition": rows, "performance": t.performance.limit(0)}).collect()
    assert ("origination_date", "03/2012\n", 3) in [(r.column_name, r.value, r.rows) for r in found]


def test_inputs_are_told_apart_without_reading_them(spark, sf001):
    t = load_tables(spark, sf001)
    same = jobs.input_fingerprint(t.acquisition, t.performance)
    assert same == jobs.input_fingerprint(t.acquisition, t.performance)
    assert same != jobs.input_fingerprint(t.acquisition.where("id > 5"), t.performance)
    made = [spark.createDataFrame([(i,)], "x int") for i in (1, 1, 2)]
    assert [jobs.input_fingerprint(df) == jobs.input_fingerprint(made[0]) for df in made] == [True, True, False]
