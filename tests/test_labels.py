"""Labelling on small loans and events built here."""

from loanscope.operators import labels
from loanscope.schemas import ACQUISITION_FIELDS, PERFORMANCE_FIELDS


def acquisition(spark, rows):
    """Loans with the given (id, channel, dti, origination_date); other fields null."""
    ddl = ", ".join(f"{n} {t}" for n, t in ACQUISITION_FIELDS) + ", source_file string"
    full = []
    for i, channel, dti, orig in rows:
        rec = {n: None for n, _ in ACQUISITION_FIELDS}
        rec.update(id=i, channel=channel, dti=dti, origination_date=orig, source_file="f")
        full.append(tuple(rec[n] for n, _ in ACQUISITION_FIELDS) + ("f",))
    return spark.createDataFrame(full, ddl)


def history(spark, rows):
    """History rows (id, reporting_period, foreclosure_date); other fields null."""
    ddl = ", ".join(f"{n} {t}" for n, t in PERFORMANCE_FIELDS) + ", source_file string"
    full = []
    for i, period, fc in rows:
        rec = {n: None for n, _ in PERFORMANCE_FIELDS}
        rec.update(id=i, reporting_period=period, foreclosure_date=fc)
        full.append(tuple(rec[n] for n, _ in PERFORMANCE_FIELDS) + ("p",))
    return spark.createDataFrame(full, ddl)


def test_label_join_keeps_loans_and_drops_orphans(spark):
    acq = acquisition(spark, [(1, "R", 20, "03/2012"), (2, None, None, "03"), (3, "C", 30, None)])
    perf = history(spark, [(1, "05/2013", "05/2013"), (1, "06/2013", "06/2013"), (9, "05/2013", "05/2013"),
                           (2, "05/2013", " "), (3, "05/2013", "")])
    out = {r.id: r for r in labels.annotate_training_table(acq, perf).collect()}
    assert sorted(out) == [1, 2, 3]
    assert [out[i].foreclosure_status for i in (1, 2, 3)] == [1, 0, 0]
    assert out[2].channel == "0" and out[2].dti == 0
    assert (out[2].origination_month, out[2].origination_year) == (3, 0)


def test_fanout_repeats_loans_per_event(spark):
    acq = acquisition(spark, [(1, "R", 20, "03/2012"), (2, "R", 20, "03/2012"), (3, "R", 20, "03/2012")])
    perf = history(spark, [(1, "05/2013", "05/2013"), (1, "06/2013", "06/2013"), (9, "05/2013", "05/2013"),
                           (2, "05/2013", " ")])
    got = sorted((r.id, r.foreclosure_status) for r in labels.annotate_with_event_fanout(acq, perf).collect())
    assert got == [(1, 1), (1, 1), (2, 0), (3, 0)]


def test_fanout_chunking_of_hot_keys_gives_the_same_rows(spark):
    acq = acquisition(spark, [(1, "R", 20, "03/2012"), (2, "R", 20, "03/2012")])
    events = [(1, f"{m:02d}/2013", "05/2013") for m in range(1, 13)] * 3 + [(1, "01/2014", "")] * 5
    perf = history(spark, events)
    small = labels.annotate_with_event_fanout(acq, perf, chunk_rows=4)
    large = labels.annotate_with_event_fanout(acq, perf)

    def key(df):
        return sorted((r.id, r.foreclosure_status) for r in df.collect())

    assert key(small) == key(large)
    assert key(large).count((1, 1)) == 36 and key(large).count((1, 0)) == 5


def test_loan_labels_count_every_nonblank_event(spark):
    perf = history(spark, [(1, "05/2013", "05/2013"), (1, "05/2013", "05/2013"), (2, "05/2013", " "),
                           (3, "05/2013", None)])
    got = sorted(tuple(r) for r in labels.loan_labels(perf).collect())
    assert got == [(1, 1, 2), (2, 0, 0), (3, 0, 0)]


def test_events_keep_blank_dates(spark):
    perf = history(spark, [(1, "05/2013", "05/2013"), (2, "05/2013", " "), (3, "05/2013", None)])
    assert sorted(r.id for r in labels.foreclosure_events(perf).collect()) == [1, 2]
