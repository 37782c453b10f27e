"""A restartable stream processor for delivered loan files.

Delivered files land as Parquet rows of (source_file, line_no, line,
delivered_at) in a landing folder.  A file-source stream picks them up and
`foreachBatch` runs ordinary DataFrame jobs per micro-batch:

* a later delivery of an already processed file is ignored;
* lines are checked and parsed; bad lines go to the quarantine and good
  history lines are appended to the history table;
* the first foreclosure line of each loan raises one alert;
* a watermark two months behind the latest month seen before a delivery
  drops late lines (recorded) and keeps distinct (month, loan) pairs, from
  which running monthly counts are updated;
* each loan's latest status is merged into a status table;
* a running loan that stops being reported raises one alert.

Every output of batch N is written to `<table>/batch_id=N` with overwrite, and
every read of earlier state takes only `batch_id < N`, so a batch replayed
after a failure rewrites exactly its own output: together with the stream
checkpoint this gives exactly-once results across restarts.  Deliveries are
handled in (delivered_at, source_file) order inside a micro-batch too, so
the results do not depend on how arrivals are cut into micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanscope.functions.columns import is_foreclosure, month_start, whole_number
from loanscope.schemas import DELIVERY_LINES_SCHEMA
from loanscope.sources.deliveries import bad_lines, check_lines, parse_history_lines
from loanscope.sources.storage import exists, folder_names, is_complete

# Lines older than the latest month seen, less this many months, are late.
WATERMARK_MONTHS = 2
# A running loan is silent once its last report lies so many months back.
SILENT_MONTHS = 3
# Tables of one row per loan are divided into so many parts by a hash of the id.
PARTS = 64


def _empty(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)


def _prior(spark: SparkSession, root: str, table: str, batch_id: int, ddl: str) -> DataFrame:
    """Rows of `table` written by batches before `batch_id` (empty when none)."""
    schema = ddl + ", batch_id int"
    if not exists(spark, f"{root}/{table}"):
        return _empty(spark, schema)
    df = spark.read.schema(schema).option("basePath", f"{root}/{table}").parquet(f"{root}/{table}")
    return df.where(F.col("batch_id") < batch_id)


def _latest_snapshot(spark: SparkSession, root: str, table: str, ddl: str, before: int | None = None) -> DataFrame:
    """The newest complete snapshot of `table`, of a batch before `before` if given (empty when none).

    Every batch writes a full snapshot, so only one folder is read.
    """
    batches = [
        int(name.removeprefix("batch_id="))
        for name in folder_names(spark, f"{root}/{table}")
        if name.startswith("batch_id=") and is_complete(spark, f"{root}/{table}/{name}")
    ]
    batches = [b for b in batches if before is None or b < before]
    if not batches:
        return _empty(spark, ddl)
    return spark.read.schema(ddl).parquet(f"{root}/{table}/batch_id={max(batches)}")


def _part() -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(PARTS)).cast("int")


def _newest_parts(
    spark: SparkSession, root: str, table: str, ddl: str, before: int | None = None, parts: list[int] | None = None
) -> DataFrame:
    """The current rows of a table of loans: each part from the last batch that wrote it.

    `before` leaves later batches out, `parts` the parts not named.
    """
    names = [n for n in folder_names(spark, f"{root}/{table}") if n.startswith("batch_id=")]
    newest = {}
    for batch in sorted((int(n.removeprefix("batch_id=")) for n in names), reverse=True):
        folder = f"{root}/{table}/batch_id={batch}"
        if (before is None or batch < before) and is_complete(spark, folder):
            for name in folder_names(spark, folder):
                if name.startswith("part="):
                    newest.setdefault(int(name.removeprefix("part=")), f"{folder}/{name}")
    paths = [path for part, path in newest.items() if parts is None or part in parts]
    return spark.read.schema(ddl).parquet(*paths) if paths else _empty(spark, ddl)


def _write_changed_parts(
    spark: SparkSession, root: str, table: str, batch_id: int, ddl: str, new: DataFrame, merge: Callable[[DataFrame], DataFrame]
) -> None:
    """Merge `new` rows into the parts their loans are in, and write only those.

    `merge` reduces old and new rows together to one row per loan.
    """
    parts = [r[0] for r in new.select(_part().alias("part")).distinct().collect()]
    both = _newest_parts(spark, root, table, ddl, batch_id, parts).unionByName(new)
    _write(merge(both).withColumn("part", _part()).repartition("part"), root, table, batch_id, partition_by="part")


def _write(df: DataFrame, root: str, table: str, batch_id: int, partition_by: str | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(f"{root}/{table}/batch_id={batch_id}")


_DELIVERY_DDL = "source_file string, delivered_at timestamp, max_month date"
_ALERT_DDL = "id bigint, foreclosure_date string, source_file string, line_no bigint, delivered_at timestamp"
_PAIR_DDL = "month date, id bigint, d60 int"
_COUNT_DDL = "month date, loans bigint, loans_60_plus bigint"
_STATUS_DDL = (
    "id bigint, month date, delinquency_status string, zero_balance_code string, balance double, "
    "source_file string, line_no bigint, delivered_at timestamp"
)
_ACTIVITY_DDL = "id bigint, last_month date, closed boolean"
_SILENT_DDL = "id bigint, last_month date, latest_month date, alerted_at timestamp"


@dataclass
class DeliveryProcessor:
    """Processes a landing folder of delivery lines into state tables under `state_dir`."""

    spark: SparkSession
    landing_dir: str
    state_dir: str

    def stream(self) -> DataFrame:
        return (
            self.spark.readStream.schema(DELIVERY_LINES_SCHEMA)
            .format("parquet")
            .load(self.landing_dir)
        )

    def _writer(self):
        return (
            self.stream()
            .writeStream.queryName(f"deliveries-{abs(hash(self.state_dir)) % 10**8}")
            .foreachBatch(self.process_batch)
            .option("checkpointLocation", f"{self.state_dir}/_checkpoint")
        )

    def run_available(self) -> None:
        """Process every file that has landed, then stop (restartable)."""
        self._writer().trigger(availableNow=True).start().awaitTermination()

    def start(self, every: str = "5 minutes"):
        """Run continuously, checking the landing folder every `every`; returns the query."""
        return self._writer().trigger(processingTime=every).start()

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark, root = self.spark, self.state_dir
        # Lines compress well: without this a few tasks would check them all.
        batch = batch.repartition("source_file", "line_no").persist()
        try:
            self._process(spark, root, batch, batch_id)
        finally:
            batch.unpersist()

    def _process(self, spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
        prior_deliveries = _prior(spark, root, "deliveries", batch_id, _DELIVERY_DDL)

        # First delivery of each file wins; one row per delivery, a small table.
        arrivals = batch.groupBy("source_file", "delivered_at").agg(F.lit(1).alias("_n")).drop("_n")
        known_first = prior_deliveries.groupBy("source_file").agg(
            F.min("delivered_at").alias("_first")
        )
        first = (
            arrivals.groupBy("source_file")
            .agg(F.min("delivered_at").alias("_batch_first"))
            .join(known_first, "source_file", "left")
            .select("source_file", F.least("_first", "_batch_first").alias("delivered_at"))
        )
        accepted = arrivals.join(first, ["source_file", "delivered_at"])
        lines = batch.join(accepted, ["source_file", "delivered_at"], "left_semi")

        checked = check_lines(lines)
        _write(bad_lines(checked, "delivered_at"), root, "quarantine", batch_id)
        parsed = parse_history_lines(checked)
        _write(parsed, root, "history", batch_id)
        parsed = spark.read.parquet(f"{root}/history/batch_id={batch_id}").withColumn(
            "month", month_start("reporting_period")
        )

        self._alerts(spark, root, parsed, batch_id)
        delivery_months = self._watermark(spark, root, parsed, accepted, prior_deliveries, batch_id)
        self._status(spark, root, parsed, batch_id)
        self._silence(spark, root, parsed, batch_id)
        # Registered last: the batch's deliveries with the latest month each carried.
        _write(delivery_months, root, "deliveries", batch_id)

    def _alerts(self, spark, root, parsed: DataFrame, batch_id: int) -> None:
        raised = _prior(spark, root, "alerts", batch_id, _ALERT_DDL).select("id")
        first = (
            parsed.where(is_foreclosure("foreclosure_date") & F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.min(F.struct("delivered_at", "source_file", "line_no", "foreclosure_date")).alias("f"))
            .join(raised.hint("merge"), "id", "left_anti")
            .select(
                "id",
                "f.foreclosure_date",
                "f.source_file",
                "f.line_no",
                "f.delivered_at",
            )
        )
        _write(first, root, "alerts", batch_id)

    def _watermark(self, spark, root, parsed, accepted, prior_deliveries, batch_id) -> DataFrame:
        dated = parsed.where(F.col("month").isNotNull())
        per_delivery = accepted.join(
            dated.groupBy("source_file", "delivered_at").agg(F.max("month").alias("max_month")),
            ["source_file", "delivered_at"],
            "left",
        )
        prior_max = prior_deliveries.agg(F.max("max_month").alias("_prior")).first()["_prior"]
        # Deliveries of this batch in arrival order; one row each.
        order = Window.orderBy("delivered_at", "source_file").rowsBetween(Window.unboundedPreceding, -1)
        seen = F.greatest(F.max("max_month").over(order), F.lit(prior_max).cast("date"))
        marks = per_delivery.select(
            "source_file",
            "delivered_at",
            "max_month",
            F.add_months(seen, -WATERMARK_MONTHS).alias("watermark"),
        )
        lines = dated.join(F.broadcast(marks.select("source_file", "delivered_at", "watermark")),
                           ["source_file", "delivered_at"])
        is_late = F.col("watermark").isNotNull() & (F.col("month") < F.col("watermark"))
        _write(
            lines.where(is_late).select("source_file", "line_no", "id", "month", "watermark"),
            root,
            "late",
            batch_id,
        )
        kept = lines.where(~is_late & F.col("id").isNotNull())
        pairs = kept.groupBy("month", "id").agg(
            F.max(F.coalesce(whole_number("delinquency_status") >= 2, F.lit(False)).cast("int")).alias("d60")
        )
        # Partitioned by month: later batches read only months still open
        # (at or after their watermark), so closed months are never scanned.
        _write(pairs, root, "pairs", batch_id, partition_by="month")
        pairs = spark.read.schema(_PAIR_DDL).parquet(f"{root}/pairs/batch_id={batch_id}").select(
            "month", "id", "d60"
        )

        # Only months at or after the batch's lowest watermark can gain pairs.
        low = marks.agg(F.min("watermark")).first()[0]
        prior_pairs = _prior(spark, root, "pairs", batch_id, _PAIR_DDL)
        if low is not None:
            prior_pairs = prior_pairs.where(F.col("month") >= F.lit(low))
        prior_pairs = prior_pairs.groupBy("month", "id").agg(F.max("d60").alias("pd60"))
        delta = (
            pairs.join(prior_pairs.hint("merge"), ["month", "id"], "left")
            .groupBy("month")
            .agg(
                F.sum(F.when(F.col("pd60").isNull(), 1).otherwise(0)).cast("bigint").alias("dl"),
                F.sum(
                    F.when((F.col("d60") == 1) & (F.coalesce(F.col("pd60"), F.lit(0)) == 0), 1).otherwise(0)
                ).cast("bigint").alias("d6"),
            )
        )
        counts = _latest_snapshot(spark, root, "counts", _COUNT_DDL, before=batch_id)
        updated = counts.join(delta, "month", "full").select(
            "month",
            (F.coalesce("loans", F.lit(0)) + F.coalesce("dl", F.lit(0))).cast("bigint").alias("loans"),
            (F.coalesce("loans_60_plus", F.lit(0)) + F.coalesce("d6", F.lit(0)))
            .cast("bigint")
            .alias("loans_60_plus"),
        )
        _write(updated, root, "counts", batch_id)
        return marks.select("source_file", "delivered_at", "max_month")

    def _status(self, spark, root, parsed: DataFrame, batch_id: int) -> None:
        cols = ["month", "delivered_at", "line_no", "delinquency_status", "zero_balance_code",
                "balance", "source_file"]
        candidates = parsed.where(F.col("month").isNotNull() & F.col("id").isNotNull()).select("id", *cols)

        def latest(rows: DataFrame) -> DataFrame:
            best = rows.groupBy("id").agg(F.max(F.struct(*cols)).alias("s"))
            return best.select("id", *[F.col(f"s.{c}").alias(c) for c in cols])

        _write_changed_parts(spark, root, "status", batch_id, _STATUS_DDL, candidates, latest)

    def _silence(self, spark, root, parsed: DataFrame, batch_id: int) -> None:
        """Alert once for each loan that neither ended nor was reported for `SILENT_MONTHS`.

        Every delivery moves the latest month seen, `latest`.  A loan's reports
        follow one another in a window; between two of them the first delivery
        that leaves the last reported month far enough behind raises the alert.
        """
        rows = parsed.where(F.col("month").isNotNull() & F.col("id").isNotNull())
        prior = _latest_snapshot(spark, root, "latest_month", "latest date", before=batch_id).agg(F.max("latest")).first()[0]
        # One row per delivery.
        order = Window.orderBy("delivered_at", "source_file")
        seen = F.max("latest").over(order.rowsBetween(Window.unboundedPreceding, 0))
        marks = rows.groupBy("delivered_at", "source_file").agg(F.max("month").alias("latest")).select(
            "delivered_at",
            "source_file",
            F.row_number().over(order).alias("place"),
            F.greatest(seen, F.lit(prior).cast("date")).alias("latest"),
        )
        marks = marks.persist()
        _write(marks.select("latest").unionByName(spark.createDataFrame([(prior,)], "latest date")), root, "latest_month", batch_id)

        kept = rows.join(F.broadcast(marks), ["delivered_at", "source_file"]).where(
            F.col("month") >= F.add_months("latest", -WATERMARK_MONTHS)
        )
        reports = kept.groupBy("id", "place").agg(
            F.max("month").alias("last_month"), F.bool_or(is_foreclosure("zero_balance_code")).alias("closed")
        )
        known = _newest_parts(spark, root, "activity", _ACTIVITY_DDL, batch_id).withColumn("place", F.lit(0))
        by_loan = Window.partitionBy("id").orderBy("place")
        upto = by_loan.rowsBetween(Window.unboundedPreceding, 0)
        deliveries = marks.agg(F.array_sort(F.collect_list(F.struct("place", "latest", "delivered_at")))).scalar()
        last = F.col("last_month")
        late = F.filter(
            "deliveries",
            lambda d: (d.place >= F.col("place"))
            & (d.place < F.coalesce("next", d.place + 1))
            & (F.add_months(last, SILENT_MONTHS) <= d.latest),
        )
        silent = (
            known.unionByName(reports)
            .select(
                "id",
                "place",
                F.max("last_month").over(upto).alias("last_month"),
                F.max("closed").over(upto).alias("closed"),
                F.lead("place").over(by_loan).alias("next"),
            )
            .where(~F.col("closed"))
            .withColumn("deliveries", deliveries)
            .select("id", "last_month", F.get(late, F.lit(0)).alias("first"))
            .where("first is not null")
            .groupBy("id", "last_month")
            .agg(F.min("first").alias("first"))
        )
        raised = _prior(spark, root, "silent", batch_id, _SILENT_DDL).select("id", "last_month")
        alerts = silent.join(raised.hint("merge"), ["id", "last_month"], "left_anti").select(
            "id", "last_month", F.col("first.latest").alias("latest_month"), F.col("first.delivered_at").alias("alerted_at")
        )
        _write(alerts, root, "silent", batch_id)

        def latest_report(rows: DataFrame) -> DataFrame:
            return rows.groupBy("id").agg(F.max("last_month").alias("last_month"), F.bool_or("closed").alias("closed"))

        _write_changed_parts(spark, root, "activity", batch_id, _ACTIVITY_DDL, reports.drop("place"), latest_report)
        marks.unpersist()


def read_stream_history(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every parsed history row appended by the processor."""
    return spark.read.parquet(f"{state_dir}/history").drop("batch_id")


def read_quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every bad line of a first delivery, its reason and when it arrived."""
    return spark.read.parquet(f"{state_dir}/quarantine").drop("batch_id")


def read_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir}/alerts").drop("batch_id")


def read_silent_loans(spark: SparkSession, state_dir: str) -> DataFrame:
    """Running loans that stopped being reported: the last month they were, and what raised the alert."""
    return spark.read.parquet(f"{state_dir}/silent").drop("batch_id")


def read_late_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir}/late").drop("batch_id")


def read_delinquency_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest running counts of loans and 60+ day delinquent loans per month."""
    return _latest_snapshot(spark, state_dir, "counts", _COUNT_DDL)


def read_latest_status(spark: SparkSession, state_dir: str) -> DataFrame:
    """Each loan's latest status as of the last processed batch."""
    status = _newest_parts(spark, state_dir, "status", _STATUS_DDL)
    return status.select(
        "id", "month", "delinquency_status", "zero_balance_code", "balance", "source_file", "line_no"
    )
