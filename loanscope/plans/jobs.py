"""End-to-end jobs with their outputs: the assemble, extract and annotate
steps, merges and a refresh after new deliveries, and the whole chain as one
restartable run.

Paths and the write mode are arguments.  With the default mode an existing
target fails; pass mode="overwrite" to replace it.  Outputs are written in
parallel; `files` optionally compacts an output to that many files.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from loanscope.functions.columns import month_start
from loanscope.model import early_warning, evaluation, explanation, pipeline
from loanscope.model.features import model_columns, numeric_inputs
from loanscope.operators import deliveries, labels, loan_months, losses, merge, past_states, portfolio
from loanscope.operators.labels import fill_missing
from loanscope.plans import modeling
from loanscope.schemas import ACQUISITION_COLUMNS
from loanscope.session import materialize, scratch_folder
from loanscope.sources.deliveries import (
    bad_lines,
    check_lines,
    latest_deliveries,
    parse_acquisition_lines,
    parse_history_lines,
)
from loanscope.sources.raw_files import scan_acquisition, scan_parquet, scan_performance
from loanscope.sources.sinks import write_csv, write_parquet
from loanscope.sources.storage import exists, file_versions, is_complete, publish, read_current
from loanscope.sources.tables import load_tables


def assemble_files_job(
    spark: SparkSession,
    acquisition_paths,
    performance_paths,
    output_dir: str,
    mode: str = "errorifexists",
    files: int | None = None,
) -> dict[str, str]:
    """Raw pipe-delimited files to consolidated loans and foreclosure events (CSV with header)."""
    loans = scan_acquisition(spark, acquisition_paths)
    events = labels.foreclosure_events(scan_performance(spark, performance_paths))
    return {
        "loans": write_csv(loans, f"{output_dir}/loans", mode=mode, files=files),
        "foreclosure_events": write_csv(events, f"{output_dir}/foreclosure_events", mode=mode, files=files),
    }


def assemble_deliveries_job(
    delivery_lines: DataFrame, output_dir: str, mode: str = "errorifexists", files: int | None = None
) -> dict[str, str]:
    """Delivered lines to consolidated loans, foreclosure events and a quarantine (Parquet).

    The checked lines are persisted once and feed all three outputs.
    """
    checked = check_lines(latest_deliveries(delivery_lines)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        loans = parse_acquisition_lines(checked).drop("delivered_at")
        events = (
            parse_history_lines(checked)
            .where(F.col("foreclosure_date").isNotNull())
            .select("id", "foreclosure_date")
        )
        return {
            "loans": write_parquet(loans, f"{output_dir}/loans", mode=mode, files=files),
            "foreclosure_events": write_parquet(
                events, f"{output_dir}/foreclosure_events", mode=mode, files=files
            ),
            "quarantine": write_parquet(bad_lines(checked), f"{output_dir}/quarantine", mode=mode, files=files),
        }
    finally:
        checked.unpersist()


def check_lines_job(delivery_lines: DataFrame, output_dir: str, mode: str = "errorifexists") -> dict[str, str]:
    """Delivered lines to a quarantine beside the parsed loans and history (Parquet)."""
    checked = check_lines(latest_deliveries(delivery_lines)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return {
            "quarantine": write_parquet(bad_lines(checked), f"{output_dir}/quarantine", mode=mode),
            "loans": write_parquet(parse_acquisition_lines(checked), f"{output_dir}/loans", mode=mode),
            "history": write_parquet(parse_history_lines(checked), f"{output_dir}/history", mode=mode),
        }
    finally:
        checked.unpersist()


def upsert_job(
    acquisition: DataFrame, delivery_lines: DataFrame, output_dir: str, mode: str = "errorifexists"
) -> dict[str, str]:
    """Loans merged with their deliveries, beside the good delivered lines that name no loan (Parquet)."""
    unnamed = merge.delivered_acquisition(delivery_lines).where(F.col("id").isNull())
    return {
        "loans": write_parquet(merge.upsert_acquisition(acquisition, delivery_lines), f"{output_dir}/loans", mode=mode),
        "lines_without_id": write_parquet(unnamed, f"{output_dir}/lines_without_id", mode=mode),
    }


def parse_history_job(delivery_lines: DataFrame, output_dir: str, mode: str = "errorifexists") -> dict[str, str]:
    """Delivered history lines to typed rows and a quarantine (Parquet).

    Each output appears only once completely written, so a run that was
    stopped is repeated with mode="overwrite" and neither loses nor repeats lines.
    """
    checked = check_lines(latest_deliveries(delivery_lines))
    return {
        "history": write_parquet(parse_history_lines(checked), f"{output_dir}/history", mode=mode),
        "quarantine": write_parquet(bad_lines(checked), f"{output_dir}/quarantine", mode=mode),
    }


def extract_foreclosures_job(
    performance: DataFrame, path: str, mode: str = "errorifexists", files: int | None = None
) -> str:
    """History to (id, foreclosure_date) events stored as Parquet."""
    return write_parquet(labels.foreclosure_events(performance), path, mode=mode, files=files)


def annotate_job(
    acquisition: DataFrame,
    performance: DataFrame,
    path: str,
    mode: str = "errorifexists",
    files: int | None = None,
) -> str:
    """Loans and history to the labelled training table stored as Parquet."""
    return write_parquet(
        labels.annotate_training_table(acquisition, performance), path, mode=mode, files=files
    )


def refresh_training_job(
    acquisition: DataFrame, performance: DataFrame, delivery_lines: DataFrame, base: str
) -> str:
    """Rebuild the training table from merged loans and history and publish it.

    The new version becomes current only after it is completely written.
    """
    loans = merge.upsert_acquisition(acquisition, delivery_lines)
    history = merge.merge_performance_history(performance, delivery_lines)
    return publish(labels.annotate_training_table(loans, history), base)


def portfolio_summary_job(performance: DataFrame, delivery_lines: DataFrame, base: str) -> DataFrame:
    """Bring the stored monthly summary up to date with the delivered history lines.

    The summary of `performance` is stored once below `base`.  Each run takes
    back and adds only the loan-months that the deliveries change and
    publishes the result, so a run that is repeated, or was stopped, gives the
    same summary.
    """
    spark, before = performance.sparkSession, f"{base}/before"
    if not is_complete(spark, before):
        write_parquet(portfolio.monthly_figures(performance), before, mode="overwrite")
    delivered = merge.delivered_history(delivery_lines).withColumn("month", month_start("reporting_period"))
    winners = materialize(merge.history_winners(delivered).drop("month"))
    publish(portfolio.updated_figures(spark.read.parquet(before), performance, winners), f"{base}/current")
    return portfolio.as_summary(read_current(spark, f"{base}/current"))


def score_loans(model: PipelineModel, loans: DataFrame, keep: list[str]) -> DataFrame:
    """Score loan records with a fitted model: nulls as 0 or '0', unseen levels all zero."""
    rows = fill_missing(loans.select(*keep, *[c for c in ACQUISITION_COLUMNS if c not in keep]))

    return pipeline.score(model, numeric_inputs(rows), keep)


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> PipelineModel:
    """The model as loaded from where it was just saved."""
    writer = model.write()
    (writer.overwrite() if overwrite else writer).save(path)
    return PipelineModel.load(path)


def score_new_deliveries_job(
    spark: SparkSession,
    acquisition: DataFrame,
    performance: DataFrame,
    delivery_lines: DataFrame,
    model_path: str,
    overwrite: bool = False,
) -> DataFrame:
    """Fit on consolidated loans, save the model, and score delivered loans with the saved one."""
    frame, model = modeling.fitted(spark, labels.annotate_training_table(acquisition, performance))
    saved = save_model(model, model_path, overwrite)
    new_loans = deliveries.assemble_raw_deliveries(delivery_lines)
    return score_loans(saved, new_loans, ["source_file", "line_no", "id"])


def explain_deliveries_job(
    spark: SparkSession, acquisition: DataFrame, performance: DataFrame, delivery_lines: DataFrame, model_path: str
) -> DataFrame:
    """Score delivered loans with a saved model and tell what each input contributed."""
    frame, model = modeling.fitted(spark, labels.annotate_training_table(acquisition, performance))
    saved, keep = save_model(model, model_path), ["source_file", "line_no", "id"]
    new_loans = numeric_inputs(fill_missing(deliveries.assemble_raw_deliveries(delivery_lines), skip=("id",)))
    return explanation.explained_scores(saved, frame.where("is_train"), new_loans, keep)


def early_warning_job(
    acquisition: DataFrame, performance: DataFrame, output_dir: str, mode: str = "errorifexists"
) -> dict[str, str]:
    """Fit on the early-warning panel, save the model, and store scores and their ranking AUC on test rows."""
    spark = performance.sparkSession
    panel = materialize(loan_months.early_warning_panel(acquisition, performance))
    latest = performance.agg(F.max(month_start("reporting_period"))).first()[0]
    model = early_warning.fit_early_warning(panel, latest)
    saved = save_model(model, f"{output_dir}/model", mode == "overwrite") if model else None
    scores = write_parquet(early_warning.score_early_warning(panel, latest, saved), f"{output_dir}/scores", mode=mode)
    tested = spark.read.parquet(scores).where("part = 'test' and probability is not null")
    auc = evaluation.roc_auc(tested, "probability", early_warning.OUTCOME)
    metrics = spark.createDataFrame([(auc,)], "test_auc double")
    return {"scores": scores, "metrics": write_parquet(metrics, f"{output_dir}/metrics", mode=mode)}


def expected_loss_job(
    spark: SparkSession, acquisition: DataFrame, performance: DataFrame, output_dir: str, mode: str = "errorifexists"
) -> dict[str, str]:
    """Store each running loan's expected loss, and the portfolio's total beside it."""
    _, model = modeling.fitted(spark, labels.annotate_training_table(acquisition, performance))
    running = losses.running_loans(acquisition, performance)
    scored = score_loans(model, running.drop("unpaid"), ["id"]).select("id", "probability")
    found = losses.expected_losses(running.select("id", "unpaid").join(scored.hint("merge"), "id"), performance)
    loans = write_parquet(found, f"{output_dir}/loans", mode=mode)
    total = spark.read.parquet(loans).agg(F.count("*").alias("loans"), F.sum("expected_loss").alias("expected_loss"))
    return {"loans": loans, "total": write_parquet(total, f"{output_dir}/total", mode=mode)}


def input_fingerprint(*inputs: DataFrame) -> str:
    """What tells these inputs from others: their files and plans, without reading a row.

    Only inputs that come from no file are read, for their count and an
    order-free hash of their contents.
    """
    found = []
    for df in inputs:
        files = sorted(df.inputFiles())
        if files:
            # Expression ids (#12) differ from run to run.
            plan = re.sub(r"#\d+L?", "", df._jdf.queryExecution().optimizedPlan().toString())
            found.append(hashlib.sha256("\n".join([plan, *file_versions(df.sparkSession, files)]).encode()).hexdigest())
            continue
        rows = df.agg(F.count("*").alias("n"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("h")).first()
        found.append(f"{rows.n}:{rows.h}")
    return " ".join(found)


def end_to_end_job(
    spark: SparkSession,
    acquisition: DataFrame,
    performance: DataFrame,
    delivery_lines: DataFrame,
    work_dir: str,
    mode: str = "errorifexists",
    resume: bool = True,
) -> DataFrame:
    """Merge deliveries, build the training table, fit, score and evaluate.

    Stages write to `work_dir/<stage>`, after a record of the inputs.  With
    `resume`, a rerun on the same inputs continues at the first stage without
    complete output and redoes all that follow.  Otherwise an existing
    `work_dir` fails, unless mode is "overwrite", which redoes everything.
    Each stage reads its inputs back from storage, which also cuts the
    lineage between stages.
    """
    root = work_dir.rstrip("/")
    paths = {n: f"{root}/{n}" for n in ("merged_loans", "merged_history", "training_table", "model", "predictions", "metrics")}
    fingerprint = input_fingerprint(acquisition, performance, delivery_lines)
    recorded = f"{root}/inputs"
    same = is_complete(spark, recorded) and spark.read.parquet(recorded).first()[0] == fingerprint
    redo = not (resume and same) or mode == "overwrite"
    if redo:
        if mode != "overwrite" and exists(spark, root):
            raise FileExistsError(f"{root} holds another run; pass mode='overwrite' to replace it")
        write_parquet(spark.createDataFrame([(fingerprint,)], "fingerprint string"), recorded, mode=mode)

    def due(name: str, marker: str = "_SUCCESS") -> bool:
        nonlocal redo
        redo = redo or not is_complete(spark, paths[name], marker)
        return redo

    def write(name: str, df_fn: Callable[[], DataFrame]) -> None:
        # What is replaced here is this run's own, or was asked to be.
        if due(name):
            write_parquet(df_fn(), paths[name], mode="overwrite")

    write("merged_loans", lambda: merge.upsert_acquisition(acquisition, delivery_lines))
    write("merged_history", lambda: merge.merge_performance_history(performance, delivery_lines))
    write(
        "training_table",
        lambda: labels.annotate_training_table(
            spark.read.parquet(paths["merged_loans"]), spark.read.parquet(paths["merged_history"])
        ),
    )
    frame = pipeline.model_frame(spark.read.parquet(paths["training_table"]))
    if due("model", "metadata/_SUCCESS"):
        pipeline.fit_model(frame).write().overwrite().save(paths["model"])
    model = PipelineModel.load(paths["model"])
    write("predictions", lambda: modeling.predict(frame, model))
    write("metrics", lambda: modeling.evaluate(spark, frame, model))
    return spark.read.parquet(paths["metrics"])


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows of `df` as a job stores them: in a new shared folder, read back."""
    return df.sparkSession.read.parquet(write_parquet(df, f"{scratch_folder(df.sparkSession, name)}/{name}"))


def run_extract_foreclosure_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreclosure events stored as Parquet."""
    target = f"{scratch_folder(spark, 'extract')}/foreclosure_events"
    return spark.read.parquet(extract_foreclosures_job(load_tables(spark, data_dir).performance, target))


def run_upsert_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans merged with their deliveries, stored beside the lines that name no loan."""
    t, target = load_tables(spark, data_dir), f"{scratch_folder(spark, 'upsert')}/merged"
    return spark.read.parquet(upsert_job(t.acquisition, t.delivery_lines, target)["loans"])


def run_merge_performance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History merged with its deliveries and stored."""
    t = load_tables(spark, data_dir)
    return written(merge.merge_performance_history(t.performance, t.delivery_lines), "merged_history")


def run_refresh_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table rebuilt from merged tables, published and read as current."""
    t, base = load_tables(spark, data_dir), scratch_folder(spark, "training-table")
    refresh_training_job(t.acquisition, t.performance, t.delivery_lines, base)
    return read_current(spark, base).drop("version")


def run_early_warning_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loan-month table of an early-warning model, stored."""
    t = load_tables(spark, data_dir)
    return written(loan_months.early_warning_panel(t.acquisition, t.performance), "early_warning_panel")


def run_assemble_raw_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered loans, stored beside their foreclosure events and the quarantine."""
    lines, target = load_tables(spark, data_dir).delivery_lines, f"{scratch_folder(spark, 'assemble')}/assembled"
    return spark.read.parquet(assemble_deliveries_job(lines, target)["loans"])


def run_parse_performance_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered history rows, stored beside the quarantine."""
    lines, target = load_tables(spark, data_dir).delivery_lines, f"{scratch_folder(spark, 'parse')}/parsed"
    return spark.read.parquet(parse_history_job(lines, target)["history"])


def run_reject_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed delivered lines with their reasons, stored beside the parsed ones."""
    lines, target = load_tables(spark, data_dir).delivery_lines, f"{scratch_folder(spark, 'check')}/checked"
    return spark.read.parquet(check_lines_job(lines, target)["quarantine"])


def run_loan_record_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each loan's record and when it was valid, stored."""
    t = load_tables(spark, data_dir)
    return written(past_states.loan_record_versions(t.acquisition, t.delivery_lines), "loan_record_versions")


def run_incremental_portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored monthly summary, brought up to date with the deliveries."""
    t = load_tables(spark, data_dir)
    return portfolio_summary_job(t.performance, t.delivery_lines, scratch_folder(spark, "portfolio-summary"))


def run_stored_distinct_loan_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct loans per quarter, from stored sketches of the months."""
    sketches = portfolio.monthly_loan_sketches(load_tables(spark, data_dir).performance)
    return portfolio.quarterly_distinct_loans(written(sketches, "monthly_loan_sketches"))


def run_scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table stored as several files and loaded by a path pattern."""
    t, target = load_tables(spark, data_dir), f"{scratch_folder(spark, 'annotate')}/training_table"
    return scan_parquet(spark, f"{annotate_job(t.acquisition, t.performance, target, files=4)}/*.parquet")


def compact_job(spark: SparkSession, source: str, target: str, mode: str = "errorifexists") -> str:
    """Rewrite the Parquet files below `source` as one file in `target`.

    One task has to write the file.  It reads the compressed files itself:
    nothing comes before that could run in parallel, and a shuffle would only
    hand it the same rows uncompressed.
    """
    return write_parquet(spark.read.parquet(source).coalesce(1), target, mode=mode)


def run_compact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan records stored by delivery file, then rewritten as one file."""
    root = scratch_folder(spark, "compact")
    loans = load_tables(spark, data_dir).acquisition.withColumn("delivery", F.col("source_file"))
    write_parquet(loans, f"{root}/many", partition_by=["delivery"])
    return spark.read.parquet(compact_job(spark, f"{root}/many", f"{root}/one")).drop("delivery")


def run_project_model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's inputs and label for every training-table row."""
    return model_columns(modeling.training_table(spark, data_dir))


def run_annotate_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The annotate job writing the training table to the shared folder, read back."""
    t = load_tables(spark, data_dir)
    path = annotate_job(t.acquisition, t.performance, f"{scratch_folder(spark, 'annotate')}/training_table")
    return spark.read.parquet(path)


def run_end_to_end_foreclosure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole chain over a data folder, with work files in the shared checkpoint folder."""
    t = load_tables(spark, data_dir)
    return end_to_end_job(
        spark, t.acquisition, t.performance, t.delivery_lines, scratch_folder(spark, "end-to-end")
    )


def run_score_new_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered loans scored by a model fitted on the consolidated tables and saved first."""
    t = load_tables(spark, data_dir)
    return score_new_deliveries_job(
        spark,
        t.acquisition,
        t.performance,
        t.delivery_lines,
        f"{scratch_folder(spark, 'model')}/foreclosure_model",
    )


def run_explain_delivery_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each model input contributed to the scores of delivered loans."""
    t, target = load_tables(spark, data_dir), f"{scratch_folder(spark, 'model')}/foreclosure_model"
    return explain_deliveries_job(spark, t.acquisition, t.performance, t.delivery_lines, target)


def run_early_warning_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the early-warning model for its test month and the latest month, stored."""
    t, target = load_tables(spark, data_dir), f"{scratch_folder(spark, 'early-warning')}/early_warning"
    return spark.read.parquet(early_warning_job(t.acquisition, t.performance, target)["scores"])


def run_expected_credit_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected loss of every running loan, stored."""
    t, target = load_tables(spark, data_dir), f"{scratch_folder(spark, 'expected-loss')}/expected_loss"
    return spark.read.parquet(expected_loss_job(spark, t.acquisition, t.performance, target)["loans"])
