"""Queries over saved quality runs: history, trends, alerts, flapping checks, latest scorecards.

The input is the report store's check rows: one row per (run_id, rule,
column_name) with the run's table, source, time and row count. Runs are
folded into scorecards with one aggregate; sequences of runs per table are
ordered without putting a busy table into a single task (see ``sequence``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustscore.config import DIMENSION_WEIGHTS
from trustscore.operators.scoring import dimension_aggregates, dimension_columns, scorecards
from trustscore.operators.sequence import global_sequence, with_previous


def run_overall_scores(checks: DataFrame) -> DataFrame:
    """One row per run: its table, source, time, row count, overall score (and in tenths) and tallies."""
    sc = scorecards(checks, ["run_id"], carry=("table_name", "source_name", "profiled_at", "row_count"))
    return sc.withColumn("overall_tenths", F.round(F.col("overall_score") * 10).cast("long"))


def report_history(checks: DataFrame) -> DataFrame:
    """Saved runs newest first: table, source, overall score, tallies and a recency rank."""
    runs = run_overall_scores(checks).select(
        "run_id", "table_name", "source_name", "profiled_at", "row_count", "overall_score",
        "total_checks", "failed_checks")
    numbered, _ = global_sequence(runs, [F.col("profiled_at").desc(), F.col("run_id").asc()], "recency_rank")
    return numbered


def score_trend(checks: DataFrame) -> DataFrame:
    """Each table's overall score run after run, with the change from the previous run."""
    runs = run_overall_scores(checks).select("table_name", "run_id", "profiled_at", "overall_score",
                                             "overall_tenths")
    seq = with_previous(runs, ["table_name"], ["profiled_at", "run_id"], F.to_date("profiled_at"),
                        ["overall_tenths"])
    prev = F.col("prev.overall_tenths")
    return seq.select(
        "table_name", "run_id", "profiled_at", "seq", "overall_score",
        (prev / F.lit(10.0)).alias("previous_score"),
        ((F.col("overall_tenths") - prev) / F.lit(10.0)).alias("delta"),
    )


def score_drop_alerts(checks: DataFrame, min_drop: float = 10.0) -> DataFrame:
    """Runs whose overall score fell by at least ``min_drop`` points from the table's previous run."""
    runs = run_overall_scores(checks).select("table_name", "run_id", "profiled_at", "overall_tenths")
    seq = with_previous(runs, ["table_name"], ["profiled_at", "run_id"], F.to_date("profiled_at"),
                        ["overall_tenths"])
    drop_tenths = F.col("prev.overall_tenths") - F.col("overall_tenths")
    return seq.filter(drop_tenths >= F.lit(round(min_drop * 10))).select(
        "table_name", "run_id",
        F.col("prev.run_id").alias("previous_run_id"),
        (F.col("prev.overall_tenths") / F.lit(10.0)).alias("previous_score"),
        (F.col("overall_tenths") / F.lit(10.0)).alias("overall_score"),
        (drop_tenths / F.lit(10.0)).alias("drop"),
    )


def check_flapping(checks: DataFrame) -> DataFrame:
    """Per check series (table, rule, column): runs, pass/fail flips, failed runs and the last outcome."""
    keys = ["table_name", "rule", "column_name"]
    rows = checks.select(*keys, "run_id", "profiled_at", "passed")
    seq = with_previous(rows, keys, ["profiled_at", "run_id"], F.to_date("profiled_at"), ["passed"])
    return seq.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("prev").isNotNull() & (F.col("passed") != F.col("prev.passed"))).alias("flips"),
        F.count_if(~F.col("passed")).alias("failed_runs"),
        F.max(F.struct("profiled_at", "run_id", "passed")).getField("passed").alias("last_passed"),
    )


def latest_runs(checks: DataFrame) -> DataFrame:
    """The latest run of each table (greatest profiled_at, then run_id) with its scorecard."""
    runs = run_overall_scores(checks)
    latest = runs.groupBy("table_name").agg(
        F.max(F.struct("profiled_at", "run_id", "row_count", "overall_score", "grade")).alias("r"))
    return latest.select("table_name", "r.run_id", "r.profiled_at", "r.row_count", "r.overall_score", "r.grade")


def multi_table_scorecard(checks: DataFrame) -> DataFrame:
    """Tables ranked by their latest overall score, with the best and the worst marked."""
    latest = latest_runs(checks).select("table_name", "run_id", "overall_score")
    numbered, total = global_sequence(latest, [F.col("overall_score").desc(), F.col("table_name").asc()],
                                      "position")
    n = total.first()["total"]
    return numbered.select(
        "table_name", "run_id", "overall_score", F.col("position").cast("int").alias("position"),
        (F.col("position") == 1).alias("is_best"),
        (F.col("position") == F.lit(n)).alias("is_worst"),
    )


def merge_latest_scorecards(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge newer scorecards over stored ones: one row per table, the latest (profiled_at, run_id) wins."""
    both = incoming if current is None else current.unionByName(incoming)
    cols = [c for c in incoming.columns if c != "table_name"]
    latest = both.groupBy("table_name").agg(F.max(F.struct("profiled_at", "run_id", *[
        c for c in cols if c not in ("profiled_at", "run_id")])).alias("r"))
    return latest.select("table_name", *[F.col(f"r.{c}").alias(c) for c in cols])


__all__ = [
    "DIMENSION_WEIGHTS", "check_flapping", "dimension_aggregates", "dimension_columns", "latest_runs",
    "merge_latest_scorecards", "multi_table_scorecard", "report_history", "run_overall_scores",
    "score_drop_alerts", "score_trend",
]
