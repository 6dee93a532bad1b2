"""Warehouse health reports based on the audit log.

All functions expect one log row per run. Runs belong to the same *task* if their process, step
and details are equal. The log can be heavily skewed towards one task, so these reports avoid
sorting a task in a single partition or joining all pairs of its runs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    desc,
    inline,
    lit,
    struct,
    trunc,
    try_parse_json,
    try_variant_get,
    when,
)

from ledgermart.functions.dates import microseconds_between, month_start
from ledgermart.functions.text import read_year_first_date
from ledgermart.operators.ordering import (
    first_per_key,
    add_running_totals,
    cumulative_window,
)
from ledgermart.operators.skew import skewed_join
from ledgermart.plans.closing import BALANCE_STEP, TURNOVER_STEP
from ledgermart.sources.audit_log import FAILED, SUCCESS
from ledgermart.sources.scratch import materialize

_TASK_KEY = ["process_name", "step_name", "details"]
_RUN_KEY = ["log_id", "process_name", "step_name"]


def step_summary(log: DataFrame) -> DataFrame:
    """Summarize run outcomes, rows written and exact duration percentiles per month and step."""
    succeeded = col("status") == SUCCESS
    failed = col("status") == FAILED
    elapsed = microseconds_between(col("start_time"), col("end_time"))
    runs = log.withColumns(
        {
            "step": struct(month_start("start_time"), "process_name", "step_name"),
            "duration": when(succeeded & (elapsed >= 0), elapsed),
        }
    )
    counts = materialize(
        runs.groupBy("step").agg(
            count("*").alias("runs"),
            count_if(succeeded).alias("succeeded"),
            count_if(failed).alias("failed"),
            count_if(~succeeded & ~failed).alias("unfinished"),
            F.sum(when(succeeded, col("rows_affected"))).alias("rows_total"),
            count("duration").alias("timed"),
        )
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("rank") * 100 >= col("timed") * percent, col("duration")))

    durations = runs.select("step", "duration").dropna()
    ranked = add_running_totals(durations, ["step"], ["duration"], rank=lit(1))
    duration_stats = (
        skewed_join(
            ranked, counts.select("step", "timed"), ["step"], keys_from=durations
        )
        .groupBy("step")
        .agg(
            percentile(50).alias("median_us"),
            percentile(95).alias("p95_us"),
            F.max("duration").alias("max_us"),
        )
    )
    return (
        counts.join(duration_stats, "step", "left")
        .select("step.*", "*")
        .drop("step", "timed")
    )


def days_to_rerun(log: DataFrame) -> DataFrame:
    """Return the mart freshness of each business day and the date to rerun its month from."""

    def step_value(step: str, column: str) -> Column:
        return F.max(when(col("step_name") == step, col(column)))

    by_day = _latest_daily_runs(log).groupBy("on_date")
    daily_status = by_day.agg(
        step_value(TURNOVER_STEP, "status").alias("turnover_status"),
        step_value(BALANCE_STEP, "status").alias("balance_status"),
        step_value(TURNOVER_STEP, "start_time").alias("turnover_at"),
        step_value(BALANCE_STEP, "start_time").alias("balance_at"),
    )
    opening_times = daily_status.select(date_add("on_date", 1), "balance_at").toDF(
        "on_date", "opening_at"
    )
    has_turnover = col("turnover_status").eqNullSafe(SUCCESS)
    has_balance = col("balance_status").eqNullSafe(SUCCESS)
    state = (
        when(~has_turnover | ~has_balance, "incomplete")
        .when(col("turnover_at") > col("balance_at"), "stale_turnover")
        .when(col("opening_at") > col("balance_at"), "stale_opening")
        .otherwise("current")
    )
    month_to_date = cumulative_window(
        Window.partitionBy(trunc("on_date", "month")).orderBy("on_date")
    )
    return daily_status.join(opening_times, "on_date", "left").select(
        "on_date",
        "turnover_status",
        "balance_status",
        state.alias("day_state"),
        F.min(when(state != "current", col("on_date")))
        .over(month_to_date)
        .alias("rerun_from"),
    )


def failure_recovery(log: DataFrame) -> DataFrame:
    """Match each failed run to the next successful run of the same task, if any.

    A failure that follows n successes of its task is joined to success number n + 1.
    """
    runs = add_running_totals(
        log.select(struct(_TASK_KEY).alias("task"), "log_id", "status", "start_time"),
        group=["task"],
        order=["start_time", "log_id"],
        position=lit(1),
        successes=(col("status") == SUCCESS).cast("int"),
    )
    runs = materialize(runs)
    failures = runs.where(col("status") == FAILED).withColumn(
        "successes", col("successes") + 1
    )
    recoveries = runs.where(col("status") == SUCCESS).select(
        "task", "successes", struct("log_id", "position", "start_time").alias("repair")
    )
    return skewed_join(failures, recoveries, ["task", "successes"], "left").select(
        "log_id",
        "task.process_name",
        "task.step_name",
        col("repair.log_id").alias("recovered_by"),
        (col("repair.position") - col("position") - 1).alias("runs_between"),
        microseconds_between(col("start_time"), col("repair.start_time")).alias(
            "wait_us"
        ),
    )


def concurrent_runs(log: DataFrame) -> DataFrame:
    """Return overlapping runs of the same task, with overlap counts in total and at start time.

    A sweep line counts start and end events per task. At equal timestamps, ends sort first so that
    adjacent runs do not overlap, and probe events sort last so that they count simultaneous starts.
    """
    end_event, start_event, probe_event = 1, 2, 3
    events = [
        struct(col(time_col).alias("moment"), lit(kind).alias("kind"))
        for time_col, kind in (
            ("end_time", end_event),
            ("start_time", start_event),
            ("start_time", probe_event),
        )
    ]
    runs = log.where(col("end_time") > col("start_time"))
    event_counts = add_running_totals(
        runs.select("log_id", *_TASK_KEY, inline(array(*events))),
        group=_TASK_KEY,
        order=["moment", "kind", "log_id"],
        started=(col("kind") == start_event).cast("int"),
        ended=(col("kind") == end_event).cast("int"),
    )

    def count_at(kind: int, count_col: str) -> Column:
        return F.max(when(col("kind") == kind, col(count_col)))

    return (
        event_counts.where(col("kind") != start_event)
        .groupBy(_RUN_KEY)
        .agg(
            (count_at(end_event, "started") - count_at(probe_event, "ended") - 1).alias(
                "overlapping"
            ),
            (
                count_at(probe_event, "started") - count_at(probe_event, "ended") - 1
            ).alias("running_at_start"),
        )
        .where(col("overlapping") > 0)
    )


def _latest_daily_runs(log: DataFrame) -> DataFrame:
    """Return the latest turnover and balance run for each full ISO `on_date` in `details`.

    Runs are deduplicated first to avoid parsing the same `details` string repeatedly.
    """
    latest_first = [desc("start_time"), desc("log_id")]
    runs = log.where(col("step_name").isin(TURNOVER_STEP, BALANCE_STEP))
    raw_date = try_variant_get(try_parse_json("details"), "$.on_date", "string")
    parsed_date = read_year_first_date(col("named_day"))
    dated_runs = materialize(
        first_per_key(runs, ["step_name", "details"], latest_first)
        .withColumn("named_day", raw_date)
        .withColumn(
            "on_date", when(parsed_date.cast("string") == col("named_day"), parsed_date)
        )
        .select("log_id", "step_name", "status", "start_time", "on_date")
    )
    return first_per_key(
        dated_runs.dropna(subset="on_date"), ["step_name", "on_date"], latest_first
    )
