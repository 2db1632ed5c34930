"""Run log reports: latest runs, outages and missed daily runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart.league import COMPETITION, hot_competitions
from matchmart.operators.groups import add_window_columns, top_n_per_group
from matchmart.plans.runlog import succeeded


def latest_runs(log: DataFrame, limit: int = 5) -> DataFrame:
    """Return each competition's latest runs by ``load_id``, flagging the latest overall."""
    latest_ids = log.select("load_id").orderBy(F.desc("load_id")).limit(limit)
    is_latest_overall = F.col("load_id") >= latest_ids.agg(F.min("load_id")).scalar()
    return top_n_per_group(
        log, COMPETITION, [F.desc("load_id")], limit, "recency"
    ).select(
        "load_id",
        *COMPETITION,
        "recency",
        is_latest_overall.alias("newest_overall"),
        "load_start",
        "load_end",
        "load_status",
        "error_message",
    )


def outages(log: DataFrame) -> DataFrame:
    """Return each sequence of consecutive failed runs per competition, with its recovery time.

    Grouping by the number of prior successes puts each outage with the run that ended it.
    """
    with_success_count = add_window_columns(
        log.select(
            *COMPETITION,
            "load_start",
            "load_id",
            "error_message",
            succeeded().alias("ok"),
        ),
        COMPETITION,
        ["load_start", "load_id"],
        hot_competitions(log),
        running={"successes": F.expr("int(ok)")},
    )
    run_groups = with_success_count.groupBy(
        *COMPETITION, F.expr("successes - int(ok)")
    ).agg(
        F.expr(
            "min(struct(load_start, load_id, error_message)) FILTER (WHERE NOT ok) AS first"
        ),
        F.expr("count_if(NOT ok) AS failed_runs"),
        F.expr("max(load_start) FILTER (WHERE ok) AS recovered_at"),
    )
    return run_groups.filter("failed_runs > 0").selectExpr(
        "first.load_id AS first_load_id",
        *COMPETITION,
        "first.load_start AS started_at",
        "failed_runs",
        "first.error_message AS first_error",
        "recovered_at",
    )


def missed_runs(log: DataFrame) -> DataFrame:
    """Return the date ranges between a competition's runs in which no run started."""
    run_days = log.selectExpr(*COMPETITION, "date(load_start) AS day").distinct()
    previous_run_day = F.lag("day").over(
        Window.partitionBy(*COMPETITION).orderBy("day")
    )
    gaps = run_days.withColumn("day_before", previous_run_day).selectExpr(
        *COMPETITION,
        "date_add(day_before, 1) AS first_missed",
        "date_sub(day, 1) AS last_missed",
        "datediff(day, day_before) - 1 AS missed_days",
    )
    return gaps.filter("missed_days > 0")
