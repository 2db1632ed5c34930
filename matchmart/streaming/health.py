"""Stream the run log to track each competition's freshness and failures since its last success."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart import tables
from matchmart.league import COMPETITION
from matchmart.operators.lookups import lookup
from matchmart.plans.runlog import succeeded
from matchmart.schema import Field
from matchmart.sources.scratch import cached
from matchmart.sources.warehouse import Load, Snapshot, Warehouse
from matchmart.streaming.runner import process_available_batches

# The field order makes run structs compare chronologically.
_RUN_STRUCT_TYPE = (
    "struct<load_start: timestamp_ntz, load_id: bigint, load_status: string>"
)

LOAD_HEALTH = tables.competition_table(
    "load_health",
    (
        Field("competition_id", "bigint"),
        *tables.count_fields("runs", "failures", "open_failures"),
        Field("last_run", _RUN_STRUCT_TYPE),
        Field("last_good_run", _RUN_STRUCT_TYPE),
    ),
    natural_key=COMPETITION,
)
# A late-arriving success closes only earlier failures, so open failures are stored individually.
OPEN_FAILURES = tables.competition_table(
    "open_failures", (Field("competition_id", "bigint"), Field("run", _RUN_STRUCT_TYPE))
)


def update_load_health(warehouse: Warehouse, log: DataFrame) -> None:
    """Merge newly logged runs into each competition's stored health status."""
    runs = log.select(
        *COMPETITION,
        F.struct("load_start", "load_id", "load_status").alias("run"),
        succeeded().alias("ok"),
    )
    process_available_batches(runs, warehouse, "load_health", _apply_runs)


def load_health(snapshot: Snapshot) -> DataFrame:
    return snapshot.read(LOAD_HEALTH).selectExpr(
        *COMPETITION,
        "runs",
        "failures",
        "last_run.load_id AS last_load_id",
        "last_run.load_status AS last_status",
        "last_good_run.load_start AS last_success",
        "open_failures",
    )


def _apply_runs(load: Load, batch: DataFrame) -> None:
    with cached(batch) as runs:
        batch_stats = runs.groupBy(*COMPETITION).agg(
            F.expr("count(*) AS runs"),
            F.expr("count_if(NOT ok) AS failures"),
            F.expr("max(run) AS last_run"),
            F.expr("max(run) FILTER (WHERE ok) AS last_good_run"),
        )
        affected_keys = batch_stats.select(*COMPETITION)
        stored_health, stored_failures = (
            load.matching(t, affected_keys) for t in (LOAD_HEALTH, OPEN_FAILURES)
        )
        status = _join_by_competition(
            batch_stats, stored_health, "left", prefix="stored_"
        ).selectExpr(
            *COMPETITION,
            *(f"{n} + coalesce(stored_{n}, 0) AS {n}" for n in ("runs", "failures")),
            *(
                f"greatest({n}, stored_{n}) AS {n}"
                for n in ("last_run", "last_good_run")
            ),
        )
        failures = runs.filter("NOT ok").drop("ok").unionByName(stored_failures)

        def get_open_failures(health: DataFrame) -> DataFrame:
            return _join_by_competition(failures, health).filter(
                "last_good_run IS NULL OR run > last_good_run"
            )

        counts = (
            get_open_failures(status)
            .groupBy(*COMPETITION)
            .agg(F.count("*").alias("open_failures"))
        )
        health = _join_by_competition(status, counts, "left").fillna(
            {"open_failures": 0}
        )
        health = load.replace(LOAD_HEALTH, health, within=affected_keys)
        load.replace(OPEN_FAILURES, get_open_failures(health), within=affected_keys)


def _join_by_competition(
    left: DataFrame, right: DataFrame, how: str = "inner", prefix: str = ""
) -> DataFrame:
    """Join null-safely on competition. Job-level failures have a null key and form one group."""
    return lookup(left, right, COMPETITION, how, prefix=prefix, match_nulls=True)
