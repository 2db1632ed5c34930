"""Jobs that initialize, update, catch up, backfill and repair the team SCD history."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart import league
from matchmart.league import COMPETITION
from matchmart.operators import scd
from matchmart.operators.groups import get_max_row_per_key
from matchmart.operators.lookups import lookup, only_in
from matchmart.plans import facts, integrity
from matchmart.schema import Field, Table
from matchmart.session import run_in_parallel
from matchmart.sources.scratch import cached
from matchmart.sources.warehouse import Load
from matchmart.tables import (
    DIM_TEAM,
    DIM_TEAM_HISTORY,
    FACT_MATCH_RESULTS,
    FACT_TEAM_MATCHES,
    REJECTED_TEAM_MATCHES,
    TEAM,
    key_field,
)

TEAM_HISTORY = scd.Type6Spec(
    key="team_key",
    member=TEAM,
    tracked=("pts", "pos"),
    untracked=("pld", "w", "d", "l", "gf", "ga", "gd"),
)

# After a reload, every team in the standings must have a current version with matching values.
RELOAD_RULES = scd.ChangeRules(null_safe=True, insert_new=True, refresh_untracked=True)
# The star schema may be rebuilt twice on the same day, or accidentally for a past date.
REBUILD_RULES = replace(RELOAD_RULES, protect_intervals=True)
# A competition whose season has not started must not block the nightly load for the others.
NIGHTLY_RULES = replace(REBUILD_RULES, refuse_backdating=False)

# After a repair, the dimension includes a flag marking the modified versions.
REPAIRED_HISTORY = DIM_TEAM_HISTORY.with_fields(Field("repaired", "boolean"))
REPLACED_TEAM_KEYS = Table(
    "replaced_team_keys", (key_field("removed_key"), key_field("kept_key"))
)


def start(load: Load, competitions: DataFrame, seasons: DataFrame) -> None:
    """Initialize the SCD columns of the stored team dimension if they do not exist yet.

    A team's first version is effective from its season's start date, or from today if its
    competition has no season.
    """
    if load.exists(DIM_TEAM_HISTORY):
        return
    season_starts = league.competition_seasons(competitions, seasons).select(
        *COMPETITION, "start_date"
    )
    teams = lookup(load.read(DIM_TEAM), season_starts, COMPETITION, "left")
    valid_from = F.coalesce("start_date", F.current_date())
    load.replace(DIM_TEAM_HISTORY, scd.init_history(teams, TEAM_HISTORY, valid_from))


def update(
    load: Load,
    standings: DataFrame,
    load_date: date,
    rules: scd.ChangeRules = scd.PLAIN_RULES,
) -> bool:
    """Merge the standings into the history as of ``load_date``. Return whether any team changed."""
    latest = league.latest_standings(standings)
    changes = scd.detect_changes(
        _read_stored_versions(load, standings), latest, TEAM_HISTORY, rules
    )
    return _merge_versions(
        load, scd.assign_effective_dates(changes, TEAM_HISTORY, load_date, rules)
    )


def reload_matches(
    load: Load, standings: DataFrame, match_results: DataFrame, load_date: date
) -> None:
    """Merge the standings into the history, then reload all matches with the current team keys."""
    update(load, standings, load_date, RELOAD_RULES)
    team_keys = only_in(
        facts.get_team_keys(load), league.distinct_teams(standings), TEAM
    )
    resolved_matches = facts.resolve_matches(match_results, team_keys)
    facts.store_fact(load, resolved_matches, FACT_TEAM_MATCHES, REJECTED_TEAM_MATCHES)


def latest_daily_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the last received row per team and snapshot date (renamed to ``valid_from``)."""
    renamed_df = snapshots.withColumnRenamed("snapshot_date", "valid_from")
    return get_max_row_per_key(renamed_df, [*TEAM, "valid_from"], ["received_at"]).drop(
        "received_at"
    )


def versions_from_snapshots(snapshots: DataFrame) -> DataFrame:
    """Build SCD versions, without surrogate keys, from snapshots that may arrive out of order."""
    version_starts = scd.find_version_starts(
        latest_daily_snapshots(snapshots), TEAM_HISTORY
    )
    return scd.chain_versions(version_starts, TEAM_HISTORY)


def catch_up(load: Load, snapshots: DataFrame) -> bool:
    """Apply a backlog of dated snapshots after missed runs. Return whether any team changed."""
    tracked_df = snapshots.select(
        *TEAM, "snapshot_date", "received_at", *TEAM_HISTORY.tracked
    )
    daily_snapshots = latest_daily_snapshots(
        tracked_df.dropna(subset=TEAM_HISTORY.tracked)
    )
    return _merge_versions(
        load,
        scd.build_backlog_versions(
            _read_stored_versions(load, snapshots), daily_snapshots, TEAM_HISTORY
        ),
    )


def backfill(load: Load, snapshots: DataFrame) -> None:
    """Rebuild the history from the snapshot archive and reload any existing facts against it.

    New surrogate keys start above the existing ones, so an exported key is never reused for a
    different version.
    """
    previous_dim = load.read(DIM_TEAM)
    rebuilt_versions = versions_from_snapshots(snapshots)
    keyed_versions = scd.assign_version_keys(
        rebuilt_versions, TEAM_HISTORY, load.last_key(DIM_TEAM_HISTORY)
    )
    load.replace(DIM_TEAM_HISTORY, keyed_versions)
    facts.remap_streamed_team_keys(load, previous_dim)
    if load.is_loaded(FACT_MATCH_RESULTS):
        facts.load_facts(load)
    integrity.require_sound(load)


def repair(load: Load) -> None:
    """Repair the stored history and record the mapping from removed keys to their replacements.

    Facts that reference a removed version are remapped to its replacement in the same load.
    """
    versions = _read_stored_versions(load)
    _, key_replacements = run_in_parallel(
        load.spark,
        lambda: load.replace(
            REPAIRED_HISTORY, scd.repair_history(versions, TEAM_HISTORY)
        ),
        lambda: load.append(
            REPLACED_TEAM_KEYS, scd.get_key_replacements(versions, TEAM_HISTORY)
        ),
    )
    facts.replace_team_keys(load, key_replacements)


def _read_stored_versions(load: Load, scope_df: DataFrame | None = None) -> DataFrame:
    if load.exists(DIM_TEAM) and not load.exists(DIM_TEAM_HISTORY):
        raise ValueError("the team dimension keeps no history yet; start it first")
    return load.read(DIM_TEAM_HISTORY, scope_df).selectExpr(*DIM_TEAM_HISTORY.columns)


def _merge_versions(load: Load, new_versions: DataFrame) -> bool:
    """Expire, insert and update versions in a single upsert limited to teams with new versions."""
    with cached(new_versions) as new_versions:
        if has_changes := new_versions.count() > 0:
            existing_versions = _read_stored_versions(load, new_versions)
            last_key = load.last_key(DIM_TEAM_HISTORY)
            merged_versions = scd.add_versions(
                existing_versions, new_versions, TEAM_HISTORY, last_key
            )
            load.upsert(DIM_TEAM_HISTORY, merged_versions, TEAM)
    return has_changes
