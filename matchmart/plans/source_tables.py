"""Initial load, file-based refresh and corrections for the three typed source tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart import league, tables
from matchmart.functions.scores import POINTS_FOR_WIN
from matchmart.league import COMPETITION
from matchmart.operators.checks import union_all
from matchmart.operators.groups import get_max_row_per_key
from matchmart.operators.keys import number_rows, unique_keys
from matchmart.operators.lookups import not_in, only_in
from matchmart.operators.sizing import is_large
from matchmart.operators.updates import update_from, update_where
from matchmart.plans import dimensions
from matchmart.plans.staging import quarantine
from matchmart.schema import Field, Table
from matchmart.session import run_in_parallel
from matchmart.sources import layouts
from matchmart.sources.scratch import cached, materialize
from matchmart.sources.warehouse import Load, Snapshot
from matchmart.tables import (
    DROP,
    FIXTURE,
    SOURCE_MATCHES,
    SOURCE_PLAYERS,
    SOURCE_STANDINGS,
    TEAM,
)

REFRESHED_STANDINGS = Table(
    "refreshed_standings", (tables.COMPETITION_ID, tables.DROP_DATE)
)

# Corrections are not range-checked, so widen the incremented columns to avoid overflow.
CORRECTED_STANDINGS = SOURCE_STANDINGS.with_fields(
    Field("w", "bigint"), Field("pts", "bigint")
)

_VIOLATION_EXPRS = {
    "duplicate_teams": "count_if(team IS NOT NULL AND listed > 1)",
    "bad_names": f"""sum(IF(length(team) <= {tables.MAX_TEAM_NAME_LENGTH}, 0,
                            listed + home + away + player))""",
    "orphan_home": "count_if(team IS NOT NULL AND listed = 0 AND home > 0)",
    "orphan_away": "count_if(team IS NOT NULL AND listed = 0 AND away > 0)",
    "orphan_player": "count_if(team IS NOT NULL AND listed = 0 AND player > 0)",
}


def read_stored_sources(snapshot: Snapshot) -> list[DataFrame]:
    """Read the typed standings, results and players, which can be used in place of raw inputs."""
    sources = (SOURCE_STANDINGS, SOURCE_MATCHES, SOURCE_PLAYERS)
    if missing := [table.name for table in sources if not snapshot.is_loaded(table)]:
        raise ValueError(f"the warehouse holds no {' or '.join(missing)}")
    return [table.conform(snapshot.read(table)) for table in sources]


def store_sources(
    load: Load,
    standings: DataFrame,
    match_results: DataFrame,
    player_stats: DataFrame,
    *,
    squads: DataFrame | None = None,
) -> None:
    """Overwrite the three typed tables with the given rows, including invalid ones.

    ``squads`` holds the player ``row_count`` per team. Without it, large input is scanned and
    numbered a second time to compute its bucket sizes.
    """

    def write_table(
        table: Table, df: DataFrame, partitions: DataFrame | None = None
    ) -> None:
        if is_large_input := is_large(df):
            # Rows with adjacent ids are similar, so clustering them improves compression.
            cluster_keys = [F.shiftright(table.surrogate_key, 8)]
            df = load.dealt(
                table, table.conform(df), cluster_keys, partitions=partitions
            )
        load.replace(table, load.write(table, df, in_place=is_large_input))

    partition_sizes = None
    if squads is not None:
        partition_sizes = (
            load.with_partition(SOURCE_PLAYERS, squads).groupBy("part").sum("row_count")
        )
    run_in_parallel(
        load.spark,
        lambda: write_table(
            SOURCE_PLAYERS, build_typed_players(player_stats), partition_sizes
        ),
        lambda: write_table(SOURCE_MATCHES, match_results),
        lambda: load.replace(SOURCE_STANDINGS, standings),
    )


def build_typed_players(player_stats: DataFrame, id_offset: int = 0) -> DataFrame:
    """Clean player rows, assigning a ``player_id`` above ``id_offset`` if the column is missing."""
    if "player_id" not in player_stats.columns:
        player_stats = number_rows(player_stats, "player_id", id_offset)
    return league.clean_players(player_stats)


def check_sources(
    standings: DataFrame, match_results: DataFrame, player_stats: DataFrame
) -> DataFrame:
    """Return row counts, key violation counts and a ``passed`` flag for each competition.

    Counting references to each team name by role covers every check at once, without a join.
    """
    listed_teams = standings.selectExpr(*TEAM, "'listed' AS team_role")
    refs = union_all([listed_teams, league.team_mentions(match_results, player_stats)])
    roles = ("listed", "home", "away", "player")
    counts = refs.groupBy(*TEAM).agg(
        *(F.expr(f"count_if(team_role = '{r}') AS {r}") for r in roles)
    )
    report = counts.groupBy(*COMPETITION).agg(
        F.expr("sum(listed) AS standings_rows"),
        F.expr("sum(home) AS match_rows"),
        F.expr("sum(player) AS player_rows"),
        *(
            F.expr(f"{expr} AS {violation}")
            for violation, expr in _VIOLATION_EXPRS.items()
        ),
    )
    return report.withColumn("passed", F.greatest(*_VIOLATION_EXPRS) == 0)


def set_up_sources(
    load: Load, standings: DataFrame, match_results: DataFrame, player_stats: DataFrame
) -> DataFrame:
    """Store only the competitions that pass ``check_sources`` and return the validation report."""
    report = materialize(check_sources(standings, match_results, player_stats))
    valid_competitions = report.filter("passed").select(*COMPETITION)
    sources = (standings, match_results, player_stats)
    store_sources(
        load, *(only_in(df, valid_competitions, COMPETITION) for df in sources)
    )
    if load.is_loaded(tables.DIM_PLAYER):
        # Fact tables are unchanged until the next reload, so no member can be removed yet.
        players = load.read(SOURCE_PLAYERS)
        dimensions.update_player_ref_counts(load, players, removed=players.limit(0))
    return report


def refresh_standings(load: Load, lines: DataFrame) -> None:
    """Overwrite each competition's standings with its latest valid file, even if it is empty."""
    with cached(layouts.parse_lines(lines, layouts.STANDINGS_FILE)) as parsed:
        reject_counts = parsed.groupBy(*DROP).agg(F.count("reason").alias("rejects"))
        valid_files = reject_counts.filter(F.col("rejects") <= layouts.MAX_REJECTS)
        latest_drops = valid_files.groupBy(*COMPETITION).agg(
            F.max("drop_date").alias("drop_date")
        )
        refreshed = load.replace(REFRESHED_STANDINGS, latest_drops)
        new_rows = only_in(parsed.filter("accepted"), refreshed, DROP)
        run_in_parallel(
            load.spark,
            lambda: load.replace(
                SOURCE_STANDINGS, new_rows, within=refreshed.select(*COMPETITION)
            ),
            lambda: quarantine(
                load, layouts.rejected_lines(parsed, layouts.STANDINGS_FILE)
            ),
        )


def merge_match_files(load: Load, lines: DataFrame) -> int:
    """Upsert the latest complete record for each fixture into the stored results.

    Changed rows are stamped with their file's ``drop_date``. Returns the maximum id before
    the merge; every inserted fixture has a higher id.
    """
    parsed = layouts.parse_lines(lines, layouts.MATCHES_FILE)
    with cached(parsed.select(*FIXTURE, "score", "drop_date", "line_no")) as incoming:
        latest_records = get_max_row_per_key(
            incoming.dropna(), FIXTURE, ["drop_date", "line_no"]
        )
        fixtures = materialize(latest_records)
        last_id = load.last_key(SOURCE_MATCHES)
    # The target table is much larger than the incoming batch, so join against it only once.
    changed_on = F.expr("IF(score <=> source_score, NULL, source_drop_date)")
    assignments = {"score": F.col("source_score"), "drop_date": changed_on}
    matched = materialize(
        update_from(
            load.read(SOURCE_MATCHES), fixtures, FIXTURE, assignments, updated_only=True
        )
    )
    updates = matched.filter("drop_date IS NOT NULL")
    unmatched = not_in(fixtures, matched.select(*FIXTURE).distinct(), FIXTURE)
    inserts = unique_keys(unmatched, "match_id", FIXTURE, last_id)
    load.upsert(
        SOURCE_MATCHES, union_all([updates, inserts]), [*COMPETITION, "match_id"]
    )
    return last_id


def award_win(load: Load, condition: Column, ruling: str) -> bool:
    """Add one win and its points to the stored standings rows that match ``condition``.

    ``ruling`` identifies the decision and acts as an idempotency key, so reruns do not apply
    it again. Returns whether this call applied it.
    """
    marker = f"ruling:{ruling}"
    if marker in load.markers:
        return False
    standings = CORRECTED_STANDINGS.conform(load.read(SOURCE_STANDINGS))
    assignments = {"pts": F.col("pts") + POINTS_FOR_WIN, "w": F.col("w") + 1}
    load.replace(CORRECTED_STANDINGS, update_where(standings, condition, assignments))
    load.markers[marker] = True
    return True
