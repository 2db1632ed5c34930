"""Load the two fact tables, resolving dimension keys and routing invalid rows to reject tables.

Every lookup is an outer join that records an ``outcome``, so no source row is silently dropped.
When dimensions have hashed keys, only rows that may be invalid or use a non-hashed key need these
joins. Complete rows whose members are known to use hashed keys are written without a shuffle join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.functions.scores import is_score, split_score
from matchmart.league import COMPETITION, VENUES, team_join_keys
from matchmart.operators.lookups import lookup, lookup_via_map, not_in, only_in
from matchmart.operators.sieve import sift
from matchmart.operators.sizing import estimate_input_bytes
from matchmart.plans.dimensions import has_hashed_keys, hashed_key
from matchmart.schema import Table
from matchmart.session import run_in_parallel
from matchmart.sources.scratch import materialize
from matchmart.sources.warehouse import Load, Snapshot, StoredData
from matchmart.tables import (
    DIM_DATE,
    DIM_LEAGUE,
    DIM_PLAYER,
    DIM_POSITION,
    DIM_TEAM,
    DIM_TEAM_HISTORY,
    FACT_MATCH_RESULTS,
    FACT_PLAYER_SEASON,
    FACT_TEAM_MATCHES,
    FACTS,
    MATCH_RESULTS,
    PLAYER,
    REJECTED_MATCHES,
    REJECTED_PLAYERS,
    REJECTED_TEAM_MATCHES,
    SOURCE_MATCHES,
    SOURCE_PLAYERS,
    TEAM,
)

LOADED = "loaded"
NO_SEASON = "no_season"
_MISSING_PLAYER_OR_POSITION = "player IS NULL OR position_name IS NULL"

# Broadcast leagues and positions up to this stored size to preserve the fact rows' bucketing.
MAX_BROADCAST_BYTES = 16 << 20


def get_team_keys(
    snapshot: Snapshot, competitions: DataFrame | None = None
) -> DataFrame:
    """Return each team's surrogate key for new facts, using the current version if versioned."""
    teams = snapshot.matching(DIM_TEAM, competitions)
    if snapshot.exists(DIM_TEAM_HISTORY):
        return (
            teams.filter("is_current")
            .groupBy(*TEAM)
            .agg(F.max("team_key").alias("team_key"))
        )
    return teams.select(*TEAM, "team_key")


def get_league_keys(snapshot: Snapshot) -> DataFrame:
    """Return the league key and date key of each competition that has a season."""
    leagues = lookup_via_map(
        snapshot.read(DIM_LEAGUE), snapshot.read(DIM_DATE), "season_name", "date_key"
    )
    return leagues.select(*COMPETITION, "league_key", "date_key")


def resolve_matches(
    match_results: DataFrame, teams: DataFrame, leagues: DataFrame | None = None
) -> DataFrame:
    """Add home and away team keys, goals and ``outcome``, plus keys from ``leagues`` if given."""
    with_home_key = lookup(
        _with_league(match_results, leagues), teams, team_join_keys("home"), "left"
    )
    keyed = lookup(with_home_key, teams, team_join_keys("away"), "left", prefix="away_")
    outcome = (
        _missing_key_outcome(leagues, "team_key IS NULL OR away_team_key IS NULL")
        .when(~is_score(F.col("score")), "bad_score")
        .otherwise(LOADED)
    )
    resolved = keyed.withColumns({**split_score(F.col("score")), "outcome": outcome})
    return resolved.withColumnRenamed("team_key", "home_team_key")


def resolve_players(
    players: DataFrame, teams: DataFrame, leagues: DataFrame
) -> DataFrame:
    """Add the keys from ``teams`` and ``leagues``, and the ``outcome`` column."""
    outcome = (
        _missing_key_outcome(leagues, "team_key IS NULL")
        .when(F.expr(_MISSING_PLAYER_OR_POSITION), "missing_value")
        .otherwise(LOADED)
    )
    keyed = lookup(_with_league(players, leagues), teams, TEAM, "left")
    return keyed.withColumn("outcome", outcome)


def split_by_outcome(
    load: Load, resolved: DataFrame, fact: Table, reject_table: Table
) -> tuple[StoredData, StoredData]:
    return load.write_split(resolved, F.col("outcome") == LOADED, fact, reject_table)


def store_fact(
    load: Load,
    resolved: DataFrame,
    fact: Table,
    reject_table: Table,
    within: DataFrame | None = None,
    staged_facts: StoredData | None = None,
) -> None:
    """Overwrite a fact table and its reject table, optionally only for competitions in ``within``.

    ``staged_facts`` holds additional fact rows that have already been written.
    """
    loaded, rejected = split_by_outcome(load, resolved, fact, reject_table)
    if staged_facts:
        loaded = loaded.together_with(staged_facts)
    run_in_parallel(
        load.spark,
        lambda: load.replace(fact, loaded, within),
        lambda: load.replace(reject_table, rejected, _select_competition_keys(within)),
    )


def load_facts(
    load: Load,
    within: DataFrame | None = None,
    *,
    squads: DataFrame | None = None,
    numbered_players: DataFrame | None = None,
) -> None:
    """Load both fact tables in parallel from the stored sources and dimensions.

    ``within`` limits the load to specific competitions, each with the ``date_key`` its facts are
    stored under. Partitions for other seasons and buckets are then neither read nor written.
    ``squads`` and ``numbered_players`` are passed to ``load_player_fact``.
    """
    competitions = _select_competition_keys(within)
    teams, players, matches = run_in_parallel(
        load.spark,
        lambda: get_team_keys(load, competitions),
        lambda: load.matching(SOURCE_PLAYERS, competitions),
        lambda: load.matching(SOURCE_MATCHES, competitions),
    )
    run_in_parallel(
        load.spark,
        lambda: load_player_fact(
            load,
            players,
            teams,
            within,
            in_buckets=within is None,
            squads=squads,
            numbered_players=numbered_players,
        ),
        lambda: load_match_fact(
            load, matches, teams, within, in_buckets=within is None
        ),
    )


def load_match_fact(
    load: Load,
    match_results: DataFrame,
    teams: DataFrame,
    within: DataFrame | None = None,
    *,
    in_buckets: bool = False,
) -> None:
    """Load the match fact table, using ``teams`` from ``get_team_keys``.

    Set ``in_buckets`` when the input is a direct scan of the bucketed source table.
    """
    fact = FACT_MATCH_RESULTS
    leagues = get_league_keys(load)
    staged_facts = None
    if has_hashed_keys(load, DIM_TEAM):
        hashed_keys = {
            f"{venue}_team_key": hashed_key(DIM_TEAM, team_join_keys(venue))
            for venue in VENUES
        }
        source_teams = match_results.selectExpr(
            *COMPETITION, "stack(2, home_team, away_team) AS team"
        )
        unresolved_hashes = _find_unresolved_team_hashes(
            source_teams.distinct(), teams, leagues
        )
        score = F.col("score")
        match_results, valid_rows = sift(
            match_results,
            hashed_keys.values(),
            unresolved_hashes,
            also=~is_score(score),
        )
        valid_rows = valid_rows.withColumns({**hashed_keys, **split_score(score)})
        staged_facts = _write_valid_facts(
            load, fact, valid_rows, {"competition_id": leagues}, in_buckets
        )
    resolved = resolve_matches(match_results, teams, leagues)
    store_fact(load, resolved, fact, REJECTED_MATCHES, within, staged_facts)


def load_player_fact(
    load: Load,
    players: DataFrame,
    teams: DataFrame,
    within: DataFrame | None = None,
    *,
    in_buckets: bool = False,
    squads: DataFrame | None = None,
    numbered_players: DataFrame | None = None,
) -> None:
    """Load the player fact table from typed rows, using ``teams`` from ``get_team_keys``.

    Players are joined on name, jersey and position. Name and jersey alone can match several
    members, which would duplicate rows and inflate goal totals.

    Two optional inputs each save a scan: ``squads``, the input's distinct teams including nulls,
    and ``numbered_players``, all members of a hashed dimension whose key differs from their hash.
    """
    fact = FACT_PLAYER_SEASON
    leagues = get_league_keys(load)
    staged_facts = None
    pruning_rows = None if within is None else players
    members = load.read(DIM_PLAYER, near=pruning_rows).select("player_key", *PLAYER)
    positions = load.read(DIM_POSITION).select("position_key", "position_name")
    hashed_keys = {
        "team_key": hashed_key(DIM_TEAM),
        "player_key": hashed_key(DIM_PLAYER),
    }
    player_key = F.col("player_key")
    if has_hashed_keys(load, DIM_PLAYER):
        if numbered_players is None:
            numbered_players = materialize(
                members.filter(~player_key.eqNullSafe(hashed_keys["player_key"]))
            )
        members = numbered_players.select(*members.columns)
        player_key = F.coalesce(player_key, hashed_keys["player_key"])
    if has_hashed_keys(load, DIM_PLAYER, DIM_TEAM):
        unresolved_player_hashes = members.select(hashed_keys["player_key"])
        squads = players.select(*TEAM).distinct() if squads is None else squads
        unresolved_hashes = _find_unresolved_team_hashes(squads, teams, leagues).union(
            unresolved_player_hashes
        )
        players, valid_rows = sift(
            players,
            hashed_keys.values(),
            unresolved_hashes,
            also=F.expr(_MISSING_PLAYER_OR_POSITION),
        )
        lookup_tables = {"competition_id": leagues, "position_name": positions}
        staged_facts = _write_valid_facts(
            load, fact, valid_rows.withColumns(hashed_keys), lookup_tables, in_buckets
        )
    resolved = resolve_players(players, teams, leagues)
    keyed = lookup(
        lookup(resolved, members, PLAYER, "left"), positions, ["position_name"], "left"
    )
    store_fact(
        load,
        keyed.withColumn("player_key", player_key),
        fact,
        REJECTED_PLAYERS,
        within,
        staged_facts,
    )


def remap_streamed_team_keys(
    load: Load, previous_teams: DataFrame, competitions: DataFrame | None = None
) -> None:
    """Remap streamed match facts from ``previous_teams`` keys to current keys by team name.

    These facts have no stored source to reload from. Rows whose team no longer exists are rejected.
    """
    if not load.is_loaded(FACT_TEAM_MATCHES):
        return
    rows = load.matching(FACT_TEAM_MATCHES, competitions)
    team_names = previous_teams["team_key", "team"]
    for venue in VENUES:
        rows = lookup(
            rows,
            team_names,
            {f"{venue}_team_key": "team_key"},
            "left",
            prefix=f"{venue}_",
        )
    score = F.concat_ws(":", "home_goals", "away_goals")
    match_results = MATCH_RESULTS.conform(rows.withColumn("score", score))
    resolved = resolve_matches(match_results, get_team_keys(load, competitions))
    loaded, rejected = split_by_outcome(
        load, resolved, FACT_TEAM_MATCHES, REJECTED_TEAM_MATCHES
    )
    load.replace(FACT_TEAM_MATCHES, loaded, competitions)
    load.append(REJECTED_TEAM_MATCHES, rejected)


def replace_team_keys(load: Load, key_mapping: DataFrame) -> None:
    """Update stored facts that reference a team's ``removed_key`` to use its ``kept_key``."""
    for fact in filter(load.is_loaded, (*FACTS, FACT_TEAM_MATCHES)):
        rows = load.read(fact)
        foreign_keys = [name for name in fact.columns if name.endswith("team_key")]
        for name in foreign_keys:
            rows = lookup(
                rows, key_mapping, {name: "removed_key"}, "left", prefix=f"{name}_"
            )
        affected = rows.dropna(
            how="all", subset=[f"{name}_kept_key" for name in foreign_keys]
        )
        remapped = affected.withColumns(
            {name: F.coalesce(f"{name}_kept_key", name) for name in foreign_keys}
        )
        load.upsert(fact, remapped, [*COMPETITION, fact.surrogate_key])


def _find_unresolved_team_hashes(
    source_teams: DataFrame, teams: DataFrame, leagues: DataFrame
) -> DataFrame:
    """Return hashes of ``source_teams`` that are unknown, lack a season or use a non-hashed key."""
    resolved_teams = only_in(
        teams.filter(F.col("team_key") == hashed_key(DIM_TEAM)), leagues, COMPETITION
    )
    return not_in(source_teams, resolved_teams, TEAM).select(
        hashed_key(DIM_TEAM).alias("hash")
    )


def _write_valid_facts(
    load: Load,
    fact: Table,
    rows: DataFrame,
    lookup_tables: dict[str, DataFrame],
    in_buckets: bool,
) -> StoredData:
    """Add the remaining keys from ``lookup_tables`` (indexed by join key) and write the rows."""
    can_broadcast = all(
        estimate_input_bytes(lookup_df) <= MAX_BROADCAST_BYTES
        for lookup_df in lookup_tables.values()
    )
    for join_key, lookup_df in lookup_tables.items():
        rows = lookup(
            rows,
            F.broadcast(lookup_df) if can_broadcast else lookup_df,
            [join_key],
            "left",
        )
    return load.write(fact, rows, in_place=in_buckets and can_broadcast)


def _select_competition_keys(within: DataFrame | None) -> DataFrame | None:
    return None if within is None else within.select(*COMPETITION)


def _with_league(rows: DataFrame, leagues: DataFrame | None) -> DataFrame:
    return rows if leagues is None else lookup(rows, leagues, COMPETITION, "left")


def _missing_key_outcome(
    leagues: DataFrame | None, missing_team_condition: str
) -> Column:
    """Build the ``outcome`` expression for rows with a missing season or team key.

    A missing season rejects all of a competition's rows, so it takes precedence over other outcomes.
    """
    is_season_missing = F.lit(False) if leagues is None else F.isnull("date_key")
    return F.when(is_season_missing, NO_SEASON).when(
        F.expr(missing_team_condition), "unknown_team"
    )
