"""Build and load the five dimension tables.

Members usually get sequence-based surrogate keys. For large facts, teams and players are keyed by
a hash of their natural key instead, so fact rows can compute their foreign keys without a join.
Members with hash collisions, and all members added later, get sequence-based keys above the hashed
keys and require a lookup.
"""

from collections.abc import Callable, Iterable
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart import league
from matchmart.functions.dates import date_key
from matchmart.league import COMPETITION
from matchmart.operators.checks import find_duplicate_keys, union_all
from matchmart.operators.groups import aggregate_grouping_sets
from matchmart.operators.keys import dense_keys, number_rows, unique_keys
from matchmart.operators.lookups import lookup, not_in, only_in
from matchmart.operators.sizing import is_large, spread
from matchmart.schema import Field, Table
from matchmart.session import run_in_parallel
from matchmart.sources.scratch import cached, materialize
from matchmart.sources.warehouse import Load, Snapshot
from matchmart.tables import (
    COMPETITIONS,
    DIM_DATE,
    DIM_LEAGUE,
    DIM_PLAYER,
    DIM_POSITION,
    PLAYER,
    TEAM,
)

DIM_PLAYER_BY_SEASON = DIM_PLAYER.with_fields(
    Field("first_season_start", "date"),
    Field("last_season_start", "date"),
    Field("season_count", "bigint"),
)
# In the star schema, players and positions count their source references and are deleted at zero.
DIM_PLAYER_WITH_REF_COUNT = DIM_PLAYER.with_fields(Field("uses", "bigint"))
DIM_POSITION_WITH_REF_COUNT = DIM_POSITION.with_fields(Field("uses", "bigint"))

# Hashed keys range from this value to twice it, leaving room for sequence-based keys on both sides.
FIRST_HASHED_KEY = 1 << 61


class PlayerCounts(NamedTuple):
    """Precomputed player ``row_count`` by team, position and player dimension partition.

    If a field is None, the step that needs it scans the source rows instead.
    """

    teams: DataFrame | None = None
    positions: DataFrame | None = None
    partitions: DataFrame | None = None


NO_PLAYER_COUNTS = PlayerCounts()


def hashed_key(table: Table, columns: Iterable[str] = ()) -> Column:
    """Compute a surrogate key by hashing the table's natural key or the equivalent ``columns``."""
    column_pairs = zip(columns or table.natural_key, table.natural_key, strict=True)
    digest = F.xxhash64(
        *(F.col(column).cast(table.types[name]) for column, name in column_pairs)
    )
    return F.pmod(digest, F.lit(FIRST_HASHED_KEY)) + FIRST_HASHED_KEY


def has_hashed_keys(snapshot: Snapshot, *tables: Table) -> bool:
    return all(snapshot.last_key(table) >= FIRST_HASHED_KEY for table in tables)


def build_season_members(seasons: DataFrame) -> DataFrame:
    start_date = F.col("start_date")
    return seasons.select(
        date_key(start_date).alias("date_key"),
        start_date.alias("full_date"),
        "season_name",
        F.year(start_date).alias("season_year_start"),
        (F.year(start_date) + 1).alias("season_year_end"),
    )


def read_reference_data(snapshot: Snapshot) -> tuple[DataFrame, DataFrame]:
    """Read the competitions and seasons back from the league and date dimensions."""
    seasons = snapshot.read(DIM_DATE).selectExpr(
        "season_name", "full_date AS start_date"
    )
    return COMPETITIONS.conform(snapshot.read(DIM_LEAGUE)), seasons


def select_named_players(player_stats: DataFrame) -> DataFrame:
    """Select competition and player columns for non-null players, with a numeric jersey."""
    named_players = player_stats.filter("player IS NOT NULL")
    return league.clean_players(named_players.select(*COMPETITION, *PLAYER))


def build_player_members(player_stats: DataFrame) -> DataFrame:
    """Return distinct players by name, jersey and position. Team is not part of the natural key."""
    return select_named_players(player_stats).select(*PLAYER).distinct()


def build_position_members(player_stats: DataFrame) -> DataFrame:
    """Return the distinct raw position names. Combined positions are not split."""
    return player_stats.select("position_name").dropna().distinct()


def rebuild(
    load: Load,
    table: Table,
    members: DataFrame,
    *,
    dense: bool = False,
    hashed: bool = False
) -> None:
    """Overwrite the dimension with ``members``. Facts only need unique keys, not ``dense`` ones."""
    if hashed:
        _write_with_hashed_keys(load, table, load.placed(table, members))
    else:
        load.replace(
            table, _assign_surrogate_keys(table, members, after=0, dense=dense)
        )


def extend(load: Load, table: Table, members: DataFrame) -> None:
    """Append members missing from the dimension, leaving existing rows and keys unchanged."""
    load.append(table, _build_new_members(load, table, members, load.read(table)))


def refresh_dimension(
    load: Load, table: Table, members: DataFrame, within: DataFrame
) -> None:
    """Replace the rows matching ``within`` with ``members``. Existing members keep their keys."""
    load.replace(
        table,
        _resolve_or_assign_keys(load, table, members, load.matching(table, within)),
        within,
    )


def upsert_seasons_and_leagues(
    load: Load, competitions: DataFrame, seasons: DataFrame
) -> None:
    """Insert new seasons and leagues and update changed ones. Leagues keep their keys."""

    def upsert_seasons() -> None:
        incoming = build_season_members(seasons)
        retained = load.read(DIM_DATE)
        for key_column in ("date_key", "season_name"):
            retained = not_in(retained, incoming.select(key_column), [key_column])
        load.replace(DIM_DATE, incoming.unionByName(retained))

    def upsert_leagues() -> None:
        existing = load.read(DIM_LEAGUE)
        changed = not_in(competitions, existing, COMPETITIONS.columns, match_nulls=True)
        load.upsert(
            DIM_LEAGUE,
            _resolve_or_assign_keys(load, DIM_LEAGUE, changed, existing),
            COMPETITION,
        )

    run_in_parallel(load.spark, upsert_seasons, upsert_leagues)


def count_players(load: Load, player_stats: DataFrame) -> PlayerCounts:
    """Precompute player row counts for all load steps in one scan. Skipped for small input."""
    if not is_large(player_stats):
        return NO_PLAYER_COUNTS
    player_partition = F.when(F.isnotnull("player"), F.col("part"))
    df = load.with_partition(DIM_PLAYER, player_stats).withColumn(
        "part", player_partition
    )
    teams, positions, partitions = aggregate_grouping_sets(
        df, [TEAM, ["position_name"], ["part"]], F.count("*").alias("row_count")
    )
    return PlayerCounts(teams, positions.dropna(), partitions.dropna())


def rebuild_players(
    load: Load, player_stats: DataFrame, counts: PlayerCounts = NO_PLAYER_COUNTS
) -> DataFrame | None:
    """Rebuild the player and position dimensions, reusing any precomputed ``counts``.

    If players get hashed keys, return those that got sequence-based keys due to hash collisions.
    """

    def rebuild_dimension(table: Table) -> DataFrame | None:
        references = _select_member_references(table, player_stats)
        ref_count = F.count("*").alias("uses")
        if table == DIM_PLAYER_WITH_REF_COUNT and is_large(player_stats):
            # Most players have only one or two rows, so aggregate them in the write tasks.
            members = load.dealt(table, references, PLAYER, "uses", counts.partitions)
            return _write_with_hashed_keys(load, table, members)
        if table == DIM_POSITION_WITH_REF_COUNT and counts.positions is not None:
            rebuild(
                load, table, counts.positions.withColumnRenamed("row_count", "uses")
            )
        else:
            rebuild(load, table, references.groupBy(*table.natural_key).agg(ref_count))
        return None

    colliding_players, _ = _run_for_players_and_positions(load, rebuild_dimension)
    return colliding_players


def update_player_ref_counts(load: Load, added: DataFrame, removed: DataFrame) -> None:
    """Update player and position reference counts from ``added`` and ``removed`` source rows.

    New members are inserted and unreferenced members are deleted. Only members whose count changes
    are read and written, so an unchanged squad causes no dimension I/O.
    """

    def update_ref_counts(table: Table) -> None:
        natural_key = table.natural_key
        signed_inputs = ((added, 1), (removed, -1))
        deltas = union_all(
            _select_member_references(table, df).withColumn("move", F.lit(sign))
            for df, sign in signed_inputs
        )
        net_deltas = (
            deltas.groupBy(*natural_key)
            .agg(F.sum("move").alias("move"))
            .filter("move <> 0")
        )
        with cached(net_deltas) as changes:
            existing = load.matching(table, changes.select(*natural_key))
            joined = lookup(changes, existing, natural_key, "left", match_nulls=True)
            referenced = joined.selectExpr(
                *natural_key, "coalesce(uses, 0) + move AS uses"
            ).filter("uses > 0")
            load.replace(
                table,
                _resolve_or_assign_keys(load, table, referenced, existing),
                changes.select(*natural_key),
            )

    _run_for_players_and_positions(load, update_ref_counts)


def seed_seasons_and_leagues(
    load: Load, competitions: DataFrame, seasons: DataFrame, *, dense: bool = False
) -> None:
    """Seed the manually maintained date and league dimensions, skipping any already loaded."""

    def seed(table: Table, members: DataFrame) -> None:
        if not load.is_loaded(table):
            rebuild(load, table, members, dense=dense)

    run_in_parallel(
        load.spark,
        lambda: seed(DIM_DATE, build_season_members(seasons)),
        lambda: seed(DIM_LEAGUE, competitions),
    )


def load_player_seasons(
    load: Load, player_stats: DataFrame, competitions: DataFrame, seasons: DataFrame
) -> None:
    """Incrementally load the player dimension for ``seasons`` later than those already loaded.

    Each season's new members get keys above those of all earlier seasons. Existing members keep
    their keys and only have their last season and season count updated. Reloading a season is a
    no-op. The player rows are read once, regardless of the number of seasons.
    """
    table = DIM_PLAYER_BY_SEASON
    season_starts = league.competition_seasons(competitions, seasons).select(
        *COMPETITION, "start_date"
    )
    player_seasons = lookup(
        select_named_players(player_stats), season_starts, COMPETITION
    ).select(*PLAYER, "start_date")
    changed = materialize(
        _extend_season_ranges(load.read(table), player_seasons.distinct()), ["debut"]
    )
    # Derive key offsets from per-season counts so that each season can be keyed independently.
    debut_counts = dict(
        sorted(changed.filter("debut IS NOT NULL").groupBy("debut").count().collect())
    )
    key_offsets = accumulate(debut_counts.values(), initial=load.last_key(table))
    new_players_by_season = (
        number_rows(changed.filter(F.col("debut") == start_date), "player_key", offset)
        for start_date, offset in zip(debut_counts, key_offsets)
    )
    load.upsert(
        table,
        union_all([changed.filter("debut IS NULL"), *new_players_by_season]),
        PLAYER,
    )


def _extend_season_ranges(existing: DataFrame, player_seasons: DataFrame) -> DataFrame:
    """Return updated season ranges for players seen after their last stored season.

    New players are included, and only they have a non-null ``debut``.
    """
    return (
        lookup(player_seasons, existing, PLAYER, "left", match_nulls=True)
        .filter("player_key IS NULL OR start_date > last_season_start")
        .groupBy(*PLAYER, "player_key")
        .agg(
            F.expr("min(least(first_season_start, start_date)) AS first_season_start"),
            F.expr("max(start_date) AS last_season_start"),
            F.expr("coalesce(max(season_count), 0) + count(*) AS season_count"),
        )
        .withColumn("debut", F.expr("IF(player_key IS NULL, first_season_start, NULL)"))
    )


def _run_for_players_and_positions(
    load: Load, step: Callable[[Table], Any]
) -> list[Any]:
    return run_in_parallel(
        load.spark,
        lambda: step(DIM_PLAYER_WITH_REF_COUNT),
        lambda: step(DIM_POSITION_WITH_REF_COUNT),
    )


def _select_member_references(table: Table, player_stats: DataFrame) -> DataFrame:
    """Select each row's player or position natural key, skipping rows where the name is null."""
    references = player_stats.select(*table.natural_key).dropna(
        subset=table.natural_key[0]
    )
    return league.clean_players(references)


def _write_with_hashed_keys(
    load: Load, table: Table, partitioned_members: DataFrame
) -> DataFrame:
    """Write members with hashed keys, then rekey and return those with hash collisions."""
    key_column = table.surrogate_key
    written = load.write(
        table,
        partitioned_members.withColumn(key_column, hashed_key(table)),
        in_place=True,
    )
    dimension = load.replace(table, written)
    duplicate_keys = materialize(
        find_duplicate_keys(
            spread(dimension.select(key_column), [key_column]), [key_column]
        ).select(key_column)
    )
    if duplicate_keys.isEmpty():
        return dimension.limit(0)
    colliding_members = only_in(dimension, duplicate_keys, [key_column]).drop(
        key_column
    )
    return load.upsert(
        table,
        _assign_surrogate_keys(table, colliding_members, load.last_key(table)),
        table.natural_key,
    )


def _resolve_or_assign_keys(
    load: Load, table: Table, members: DataFrame, existing: DataFrame
) -> DataFrame:
    """Look up surrogate keys in ``existing`` and assign new keys to unmatched members."""
    keys = existing.select(table.surrogate_key, *table.natural_key)
    matched = lookup(members, keys, table.natural_key, match_nulls=True)
    return matched.unionByName(_build_new_members(load, table, members, keys))


def _build_new_members(
    load: Load, table: Table, members: DataFrame, existing: DataFrame
) -> DataFrame:
    new_members = not_in(members, existing, table.natural_key, match_nulls=True)
    return _assign_surrogate_keys(table, new_members, load.last_key(table))


def _assign_surrogate_keys(
    table: Table, members: DataFrame, after: int, dense: bool = False
) -> DataFrame:
    if table.surrogate_key is None:
        return members
    assign_keys = dense_keys if dense else unique_keys
    return assign_keys(members, table.surrogate_key, table.natural_key, after)
