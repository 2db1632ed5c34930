"""Entity resolution for player rows that have no id.

Rows in a league with the same name, team, jersey and position form a stint. Each of the
``MATCHING_RULES`` groups stints into blocks by normalized attributes and links the members of a
block to one representative, so the edge count is linear in the number of stints, not quadratic.
Names within a club and role are also fuzzy matched. A person is a connected component of stints.

Three safeguards keep different people with the same name apart. A name alone is never a match. The
weaker rules skip any block in which two stints share a season. Matches never cross leagues, where a
shared name is almost always a coincidence and the rows hold no other evidence.

Stints and blocks are identified within their league by 64-bit hashes. The matching attributes are
therefore shuffled once by name and once by squad, and the full rows only once, to assign ids. For
large inputs, that last shuffle moves rows in batches.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmart.functions.numbers import clean_int, try_int
from matchmart.functions.text import blank_to_null, folded_name
from matchmart.league import COMPETITION
from matchmart.operators.checks import union_all
from matchmart.operators.components import connected_components
from matchmart.operators.fuzzy import find_fuzzy_matches
from matchmart.operators.groups import apply_by_group_size, find_hot_keys
from matchmart.operators.lookups import lookup, not_in, only_in
from matchmart.operators.parcels import map_by_hash
from matchmart.operators.sizing import is_large, spread
from matchmart.sources.scratch import materialize

# Normalized placeholder names, each shared by any number of unnamed players.
PLACEHOLDER_NAMES = ("trialist",)
# Prefixes of the four position groups, matching both full and abbreviated names.
ROLE_PATTERN = r"(?i)\b(goa|def|mid|for)"
# Fixed so that person ids are the same on any cluster.
ID_BUCKETS = 1 << 16
# Names and squads are hashed into this many buckets, whose sizes are cheap to count.
PARTITION_BUCKETS = 1 << 16

# Computes aggregates grouped by the given keys and adds them to every row of the group.
Summarize = Callable[..., DataFrame]


class MatchingRule(NamedTuple):
    """Matches stints on the ``evidence`` columns; ``same_season`` allows overlapping seasons."""

    evidence: tuple[str, ...]
    same_season: bool = False


# Every rule includes the name, so all of them can be applied after one shuffle.
MATCHING_RULES = (
    # A transfer with the same jersey, even mid-season, and a row with an inconsistent position.
    MatchingRule(("name", "jersey", "role"), same_season=True),
    MatchingRule(("name", "jersey", "club"), same_season=True),
    # A transfer with a new jersey.
    MatchingRule(("name", "role")),
    # A new jersey at the same club, when same-name players elsewhere disable the previous rule.
    MatchingRule(("name", "role", "club")),
)

_STINT_KEY = ("player", "league", "team", "jersey_no", "position_name")


def resolve_persons(
    player_stats: DataFrame, competitions: DataFrame, seasons: DataFrame
) -> DataFrame:
    """Add the league, season and ``person_id`` to each row. The id is null for unnamed players."""
    competition_names = competitions.select(*COMPETITION, "league_name", "season_name")
    competition_seasons = materialize(
        lookup(competition_names, seasons, ["season_name"], "left")
    )
    # Treat an unlisted competition as its own league.
    league_hash = F.expr(
        "xxhash64(league_name, IF(league_name IS NULL, competition_id, 0))"
    )
    rows = lookup(player_stats, competition_seasons, COMPETITION, "left").withColumn(
        "league", league_hash
    )
    rows = rows.withColumn("stint", _stint_hash())
    attributes = _matching_attributes(rows)
    hot_leagues = find_hot_keys(rows, ["league"])
    # The rules only test these strings for equality, so use their more compact hashes.
    string_columns = ("name", "club", "role", "season")
    hashed = attributes.withColumns(
        {c: F.when(F.isnotnull(c), F.xxhash64(c)) for c in string_columns}
    )
    rule_edges = _apply_by_partition(
        hashed, ["league", "name"], hot_leagues, _rule_match_edges
    )
    squad_members = attributes.dropna(subset=["role", "club"]).selectExpr(
        "league", "xxhash64(league, role, club) AS squad", "name", "stint", "season"
    )
    fuzzy_edges = _fuzzy_match_edges(
        _apply_by_partition(
            squad_members, ["squad"], hot_leagues, _fuzzy_match_candidates
        )
    )
    components = connected_components(
        rule_edges.unionByName(fuzzy_edges), "league", hot_leagues
    )
    resolved = _with_normalized_name(
        _with_person_ids(rows, components.withColumnRenamed("node", "stint"))
    )
    person_id = F.when(_is_real_name(), F.col("person_id")).alias("person_id")
    return resolved.select(
        person_id, "league_name", "season_name", "start_date", *player_stats.columns
    )


def summarize_careers(persons: DataFrame) -> DataFrame:
    """Aggregate ``resolve_persons`` output by person: modal name, seasons, starts and goals."""
    seasons = "collect_set(struct(start_date, season_name)) FILTER (WHERE start_date IS NOT NULL)"
    stat_columns = ("appearances", "goals")
    rows = persons.filter("person_id IS NOT NULL").select(
        *("person_id", "player", "league_name", "season_name", "start_date"),
        *(clean_int(F.col(name)).alias(name) for name in stat_columns),
    )
    totals = (
        spread(rows, ["person_id"])
        .groupBy("person_id", "league_name")
        .agg(
            F.mode("player", deterministic=True).alias("player"),
            F.expr(f"{seasons} AS played"),
            *(F.sum(name).alias(name) for name in stat_columns),
        )
    )
    return totals.selectExpr(
        "person_id",
        "league_name",
        "player",
        "array_min(played).season_name AS first_season",
        "array_max(played).season_name AS last_season",
        "size(played) AS seasons",
        "appearances",
        "goals",
    )


def _stint_hash() -> Column:
    """Hash the stint key.

    Spark's hash skips nulls, so an offset encodes which columns are null. It preserves the bucket.
    """
    null_offsets = (
        f"IF({name} IS NULL, {ID_BUCKETS << n}, 0)"
        for n, name in enumerate(_STINT_KEY[::-1])
    )
    digest = F.xxhash64(*_STINT_KEY)
    return F.coalesce(F.try_subtract(digest, F.expr(" + ".join(null_offsets))), digest)


def _with_normalized_name(rows: DataFrame) -> DataFrame:
    """Add the normalized ``name``. The explode stops filter pushdown from recomputing it."""
    return rows.withColumn("name", F.explode(F.array(folded_name(F.col("player")))))


def _is_real_name() -> Column:
    return ~F.col("name").isin(*PLACEHOLDER_NAMES)


def _matching_attributes(rows: DataFrame) -> DataFrame:
    """Select the normalized attributes the rules compare. Blank or invalid values become null."""
    named_rows = _with_normalized_name(rows).filter(_is_real_name())
    return named_rows.select(
        "league",
        "stint",
        "name",
        blank_to_null(F.lower(F.trim("team"))).alias("club"),
        try_int(F.col("jersey_no")).alias("jersey"),
        blank_to_null(
            F.lower(F.regexp_extract("position_name", ROLE_PATTERN, 1))
        ).alias("role"),
        # Treat a competition without a season as its own season.
        F.expr(
            "IF(start_date IS NULL, string(competition_id), string(start_date)) AS season"
        ),
    )


def _apply_by_partition(
    rows: DataFrame,
    partition_keys: Sequence[str],
    hot_leagues: DataFrame | None,
    transform: Callable[[DataFrame, Summarize], DataFrame],
) -> DataFrame:
    """Apply ``transform``, which must only aggregate among rows with equal ``partition_keys``.

    Rows are hashed into buckets (the ``home`` column). Normal-sized buckets are shuffled once and
    aggregated with window functions; oversized ones use a group-by and join.
    """

    def aggregate_by_window(
        df: DataFrame, keys: Sequence[str], **aggs: Column
    ) -> DataFrame:
        window = Window.partitionBy("home", *keys)
        return df.withColumns(
            {name: value.over(window) for name, value in aggs.items()}
        )

    def aggregate_by_join(
        df: DataFrame, keys: Sequence[str], **aggs: Column
    ) -> DataFrame:
        aggregated = df.groupBy(*keys).agg(
            *(value.alias(name) for name, value in aggs.items())
        )
        return lookup(df, aggregated, keys, match_nulls=True)

    bucketed = rows.withColumn(
        "home", F.pmod(F.xxhash64(*partition_keys), F.lit(PARTITION_BUCKETS))
    )
    hot_buckets = None
    if hot_leagues is not None:
        hot_buckets = find_hot_keys(
            only_in(bucketed, hot_leagues, ["league"]), ["home"]
        )
    return apply_by_group_size(
        bucketed,
        hot_buckets,
        lambda normal: transform(spread(normal, ["home"]), aggregate_by_window),
        lambda oversized: transform(oversized.distinct(), aggregate_by_join),
    )


def _with_person_ids(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Assign each stint an id, then set ``person_id`` to the minimum id in its ``component``."""
    stint_key = ["league", "stint"]
    component_key = ["league", "component"]
    bucket = F.pmod("stint", F.lit(ID_BUCKETS))
    hot_buckets = find_hot_keys(rows.select(bucket.alias("bucket")), ["bucket"])
    unassigned = rows.withColumn("person_id", F.lit(None).cast("bigint"))

    def assign_by_bucket(df: DataFrame) -> DataFrame:
        if is_large(df):
            return map_by_hash(df, "bucket", _assign_stint_ids).withColumn(
                "bucket", bucket
            )
        window = Window.partitionBy("bucket").orderBy("stint", "league")
        new_id = (
            (F.dense_rank().over(window).cast("bigint") - 1) * ID_BUCKETS
            + F.col("bucket")
            + 1
        )
        existing_id = F.max("person_id").over(
            window.rangeBetween(Window.currentRow, Window.currentRow)
        )
        return df.withColumn("person_id", F.coalesce(existing_id, new_id))

    def assign_by_distinct_stint(df: DataFrame) -> DataFrame:
        stints = df.groupBy("bucket", *stint_key).agg(
            F.max("person_id").alias("person_id")
        )
        return lookup(
            df.drop("person_id"), assign_by_bucket(stints), ["bucket", *stint_key]
        )

    def assign_ids(*dfs: DataFrame) -> DataFrame:
        """Union the inputs and give each row its stint's existing ``person_id``, or a new one."""
        combined = union_all(dfs).withColumn("bucket", bucket)
        return apply_by_group_size(
            combined, hot_buckets, assign_by_bucket, assign_by_distinct_stint
        )

    stint_ids = assign_ids(unassigned.select(*stint_key, "person_id"), components)
    linked = materialize(stint_ids.filter("component IS NOT NULL").drop("bucket"))
    min_ids = linked.groupBy(*component_key).agg(F.min("person_id").alias("least"))
    remapped = lookup(linked, min_ids, component_key, where=F.expr("least < person_id"))
    labels = remapped.selectExpr(*stint_key, "least AS person_id", "true AS is_label")
    return assign_ids(unassigned, labels).filter("is_label IS NULL")


def _assign_stint_ids(rows: pa.Table) -> pa.Table:
    """Give each row its stint's existing ``person_id``, or a new one. Requires complete buckets."""
    stint, league = (rows[name].to_numpy() for name in ("stint", "league"))
    order = np.lexsort((league, stint, stint % ID_BUCKETS))
    stint, league, bucket = stint[order], league[order], stint[order] % ID_BUCKETS
    is_first = np.r_[True, (stint[1:] != stint[:-1]) | (league[1:] != league[:-1])]
    rank = np.cumsum(is_first) - 1
    new_ids = (rank - rank[np.searchsorted(bucket, bucket)]) * ID_BUCKETS + bucket + 1
    input_ids = rows["person_id"].fill_null(0).to_numpy()[order]
    existing_ids = np.maximum.reduceat(input_ids, np.flatnonzero(is_first))[rank]
    ids = np.empty_like(new_ids)
    ids[order] = np.where(existing_ids > 0, existing_ids, new_ids)
    return rows.set_column(
        rows.column_names.index("person_id"), "person_id", pa.array(ids)
    )


def _rule_match_edges(rows: DataFrame, summarize: Summarize) -> DataFrame:
    """Build edges from each stint to the minimum stint of every block it belongs to."""
    block_exprs = ", ".join(
        f"IF({' AND '.join(f'{column} IS NOT NULL' for column in rule.evidence)},"
        f" xxhash64({index}, {', '.join(rule.evidence)}), NULL), {rule.same_season}"
        for index, rule in enumerate(MATCHING_RULES)
    )
    name_stats = summarize(
        rows, ["league", "name"], first=F.min("stint"), last=F.max("stint")
    )
    stack_expr = f"stack({len(MATCHING_RULES)}, {block_exprs}) AS (block, same_season)"
    members = (
        name_stats.filter("first <> last")
        .selectExpr("home", "league", "stint", "season", stack_expr)
        .filter("block IS NOT NULL")
    )
    block_key = ["block", "league"]
    season_stats = summarize(members, [*block_key, "season"], first=F.min("stint"))
    block_stats = summarize(
        season_stats,
        block_key,
        b=F.min("stint"),
        coincide=F.max(F.expr("stint <> first")),
    )
    return block_stats.filter("same_season OR NOT coincide").selectExpr(
        "league", "stint AS a", "b"
    )


def _fuzzy_match_candidates(rows: DataFrame, summarize: Summarize) -> DataFrame:
    """Return distinct rows whose name shares a first or last token with another in the squad."""
    tokens = rows.withColumn("word", _explode_first_and_last_names())
    token_stats = summarize(
        tokens, ["squad", "word"], first=F.min("name"), last=F.max("name")
    )
    return token_stats.filter("first <> last").select(*rows.columns).distinct()


def _explode_first_and_last_names() -> Column:
    first_name, last_name = (F.substring_index("name", " ", index) for index in (1, -1))
    return F.explode(F.array_distinct(F.array(first_name, last_name)))


def _fuzzy_match_edges(rows: DataFrame) -> DataFrame:
    """Build edges between similar names with the same club and role and no overlapping seasons.

    A name that matches two team-mates from the same season is ambiguous and is linked to neither.
    """
    spellings = materialize(
        rows.groupBy("league", "squad", "name")
        .agg(
            F.min("stint").alias("stint"),
            F.collect_set("season").alias("seasons"),
            F.count("*"),
        )
        .filter(F.size("seasons") == F.col("count(1)"))
        .drop("count(1)")
    )
    pairs = lookup(
        _similar_name_pairs(spellings), spellings, {"squad": "squad", "text": "name"}
    )
    pairs = lookup(
        pairs, spellings, {"squad": "squad", "candidate": "name"}, prefix="other_"
    )
    pairs = materialize(
        pairs.filter("NOT arrays_overlap(seasons, other_seasons)").selectExpr(
            "league", "stint AS a", "other_stint AS b", "other_seasons"
        )
    )
    matched_seasons = pairs.select("league", "a", F.explode("other_seasons"))
    ambiguous = (
        matched_seasons.groupBy(*matched_seasons.columns)
        .count()
        .filter("count > 1")
        .select("league", "a")
    )
    for endpoint in ("a", "b"):
        pairs = not_in(pairs, ambiguous, {"league": "league", endpoint: "a"})
    return pairs.drop("other_seasons")


def _similar_name_pairs(spellings: DataFrame) -> DataFrame:
    """Pair names in a squad that differ by a typo or a missing last name, in both directions.

    A typo is at most two edits that leave the first or last token intact.
    """
    tokens = spellings.select(
        "squad",
        F.col("name").alias("text"),
        _explode_first_and_last_names().alias("word"),
    )
    block_key = ["squad", "word"]
    candidates = materialize(
        only_in(
            tokens, tokens.groupBy(*block_key).count().filter("count > 1"), block_key
        )
    )
    typo_pairs = find_fuzzy_matches(
        candidates, candidates.withColumnRenamed("text", "candidate"), block_key
    )
    first_name_pairs = candidates.filter(
        "word = substring_index(text, ' ', 1)"
    ).selectExpr("squad", "stack(2, text, word, word, text) AS (text, candidate)")
    pairs = typo_pairs.select(*first_name_pairs.columns).union(first_name_pairs)
    return pairs.filter("text <> candidate").distinct()
