"""Generic slowly changing dimension (SCD) Type 6 operations.

Every change to a tracked column opens a new version (Type 2), and every version also carries the
member's latest tracked values as ``current_<name>`` (Type 1). ``valid_from`` and ``valid_to`` are
both inclusive, so a version ends the day before the next one starts.

Plain windows partitioned by member are only used on data with at most one row per member and day,
which bounds the partition size. Stored versions have no such guarantee, so they use
``add_window_columns`` to handle skew.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmart.functions.dates import previous_day
from matchmart.operators.groups import (
    get_max_row_per_key,
    find_hot_keys,
    add_window_columns,
)
from matchmart.operators.keys import unique_keys
from matchmart.operators.lookups import any_of, lookup, not_in, only_in
from matchmart.operators.updates import add_missing_columns, update_from

OPEN_END = "DATE '9999-12-31'"


@dataclass(frozen=True)
class Type6Spec:
    """The columns of a versioned dimension: surrogate key, business key and attributes."""

    key: str
    member: tuple[str, ...]
    tracked: tuple[str, ...]
    untracked: tuple[str, ...] = ()

    @property
    def attributes(self) -> tuple[str, ...]:
        return (*self.tracked, *self.untracked)

    @property
    def current(self) -> tuple[str, ...]:
        return tuple(f"current_{name}" for name in self.tracked)


@dataclass(frozen=True)
class ChangeRules:
    """Options for detecting changes and populating new versions."""

    # Treat a transition to or from null as a change.
    null_safe: bool = False
    # Insert a version for members that have no current version.
    insert_new: bool = False
    # Take untracked values from the snapshot instead of the previous version.
    refresh_untracked: bool = False
    # Update a version in place if it starts on or after the load date, to avoid inverted intervals.
    protect_intervals: bool = False
    # With protect_intervals, raise if the load date precedes a version that it would change.
    refuse_backdating: bool = True


PLAIN_RULES = ChangeRules()


def init_history(
    dimension: DataFrame, spec: Type6Spec, valid_from: Column
) -> DataFrame:
    """Initialize each row as an open-ended current version, preserving existing history columns."""
    return add_missing_columns(
        dimension,
        {
            "valid_from": valid_from,
            "valid_to": F.expr(OPEN_END),
            "is_current": F.lit(True),
            **{f"current_{name}": F.col(name) for name in spec.tracked},
        },
    )


def get_current_versions(versions: DataFrame, spec: Type6Spec) -> DataFrame:
    """Return each member's current version, breaking ties by the highest surrogate key.

    ``current_rows`` counts the member's versions that are flagged as current.
    """
    current_versions = versions.filter("is_current")
    return get_max_row_per_key(
        current_versions, spec.member, [spec.key], F.expr("count(*) AS current_rows")
    )


def detect_changes(
    versions: DataFrame,
    snapshot: DataFrame,
    spec: Type6Spec,
    rules: ChangeRules = PLAIN_RULES,
) -> DataFrame:
    """Return the members that need a new version, given a snapshot with one row per member.

    Each row has the new attributes, plus the superseded version's values as ``base_<name>``.
    """
    join_type = "left" if rules.insert_new else "inner"
    joined = lookup(
        snapshot,
        get_current_versions(versions, spec),
        spec.member,
        join_type,
        prefix="base_",
    )
    template = "NOT ({0} <=> base_{0})" if rules.null_safe else "{0} <> base_{0}"
    is_new = f"base_{spec.key} IS NULL"
    is_changed = " OR ".join([is_new, *map(template.format, spec.tracked)])
    should_refresh = "true" if rules.refresh_untracked else is_new
    return joined.filter(is_changed).selectExpr(
        *spec.member,
        *spec.tracked,
        *(
            f"IF({should_refresh}, {name}, base_{name}) AS {name}"
            for name in spec.untracked
        ),
        *(f"base_{name}" for name in (spec.key, "valid_from", *spec.tracked)),
    )


def assign_effective_dates(
    changes: DataFrame, spec: Type6Spec, effective_date: date, rules: ChangeRules
) -> DataFrame:
    """Convert detected changes to versions starting on ``effective_date``, for ``add_versions``."""
    new_versions = changes.withColumn(
        "valid_from", F.lit(effective_date.isoformat()).cast("date")
    )
    columns = [*spec.member, *spec.attributes]
    if not rules.protect_intervals:
        return new_versions.select(*columns, "valid_from")
    if (
        rules.refuse_backdating
        and not new_versions.filter("base_valid_from > valid_from").isEmpty()
    ):
        raise ValueError(
            f"{effective_date} lies before the start of a version that it would change"
        )
    return new_versions.selectExpr(
        *columns,
        "greatest(valid_from, base_valid_from) AS valid_from",
        f"IF(base_valid_from >= valid_from, base_{spec.key}, NULL) AS {spec.key}",
    )


def chain_versions(version_starts: DataFrame, spec: Type6Spec) -> DataFrame:
    """Build contiguous, open-ended history from one row per member and ``valid_from``."""
    member_window = Window.partitionBy(*spec.member).orderBy("valid_from")
    unbounded_window = member_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    next_start = F.lead("valid_from").over(member_window)
    return version_starts.withColumns(
        {
            "valid_to": F.coalesce(previous_day(next_start), F.expr(OPEN_END)),
            "is_current": next_start.isNull(),
            **{
                f"current_{name}": F.last(name).over(unbounded_window)
                for name in spec.tracked
            },
        }
    )


def assign_version_keys(
    versions: DataFrame, spec: Type6Spec, last_key: int
) -> DataFrame:
    """Assign a surrogate key greater than ``last_key`` to each version that lacks one."""
    keyed = unique_keys(versions, "_fresh", spec.member, last_key, day="valid_from")
    existing_key_columns = [spec.key] if spec.key in versions.columns else []
    return keyed.withColumn(spec.key, F.coalesce(*existing_key_columns, "_fresh")).drop(
        "_fresh"
    )


def add_versions(
    versions: DataFrame, new_versions: DataFrame, spec: Type6Spec, last_key: int
) -> DataFrame:
    """Merge ``new_versions`` and return the full history of the affected members only.

    Their current versions expire the day before the first new one, and all their versions get the
    latest ``current_<name>`` values. A new row with a surrogate key replaces that key's version.
    """
    chained = chain_versions(new_versions, spec)
    member_updates = chained.groupBy(*spec.member, *spec.current).agg(
        F.min("valid_from").alias("start")
    )
    end_date = previous_day(F.col("source_start"))
    assignments = {
        "valid_to": F.when(F.col("is_current"), end_date).otherwise(F.col("valid_to")),
        "is_current": F.lit(False),
        **{name: F.col(f"source_{name}") for name in spec.current},
    }
    prior_versions = update_from(
        versions, member_updates, spec.member, assignments, updated_only=True
    )
    if spec.key in new_versions.columns:
        prior_versions = not_in(
            prior_versions, new_versions.select(spec.key), [spec.key]
        )
    return prior_versions.unionByName(assign_version_keys(chained, spec, last_key))


def apply_snapshot(
    versions: DataFrame,
    snapshot: DataFrame,
    spec: Type6Spec,
    effective_date: date,
    rules: ChangeRules = PLAIN_RULES,
) -> DataFrame:
    """Apply a snapshot and return the full dimension. An unchanged snapshot is a no-op."""
    new_versions = assign_effective_dates(
        detect_changes(versions, snapshot, spec, rules), spec, effective_date, rules
    )
    last_key = versions.agg(F.max(spec.key)).first()[0] or 0
    unchanged = not_in(versions, new_versions.select(*spec.member), spec.member)
    return unchanged.unionByName(add_versions(versions, new_versions, spec, last_key))


def find_version_starts(observations: DataFrame, spec: Type6Spec) -> DataFrame:
    """Return each member's first observation and every later one that changes a tracked value.

    Expects one row per member and ``valid_from``.
    """
    tracked_values = F.struct(*spec.tracked)
    previous_values = F.lag(tracked_values).over(
        Window.partitionBy(*spec.member).orderBy("valid_from")
    )
    compared = observations.withColumn(
        "_same", tracked_values.eqNullSafe(previous_values)
    )
    return compared.filter("NOT _same").drop("_same")


def build_backlog_versions(
    versions: DataFrame, observations: DataFrame, spec: Type6Spec
) -> DataFrame:
    """Build the versions that follow each current version from a backlog of dated observations.

    The backlog is processed in a single pass, however many days it spans. Members without a current
    version are skipped, and untracked values are carried forward.
    """
    backlog = observations.select(*spec.member, "valid_from", *spec.tracked)
    newer_observations = lookup(
        backlog,
        get_current_versions(versions, spec),
        spec.member,
        prefix="base_",
        where=F.expr("valid_from > base_valid_from"),
    )
    tracked_values = F.struct(*spec.tracked)
    base_values = F.struct(
        *(F.col(f"base_{name}").alias(name) for name in spec.tracked)
    )
    previous_values = F.lag(tracked_values).over(
        Window.partitionBy(*spec.member).orderBy("valid_from")
    )
    compared = newer_observations.withColumn(
        "_same", tracked_values.eqNullSafe(F.coalesce(previous_values, base_values))
    )
    return compared.filter("NOT _same").selectExpr(
        *backlog.columns, *(f"base_{name} AS {name}" for name in spec.untracked)
    )


def with_previous_values(versions: DataFrame, spec: Type6Spec) -> DataFrame:
    """Add the previous version's tracked values as ``previous_<name>`` (SCD Type 3 view)."""
    return add_window_columns(
        versions,
        spec.member,
        ["valid_from", spec.key],
        find_hot_keys(versions, spec.member),
        nearby=lambda window: {
            f"previous_{name}": F.lag(name).over(window) for name in spec.tracked
        },
    )


def get_member_history(
    versions: DataFrame, spec: Type6Spec, condition: Column
) -> DataFrame:
    """Return all versions of members with any row matching ``condition``, numbered oldest first."""
    members = versions.filter(condition).select(*spec.member).distinct()
    return add_window_columns(
        only_in(versions, members, spec.member),
        spec.member,
        ["valid_from", spec.key],
        find_hot_keys(versions, spec.member),
        position="version_no",
    )


def audit_history(versions: DataFrame, spec: Type6Spec) -> DataFrame:
    """Return one row per member with counts of each type of history integrity violation."""
    projected = versions.drop(*spec.untracked)
    current_values = get_current_versions(projected, spec).select(
        *spec.member, *spec.tracked
    )
    is_stale = any_of(
        ~F.col(f"current_{name}").eqNullSafe(F.col(f"base_{name}"))
        for name in spec.tracked
    )
    flagged = lookup(
        projected,
        current_values.withColumn("found", F.lit(True)),
        spec.member,
        "left",
        prefix="base_",
    ).withColumns(
        {
            "is_stale": F.col("base_found") & is_stale,
            "is_inverted": F.expr("valid_to < valid_from"),
        }
    )
    # Sort inverted intervals last so that they never fall between two valid versions.
    with_date_diffs = add_window_columns(
        flagged,
        spec.member,
        ["is_inverted", "valid_from", spec.key],
        find_hot_keys(versions, spec.member),
        nearby=lambda window: {
            "step": F.datediff("valid_from", F.lag("valid_to").over(window))
        },
    )
    audit_counts = with_date_diffs.groupBy(*spec.member).agg(
        F.expr("count(*) AS versions"),
        F.expr("count_if(is_current) AS current_rows"),
        F.expr("count_if(is_inverted) AS inverted"),
        F.expr("count_if(NOT is_inverted AND step > 1) AS gap_count"),
        F.expr("count_if(NOT is_inverted AND step < 1) AS overlap_count"),
        F.expr("count_if(is_stale) AS stale"),
    )
    return audit_counts.withColumn(
        "sound",
        F.expr("current_rows = 1 AND inverted + gap_count + overlap_count + stale = 0"),
    )


def repair_history(versions: DataFrame, spec: Type6Spec) -> DataFrame:
    """Rebuild contiguous history and flag the modified versions in the ``repaired`` column.

    Versions are deduplicated by member and ``valid_from``, keeping the highest surrogate key.
    """
    derived_values = F.struct("valid_to", "is_current", *spec.current)
    deduplicated = get_max_row_per_key(
        versions, [*spec.member, "valid_from"], [spec.key]
    )
    chained = chain_versions(deduplicated.withColumn("_stored", derived_values), spec)
    return chained.withColumn(
        "repaired", ~derived_values.eqNullSafe(F.col("_stored"))
    ).drop("_stored")


def get_key_replacements(versions: DataFrame, spec: Type6Spec) -> DataFrame:
    """Map each key removed by ``repair_history`` to the surviving key that facts should use."""
    dedup_keys = [*spec.member, "valid_from"]
    duplicate_groups = (
        versions.groupBy(*dedup_keys)
        .agg(F.max(spec.key).alias("kept_key"), F.count("*").alias("sharing"))
        .filter("sharing > 1")
    )
    removed = lookup(
        versions,
        duplicate_groups,
        dedup_keys,
        where=F.col(spec.key) != F.col("kept_key"),
    )
    return removed.selectExpr(f"{spec.key} AS removed_key", "kept_key")
