from datetime import date, timedelta
from itertools import groupby, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchmart.operators import scd
from matchmart.operators.scd import ChangeRules
from tests.support import make_df, sort_rows, values

SPEC = scd.Type6Spec(key="key", member=("team",), tracked=("pts",), untracked=("w",))
VERSIONS_SCHEMA = (
    "key bigint, team string, pts int, w int, "
    "valid_from date, valid_to date, is_current boolean, current_pts int"
)
VERSION_COLUMNS = [column.split()[0] for column in VERSIONS_SCHEMA.split(", ")]
START = date(2021, 8, 1)
TODAY = date(2025, 11, 27)
OPEN = date(9999, 12, 31)
YESTERDAY = TODAY - timedelta(1)
TOMORROW = TODAY + timedelta(1)

TWO_VERSIONS = [
    (1, "Alder", 69, 20, START, YESTERDAY, False, 72),
    (2, "Alder", 72, 20, TODAY, OPEN, True, 72),
]


def apply_scd_snapshot(spark, versions, snapshot, day, **rules):
    result_df = scd.apply_snapshot(
        make_df(spark, VERSIONS_SCHEMA, versions),
        make_df(spark, "team string, pts int, w int", snapshot),
        SPEC,
        day,
        ChangeRules(**rules),
    )
    return values(result_df, *VERSION_COLUMNS)


def drop_surrogate_keys(versions):
    return [version[1:] for version in versions]


def test_tracked_change_closes_current_version_and_opens_new_one(spark):
    dimension_df = make_df(
        spark, "key bigint, team string, pts int, w int", [(1, "Alder", 69, 20)]
    )
    initial_versions = values(scd.init_history(dimension_df, SPEC, F.lit(START)))
    assert initial_versions == [(1, "Alder", 69, 20, START, OPEN, True, 69)]
    updated_versions = apply_scd_snapshot(
        spark, initial_versions, [("Alder", 72, 21)], TODAY
    )
    assert drop_surrogate_keys(updated_versions) == drop_surrogate_keys(TWO_VERSIONS)


@pytest.mark.parametrize(
    "snapshot",
    [
        [("Alder", 72, 20)],
        [("Alder", 72, 99)],
        [("Alder", None, 20)],
        [("Birch", 1, 0)],
        [],
    ],
    ids=["same", "untracked change", "null", "new member", "member missing"],
)
def test_default_rules_apply_only_non_null_tracked_changes(spark, snapshot):
    assert apply_scd_snapshot(spark, TWO_VERSIONS, snapshot, TOMORROW) == TWO_VERSIONS


def test_rules_enable_null_safe_comparison_inserts_and_untracked_refresh(spark):
    snapshot = [("Alder", None, 21), ("Birch", 1, 0)]
    rules = {"null_safe": True, "insert_new": True, "refresh_untracked": True}
    assert sort_rows(
        drop_surrogate_keys(
            apply_scd_snapshot(spark, TWO_VERSIONS, snapshot, TOMORROW, **rules)
        )
    ) == [
        ("Alder", None, 21, TOMORROW, OPEN, True, None),
        ("Alder", 69, 20, START, YESTERDAY, False, None),
        ("Alder", 72, 20, TODAY, TODAY, False, None),
        ("Birch", 1, 0, TOMORROW, OPEN, True, 1),
    ]


def test_new_member_takes_untracked_values_from_snapshot(spark):
    versions = apply_scd_snapshot(spark, [], [("Birch", 1, 7)], TODAY, insert_new=True)
    assert drop_surrogate_keys(versions) == [("Birch", 1, 7, TODAY, OPEN, True, 1)]


def test_same_day_change_updates_version_in_place(spark):
    assert apply_scd_snapshot(
        spark, TWO_VERSIONS, [("Alder", 75, 22)], TODAY, protect_intervals=True
    ) == [
        (1, "Alder", 69, 20, START, YESTERDAY, False, 75),
        (2, "Alder", 75, 20, TODAY, OPEN, True, 75),
    ]


def test_backdated_change_is_rejected(spark):
    with pytest.raises(ValueError, match="before the start"):
        apply_scd_snapshot(
            spark, TWO_VERSIONS, [("Alder", 75, 22)], YESTERDAY, protect_intervals=True
        )


def test_backdated_change_updates_future_version_when_allowed(spark):
    rules = {"protect_intervals": True, "refuse_backdating": False}
    assert apply_scd_snapshot(
        spark, TWO_VERSIONS, [("Alder", 75, 22)], YESTERDAY, **rules
    ) == [
        (1, "Alder", 69, 20, START, YESTERDAY, False, 75),
        (2, "Alder", 75, 20, TODAY, OPEN, True, 75),
    ]


LOADS_STRATEGY = st.lists(
    st.tuples(
        st.integers(0, 2),
        st.dictionaries(
            st.sampled_from("ABCDEF"), st.none() | st.integers(0, 2), min_size=3
        ),
    ),
    min_size=3,
    max_size=4,
)


@given(LOADS_STRATEGY)
def test_any_load_sequence_preserves_history_invariants(spark, loads):
    rules = {"null_safe": True, "insert_new": True, "protect_intervals": True}
    versions, day, latest_points = [], START, {}
    for day_offset, points in loads:
        day = day + timedelta(day_offset)
        latest_points = latest_points | points
        previous_starts = {
            (key, team, start) for key, team, _, _, start, *_ in versions
        }
        snapshot = [(team, pts, 0) for team, pts in points.items()]
        versions = apply_scd_snapshot(spark, versions, snapshot, day, **rules)
        assert previous_starts <= {
            (key, team, start) for key, team, _, _, start, *_ in versions
        }

    assert len({version[0] for version in versions}) == len(versions)
    rows = (
        make_df(spark, VERSIONS_SCHEMA, versions)
        .orderBy("team", "valid_from")
        .collect()
    )
    assert {row.team for row in rows} == set(latest_points)
    for team, history in groupby(rows, lambda row: row.team):
        history = list(history)
        assert (history[-1].pts, history[-1].valid_to) == (latest_points[team], OPEN)
        for row in history:
            assert row.valid_from <= row.valid_to
            assert (row.current_pts, row.is_current) == (
                latest_points[team],
                row is history[-1],
            )
        for prev_version, next_version in pairwise(history):
            assert prev_version.valid_to + timedelta(1) == next_version.valid_from
