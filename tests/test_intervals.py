from datetime import date, timedelta
from random import Random

import pytest

from matchmart.history import queries
from matchmart.operators import intervals
from matchmart.operators.scd import Type6Spec
from tests.support import make_df, values

SPEC = Type6Spec(key="key", member=("member",), tracked=("value",))
VERSIONS_SCHEMA = "key bigint, member string, value int, valid_from date, valid_to date"
FIRST, LAST = date(1, 1, 1), date(9999, 12, 31)


@pytest.mark.parametrize(
    "listed", [0, 50, 1000], ids=["all in blocks", "mixed", "all in lists"]
)
def test_as_of_join_selects_highest_key_valid_on_each_date(spark, monkeypatch, listed):
    """The dates span the Unix epoch to cover both negative and positive day numbers."""
    monkeypatch.setattr(intervals, "MAX_LISTED_VERSIONS", listed)
    rng = Random(5)
    days = [date(1969, 10, 1) + timedelta(n) for n in range(200)]
    versions = [(-2, "long", None, FIRST, LAST), (-1, "short", 1, days[150], LAST)]
    for key in range(120):
        start, member = rng.choice(days), "long" if key % 12 else "short"
        versions.append(
            (key, member, key % 7, start, start + timedelta(rng.randint(-2, 17)))
        )
    lookups = [
        (m, day)
        for m in ("long", "short", "new", None)
        for day in (None, FIRST, LAST, *days)
    ]

    def get_effective_version(member, day):
        valid_versions = [
            v for v in versions if day and v[1] == member and v[3] <= day <= v[4]
        ]
        return max(
            ((key, value) for key, _, value, *_ in valid_versions), default=(None, None)
        )

    df = make_df(
        spark,
        "n int, name string, day date",
        [(n, *lookup) for n, lookup in enumerate(lookups)],
    )
    joined_df = intervals.as_of_join(
        df,
        "day",
        make_df(spark, VERSIONS_SCHEMA, versions),
        SPEC,
        {"its_": {"name": "member"}},
        ["value"],
    )
    assert values(joined_df, "n", "its_key", "its_value") == [
        (n, *get_effective_version(*lookup)) for n, lookup in enumerate(lookups)
    ]
