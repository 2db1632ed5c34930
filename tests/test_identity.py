"""Tests for player identity resolution. All names and misspellings are synthetic."""

from collections import Counter
from datetime import date
from math import comb
from random import Random

import pytest

from matchmart.models import queries
from matchmart.session import MAX_GROUP_ROWS
from tests.support import write_source_tables, values

YEARS = range(2020, 2026)
SEASONS = [(f"season {year}", date(year, 8, 1)) for year in YEARS]
# North league competitions use the year as their ID.
COMPETITIONS = [(year, "North", None, f"season {year}") for year in YEARS]
SOUTH = (1, "South", None, "season 2021")
# Two more North competitions: one with no season, and one in a second season of the same year.
UNDATED = (2, "North", None, None)
SPRING = (3, "North", None, "spring 2021")
POSITIONS = ["Goalkeeper", "Defender", "Midfielder", "Forward"]

PERSONS = [
    [
        (2020, "Alder", "9", "René Holt", "Forward"),
        (2020, "Alder", "9", "René Holt", "Forward"),
        (2021, "alder ", " 9", "RENE HOLT", None),
        (2022, "Alder", "11", "René Hlot", "Forward/Midfielder"),
        (2023, "Birch", "9", "René Holt (on loan)", "forward"),
        (2023, "Cedar", "9", "René Holt", "Forward"),
    ],
    [(2020, "Birch", "1", "René Holt", "Goalkeeper")],
    [(SOUTH[0], "Alder", "9", "René Holt", "Forward")],
    [
        (2020, "Alder", "4", "Bo Beech", "Defender"),
        (2022, "Cedar", "5", "Bo Beech", "Defender"),
    ],
    [(2021, "Alder", "2", "Cy Cork", "Defender")],
    [(2021, "Birch", "3", "Cy Cork", "Defender")],
    [(2024, "Alder", "2", "Cy Sycamore", "Defender")],
    *(
        [(UNDATED[0], club, str(n), "Di Date", "Defender")]
        for n, club in enumerate("ABC")
    ),
    [
        (SPRING[0], "Alder", "4", "Ed Elm", "Defender"),
        (2021, "Birch", "5", "Ed Elm", "Defender"),
    ],
    [
        (2020, "Alder", "14", "Fay Firs", "Forward"),
        (2021, "Alder", "15", "Fay Fris", "Forward"),
    ],
    *(
        [(2020, "Alder", str(n), f"Fay {surname}", "Forward")]
        for n, surname in enumerate(["Ash", "Yew"])
    ),
    [
        (2020, "Cedar", "20", "Gus Gum", "Forward"),
        (2021, "Cedar", "21", "Gus", "Forward"),
    ],
    [(2020, "Birch", "22", "Hal Berg", "Forward")],
    [(2020, "Birch", "23", "Hal Borg", "Forward")],
    [(2021, "Birch", "24", "Hal Brg", "Forward")],
]
PLACEHOLDER_PLAYERS = [
    (2020, "Alder", "7", name, "Forward")
    for name in ("Trialist", "TRIALIST", "", "?", None)
]


def delivered(folder, persons):
    """Write the source tables, storing each person's index in `goals` as a ground-truth label."""
    rows = [
        (*row, "1", "0", str(n), "0", "0", "0")
        for n, career in enumerate(persons)
        for row in career
    ]
    return write_source_tables(
        folder,
        seasons=[*SEASONS, (SPRING[3], date(2021, 2, 1))],
        competitions=[*COMPETITIONS, SOUTH, UNDATED, SPRING],
        player_stats=rows,
    )


@pytest.mark.parametrize("limit", [2, 1000], ids=["across the cluster", "within tasks"])
def test_links_career_records_and_separates_players_with_same_name(
    spark, tmp_path, configure, limit
):
    configure(MAX_GROUP_ROWS, limit)
    resolved_df = queries.player_identity_resolution(
        spark, delivered(tmp_path, [*PERSONS, PLACEHOLDER_PLAYERS])
    )
    person_id_by_label = dict(
        pairs := set(values(resolved_df, "int(goals)", "person_id"))
    )
    assert len(pairs) == len(set(person_id_by_label.values())) == len(PERSONS) + 1
    assert person_id_by_label[len(PERSONS)] is None


def test_player_careers_aggregates_all_rows_per_person(spark, tmp_path):
    careers_df = queries.player_careers(
        spark, delivered(tmp_path, [PLACEHOLDER_PLAYERS, PERSONS[0]])
    )
    assert values(careers_df.drop("person_id")) == [
        ("North", "René Holt", "season 2020", "season 2023", 4, 6, 6)
    ]


def test_resolution_is_independent_of_shuffle_partition_count(
    spark, sample_folder, configure
):
    def resolve_identities(num_partitions):
        configure("spark.sql.shuffle.partitions", num_partitions)
        return values(queries.player_identity_resolution(spark, sample_folder))

    assert resolve_identities(2) == resolve_identities(7)


def generate_random_career(rng, names):
    name = rng.choice(names)
    position = rng.choice(POSITIONS)
    club = None
    jersey = None
    first_year = rng.choice(YEARS)
    for year in range(first_year, min(first_year + rng.randint(1, 5), YEARS.stop)):
        club = f"Club {rng.randrange(20)}" if not club or rng.random() < 0.15 else club
        jersey = (
            str(rng.randint(1, 99)) if not jersey or rng.random() < 0.15 else jersey
        )
        typo_pos = rng.randrange(len(name))
        misspelled = rng.choice(
            [name.upper(), f"{name} ", name[:typo_pos] + name[typo_pos + 1 :]]
        )
        yield year, club, jersey, misspelled if rng.random() < 0.06 else name, position


def test_pairwise_precision_and_recall_exceed_threshold(spark, tmp_path):
    rng = Random(11)

    def generate_word(num_syllables):
        return "".join(
            rng.choice("bdklmnrst") + rng.choice("aeiou") for _ in range(num_syllables)
        )

    given_names = [generate_word(2).title() for _ in range(150)]
    names = [
        f"{rng.choice(given_names)} {generate_word(3).title()}" for _ in range(20_000)
    ]
    persons = [list(generate_random_career(rng, names)) for _ in range(1500)]
    resolved_df = queries.player_identity_resolution(
        spark, delivered(tmp_path, persons)
    )
    true_ids, predicted_ids = zip(
        *values(resolved_df, "goals", "person_id"), strict=True
    )

    def count_pairs(labels):
        return sum(comb(size, 2) for size in Counter(labels).values())

    true_positives = count_pairs(zip(true_ids, predicted_ids, strict=True))
    assert true_positives / count_pairs(predicted_ids) > 0.97
    assert true_positives / count_pairs(true_ids) > 0.97
