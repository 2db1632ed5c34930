"""Load one league season from three CSV files, without a landing directory or reference tables.

This is the simplest way to build a warehouse. The caller supplies the league and season, which are
inserted into their dimensions if new. The files then run through the nightly job as a single drop.
"""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchmart.operators.lookups import attach_constant_key
from matchmart.plans import daily, dimensions
from matchmart.sources.landing import read_files
from matchmart.sources.warehouse import Load, Warehouse
from matchmart.tables import DIM_DATE, DIM_LEAGUE


@dataclass(frozen=True)
class Competition:
    """A single season of a league."""

    league_name: str
    season_name: str
    start_date: date
    country: str | None = None

    @property
    def in_league_dimension(self) -> Column:
        league = F.col("league_name")
        season = F.col("season_name")
        return (league == self.league_name) & (season == self.season_name)


def load_files(
    warehouse: Warehouse,
    competition: Competition,
    files: Mapping[str, str],
    *,
    drop_date: date | None = None,
    clock: daily.Clock = datetime.now,
) -> daily.LoadReport:
    """Overwrite the competition's data with its ``standings``, ``matches`` and ``players`` files.

    The files are loaded as the drop for ``drop_date`` (default: today). Each call is a separate
    run, so corrected files can be reloaded on the same day. Rejected files leave data unchanged.
    """
    with daily.breakdowns_logged(warehouse, clock):
        lines = read_files(warehouse.spark, files, drop_date or clock().date())
        with warehouse.load() as load:
            register(load, competition)
        leagues = load.read(DIM_LEAGUE)
        return daily.load_lines(
            warehouse,
            attach_constant_key(
                lines, leagues, competition.in_league_dimension, "competition_id"
            ),
            *dimensions.read_reference_data(load),
            clock=clock,
            final=False,
        )


def register(load: Load, competition: Competition) -> None:
    """Insert the competition and its season into their dimensions if they do not exist."""
    leagues = load.read(DIM_LEAGUE)
    same_name = F.col("season_name") == competition.season_name
    same_start = F.col("full_date") == competition.start_date
    if conflict := load.read(DIM_DATE).filter(same_name != same_start).first():
        raise ValueError(
            f"season {conflict.season_name} is known to start on {conflict.full_date}"
        )
    if not leagues.filter(competition.in_league_dimension).isEmpty():
        return
    new_competition = leagues.select(
        (F.coalesce(F.max("competition_id"), F.lit(0)) + 1).alias("competition_id"),
        *(F.lit(value).alias(name) for name, value in asdict(competition).items()),
    )
    dimensions.extend(load, DIM_DATE, dimensions.build_season_members(new_competition))
    dimensions.extend(load, DIM_LEAGUE, new_competition)
