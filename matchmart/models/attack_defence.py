"""A Poisson model of goals with attack, defence and home advantage (Maher, 1982).

A side's expected goals are its attack times the opponent's weakness, times the competition's home
factor when at home. The log factors are fitted with a ridge penalty, which makes the optimum
unique and shrinks teams with few matches towards the average.

The fit uses damped Newton steps. A step that would change any log expected score by up to ``d`` is
scaled by ``ln(1 + d) / d``, which guarantees descent for this loss (Bach, 2010) without a line
search.

A normal-sized competition is fitted within one task. The playing groups of an oversized one share
only its home factor, so the fit alternates between per-group fits and home factor updates. All
factors are fitted with the distributed solver only if a single group is too large for a task.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.league import COMPETITION
from matchmart.models import schedule
from matchmart.models.schedule import GROUP_KEY, PAIRING_KEY, team_graph, team_table
from matchmart.operators.batches import map_group_batches
from matchmart.operators.groups import apply_by_group_size, find_hot_keys
from matchmart.operators.linear import solve_in_task, solve_distributed, until_converged
from matchmart.operators.lookups import lookup
from matchmart.sources.scratch import IterationCheckpointer, materialize
from matchmart.tables import TEAM

# The fit has converged when a step solved at the tightest residual tolerance changes no log factor
# by more than this. The remaining error is far smaller.
STEP_TOLERANCE = 1e-6
MIN_RESIDUAL_TOLERANCE = 1e-10
# A home factor estimate is accepted once its logarithm is this close to the optimum.
HOME_FACTOR_TOLERANCE = 1e-9
MAX_NEWTON_STEPS = 200

_FACTORS = ("attack", "weakness", "home_factor")
_EXPLODE_PARAMETER_IDS = (
    "explode(array_compact(array(attack_i, weakness_i, home_factor_i)))"
)
_SCHEMA = (
    "competition_id bigint, team string, matches bigint, "
    "attack double, weakness double, home_factor double"
)


def attack_defence_model(matches: DataFrame, hot_keys: DataFrame | None) -> DataFrame:
    """Fit each team's ``attack`` and ``weakness``, and its competition's ``home_factor``."""
    results = matches.selectExpr(
        *PAIRING_KEY, "1L AS matches", "home_goals", "away_goals"
    )
    return schedule.fit_each_competition(
        results, PAIRING_KEY, hot_keys, _fit_in_tasks, _fit_by_playing_group
    )


def _solver_tolerance(gradient_norm: float, last_step: float) -> float:
    """Return the linear solver's tolerance. It starts loose, as later steps correct the error."""
    return max(gradient_norm * min(0.1, last_step), MIN_RESIDUAL_TOLERANCE)


def _has_converged(step: float, tolerance: float) -> bool:
    return step <= STEP_TOLERANCE and tolerance <= MIN_RESIDUAL_TOLERANCE


def _damping_factor(reach: float) -> float:
    return math.log1p(reach) / reach if reach else 1.0


class _LocalFit:
    """Fits the model within one task, holding ``home_factor`` fixed if the results include it.

    A parameter vector concatenates the attacks, the weaknesses and the home factors. Per-side
    values are arrays with two rows: home sides and away sides.
    """

    def __init__(self, results: pa.Table):
        self.graph = graph = team_graph(results)
        self.competition = np.unique(graph.scopes.to_numpy(), return_inverse=True)[1]
        self.meetings = results["matches"].to_numpy()
        self.goals = np.stack(
            [results["home_goals"].to_numpy(), results["away_goals"].to_numpy()]
        )
        advantage = np.zeros(self.competition.max() + 1)
        self.free = np.ones(2 * graph.size + len(advantage), bool)
        if "home_factor" in results.column_names:
            advantage[self.competition[graph.first]] = np.log(
                results["home_factor"].to_numpy()
            )
            self.free[2 * graph.size :] = False
        self.logs = np.concatenate([np.zeros(2 * graph.size), advantage])
        self._descend()

    def teams(self, **extra_columns: np.ndarray) -> pa.Table:
        attack, weakness, advantage = self._parts(np.exp(self.logs))
        return team_table(
            self.graph,
            matches=self.graph.per_node(self.meetings, self.meetings).astype(np.int64),
            attack=attack,
            weakness=weakness,
            home_factor=advantage,
            **extra_columns,
        )

    def teams_with_home_pull(self) -> pa.Table:
        """Return the teams with their contributions to the loss's home factor derivatives.

        ``pull`` is the negative gradient. ``curvature`` is the second derivative, accounting for
        how the team factors adjust when the home factor changes.
        """
        home_ids = self.graph.first
        expected_home = self._expected()[0]
        cross_hessian = self._per_factor(
            np.stack([expected_home, np.zeros_like(expected_home)])
        )
        adjustment = self._per_side(
            self._response(cross_hessian, MIN_RESIDUAL_TOLERANCE)
        )[0]
        return self.teams(
            pull=np.bincount(home_ids, self.goals[0] - expected_home, self.graph.size),
            curvature=np.bincount(
                home_ids, expected_home * (1 - adjustment), self.graph.size
            ),
        )

    def _descend(self) -> None:
        step_norm = math.inf
        for _ in until_converged(MAX_NEWTON_STEPS):
            neg_gradient = (
                self._per_factor(self.goals - self._expected()) - self.logs * self.free
            )
            tolerance = _solver_tolerance(np.abs(neg_gradient).max(), step_norm)
            step = self._response(neg_gradient, tolerance)
            self.logs += _damping_factor(np.abs(self._per_side(step)).max()) * step
            if _has_converged(step_norm := np.abs(step).max(), tolerance):
                return

    def _expected(self) -> np.ndarray:
        return self.meetings * np.exp(self._per_side(self.logs))

    def _response(self, pull: np.ndarray, tolerance: float) -> np.ndarray:
        """Solve ``H x = pull`` for the first-order change in log factors (``H`` is the Hessian)."""
        expected = self._expected()
        return solve_in_task(
            lambda vector: self._per_factor(expected * self._per_side(vector)) + vector,
            self._per_factor(expected) + 1,
            pull,
            tolerance,
        )

    def _parts(self, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        attack, weakness, advantage = np.split(
            factors, [self.graph.size, 2 * self.graph.size]
        )
        return attack, weakness, advantage[self.competition]

    def _per_side(self, log_factors: np.ndarray) -> np.ndarray:
        attack, weakness, advantage = self._parts(log_factors)
        home, away = self.graph.first, self.graph.second
        home_attack = attack + advantage
        return np.stack(
            [home_attack[home] + weakness[away], attack[away] + weakness[home]]
        )

    def _per_factor(self, side_values: np.ndarray) -> np.ndarray:
        home_totals = np.bincount(self.graph.first, side_values[0], self.graph.size)
        attack = home_totals + np.bincount(
            self.graph.second, side_values[1], self.graph.size
        )
        weakness = self.graph.per_node(side_values[1], side_values[0])
        advantage = np.bincount(self.competition, home_totals)
        return np.concatenate([attack, weakness, advantage]) * self.free


def _fit_in_tasks(results: DataFrame) -> DataFrame:
    return map_group_batches(
        results, COMPETITION, lambda batch: _LocalFit(batch).teams(), _SCHEMA
    )


def _fit_by_playing_group(results: DataFrame) -> DataFrame:
    grouped = schedule.with_playing_group(results)
    if (hot_keys := find_hot_keys(grouped, GROUP_KEY)) is not None:
        hot_keys = hot_keys.select(*COMPETITION).distinct()
    return apply_by_group_size(grouped, hot_keys, _fit_alternating, _on_cluster)


def _fit_alternating(results: DataFrame) -> DataFrame:
    """Alternate between fitting all groups at a fixed home factor and a Newton update of it."""
    initial_estimate = "(sum(home_goals) + 1) / (sum(away_goals) + 1) AS home_factor"
    home_factors = materialize(
        results.groupBy(*COMPETITION).agg(F.expr(initial_estimate))
    )
    newton_step = "(sum(pull) - ln(home_factor)) / (sum(curvature) + 1) AS step"
    checkpointer = IterationCheckpointer(results.sparkSession)
    for _ in until_converged(MAX_NEWTON_STEPS):
        teams = map_group_batches(
            lookup(results, home_factors, COMPETITION),
            GROUP_KEY,
            lambda batch: _LocalFit(batch).teams_with_home_pull(),
            f"{_SCHEMA}, pull double, curvature double",
        )
        teams = checkpointer.advance(teams)
        steps = materialize(
            teams.groupBy(*COMPETITION, "home_factor").agg(F.expr(newton_step))
        )
        if steps.filter(F.abs("step") > HOME_FACTOR_TOLERANCE).isEmpty():
            break
        home_factors = steps.selectExpr(
            *COMPETITION, "home_factor * pow(1 + abs(step), sign(step)) AS home_factor"
        )
    return teams.drop("pull", "curvature")


def _on_cluster(results: DataFrame) -> DataFrame:
    """Fit all factors with the distributed solver.

    Team ``n`` has parameter ids ``2n`` and ``2n + 1``; each home factor has a negative id.
    """
    teams, results = schedule.assign_team_ids(results)
    home_factor_ids = teams.groupBy(*COMPETITION).agg(
        (-F.min("id")).alias("home_factor_i")
    )
    sides = materialize(
        lookup(results, home_factor_ids, COMPETITION).selectExpr(
            """stack(2, 2 * home_id, 2 * away_id + 1, home_factor_i, home_goals,
                        2 * away_id, 2 * home_id + 1, bigint(NULL), away_goals)
               AS (attack_i, weakness_i, home_factor_i, goals)""",
            "matches",
        )
    )
    teams = lookup(teams, home_factor_ids, COMPETITION).selectExpr(
        "*", "2 * id AS attack_i", "2 * id + 1 AS weakness_i"
    )
    params = (
        teams.selectExpr(f"{_EXPLODE_PARAMETER_IDS} AS i")
        .distinct()
        .withColumn("log", F.lit(0.0))
    )
    step_norm = math.inf
    params_checkpointer = IterationCheckpointer(sides.sparkSession)
    goals_checkpointer = IterationCheckpointer(sides.sparkSession)
    for _ in until_converged(MAX_NEWTON_STEPS):
        hessian, neg_gradient = _newton_system(
            goals_checkpointer.advance(_expected_goals(sides, params)), params
        )
        tolerance = _solver_tolerance(
            neg_gradient.agg(F.expr("max(abs(target))")).first()[0], step_norm
        )
        step = solve_distributed(hessian, neg_gradient, tolerance)
        step_norm = step.agg(F.expr("max(abs(solution))")).first()[0]
        updated_log = F.col("log") + _damping_factor(len(_FACTORS) * step_norm) * F.col(
            "solution"
        )
        params = params_checkpointer.advance(
            params.join(step, "i").select("i", updated_log.alias("log"))
        )
        if _has_converged(step_norm, tolerance):
            break
    return _with_log_factors(teams, params).selectExpr(
        *TEAM, "matches", *(f"exp({name}_log) AS {name}" for name in _FACTORS)
    )


def _expected_goals(sides: DataFrame, params: DataFrame) -> DataFrame:
    expected = "matches * exp(attack_log + weakness_log + coalesce(home_factor_log, 0))"
    return _with_log_factors(sides, params).selectExpr(
        *sides.columns, f"{expected} AS expected"
    )


def _newton_system(sides: DataFrame, params: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the Hessian and negative gradient of the loss as input for ``solve_distributed``."""
    exploded = sides.selectExpr("*", f"{_EXPLODE_PARAMETER_IDS} AS i")
    terms = exploded.selectExpr("i", "goals - expected AS pull").union(
        params.selectExpr("i", "-log")
    )
    neg_gradient = materialize(terms.groupBy("i").agg(F.sum("pull").alias("target")))
    hessian = exploded.selectExpr(
        "i", f"{_EXPLODE_PARAMETER_IDS} AS j", "expected AS value"
    ).union(params.selectExpr("i", "i", "1D"))
    return hessian, neg_gradient


def _with_log_factors(rows: DataFrame, params: DataFrame) -> DataFrame:
    for name in _FACTORS:
        rows = lookup(rows, params, {f"{name}_i": "i"}, "left", prefix=f"{name}_")
    return rows
