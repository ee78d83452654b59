"""Jobs that run matching under a per-run lookup budget."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import budget, loading
from reelhouse.plans.context import Run
from reelhouse.plans.warehouse import new_warehouse
from reelhouse.session import cut
from reelhouse.sources.warehouse import Warehouse


def costed(run: Run) -> DataFrame:
    return cut(budget.with_cost(run.outcomes, run.movie_keys))


def within_budget(spark: SparkSession, root: str) -> DataFrame:
    """The movies one matching run admits under the budget of 1000 lookups."""
    admitted = budget.within_budget(costed(Run(spark, root)))
    return admitted.select("movie_id", "cost", "spent_before")


def pending_movies(spark: SparkSession, root: str) -> DataFrame:
    """Movies still to match after one budgeted run stored its match state."""
    run = Run(spark, root)
    wh = new_warehouse(spark, "pending")
    c = costed(run)
    budget.run_until_done(c, lambda: wh.read("match_state"), lambda df: wh.append("match_state", df), max_runs=1)
    return budget.pending(run.movie_keys, wh.read("match_state")).select("movie_id", "src_file", "src_line")


def budgeted_matching_runs(spark: SparkSession, root: str) -> DataFrame:
    """Budgeted runs repeated until no movie is pending, each recorded in the match state."""
    run = Run(spark, root)
    wh = new_warehouse(spark, "budgeted-runs")
    budget.run_until_done(costed(run), lambda: wh.read("match_state"), lambda df: wh.append("match_state", df))
    return wh.read("match_state").select("movie_id", "outcome", "catalog_id", "run")


HISTORY = {"match_history": "movie_id bigint, run int, outcome string, lookups int, spent_before bigint"}


def match_with_history(wh: Warehouse, costed: DataFrame, max_runs: int | None = None) -> int:
    """Budgeted runs that also record what each spent on which movie; earlier rows never change.

    The history is written first, so a run that was stopped between both writes is repeated
    as it was and adds nothing twice.
    """
    wh.schemas.update(HISTORY)
    wh.create(list(HISTORY))

    def append(runs: DataFrame) -> None:
        tried = runs.withColumn("lookups", F.col("cost"))
        wh.append("match_history", loading.new_rows(tried, wh.read("match_history"), ["movie_id", "run"]))
        wh.append("match_state", runs)

    return budget.run_until_done(costed, lambda: wh.read("match_state"), append, max_runs=max_runs)


def match_state_history(spark: SparkSession, root: str) -> DataFrame:
    """Every movie with the run that tried it, its outcome and the lookups spent."""
    wh = new_warehouse(spark, "match-history")
    match_with_history(wh, costed(Run(spark, root)))
    return wh.read("match_history")
