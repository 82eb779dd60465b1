"""Load the scoring results published by an earlier run, without rescoring."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from watchpost.operators.profiles import (
    add_behaviour_ratios,
    aggregate_employee_events,
    with_unique_resources,
)
from watchpost.plans.outputs import run_concurrently
from watchpost.sources import schemas
from watchpost.sources.csv_files import read_published
from watchpost.sources.scratch import materialize


def _require_unique_employees(df: DataFrame, table_name: str) -> None:
    duplicate = df.groupBy("employee_id").count().filter("count > 1").first()
    if duplicate:
        raise ValueError(
            f"{table_name} holds employee_id {duplicate.employee_id!r} more than once"
        )


def load_model_tables(spark: SparkSession, published_dir: str) -> dict[str, DataFrame]:
    """Load the five published tables with their schemas, parsing each only once.

    Events join to employees many-to-one and scores join one-to-one, so a duplicate ``employee_id``
    in the roster or the scores raises ``ValueError``.
    """
    source_dfs = read_published(spark, published_dir)

    def load_table(name: str) -> DataFrame:
        df = materialize(source_dfs[name], name)
        if name in ("employees", "employee_risk_scores"):
            _require_unique_employees(df, name)
        return df

    tables = run_concurrently(
        spark, *(partial(load_table, name) for name in schemas.PUBLISHED_TABLES)
    )
    return dict(zip(schemas.PUBLISHED_TABLES, tables, strict=True))


class PublishedScoring:
    """Provides the ``Scoring`` tables from published output, without fitting a model.

    Fails fast on a missing or malformed table. Unpublished profile columns are derived lazily from
    the published events.
    """

    def __init__(self, spark: SparkSession, published_dir: str) -> None:
        tables = load_model_tables(spark, published_dir)
        self.employees = tables["employees"]
        self.published_risk = tables["employee_risk_scores"]
        self.enriched = tables["access_logs_enriched"]
        self.events = self.enriched.select(*schemas.SCORED_EVENTS.names)

    @cached_property
    def scores(self) -> DataFrame:
        """Each account's profile, with scores taken from its enriched events."""
        group_cols = ("employee_id", *schemas.EMPLOYEE_SCORES.names)
        return materialize(
            add_behaviour_ratios(aggregate_employee_events(self.enriched, group_cols)),
            "scores",
        )

    def scored_roster(self, employees: DataFrame) -> DataFrame:
        """Left-join the roster with the published risk columns."""
        scores = self.published_risk.drop(*schemas.EMPLOYEES.names[1:])
        return employees.join(scores, "employee_id", "left")

    def risk_table(self, employees: DataFrame) -> DataFrame:
        """Return the roster joined with all profile and score columns."""
        profiles = with_unique_resources(self.scores, self.events)
        unpublished_df = profiles.drop(*schemas.PUBLISHED_RISK_SCORES.names[1:])
        joined_df = self.scored_roster(employees).join(
            unpublished_df, "employee_id", "left"
        )
        return joined_df.select(*schemas.RISK_SCORES.names)
