"""Input tables and the derived DataFrames that most queries use."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from watchpost.operators.profiles import build_model_profiles
from watchpost.operators.rules import score_events
from watchpost.plans.scoring import Scoring
from watchpost.plans.scoring_run import publish_scores
from watchpost.sources.csv_files import read_csv
from watchpost.sources.files import FileSystem
from watchpost.sources.schemas import INPUT_TABLES
from watchpost.sources.scratch import materialize, new_scratch_path


@dataclass
class Inputs:
    """Lazy accessor for a data directory. Tables are read, and the model fitted, on first use."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read ``<name>.parquet`` with its declared schema, falling back to ``<name>.csv``.

        CSV input is materialized so that it is parsed only once.
        """
        path = f"{self.data_dir}/{name}"
        fs = FileSystem(self.spark, path)
        if fs.exists(f"{path}.parquet"):
            return self.spark.read.schema(INPUT_TABLES[name]).parquet(f"{path}.parquet")
        if fs.exists(f"{path}.csv"):
            return materialize(
                read_csv(self.spark, f"{path}.csv", INPUT_TABLES[name]), name
            )
        raise FileNotFoundError(
            f"{self.data_dir} holds neither {name}.parquet nor {name}.csv"
        )

    @cached_property
    def logs(self) -> DataFrame:
        return self.table("access_logs")

    @cached_property
    def employees(self) -> DataFrame:
        return self.table("employees")

    @cached_property
    def feed(self) -> DataFrame:
        return self.table("access_feed")

    @cached_property
    def catalog(self) -> DataFrame:
        return self.table("resource_catalog")

    @cached_property
    def cases(self) -> DataFrame:
        return self.table("incident_cases")

    @cached_property
    def events(self) -> DataFrame:
        return score_events(self.logs)

    @cached_property
    def profiles(self) -> DataFrame:
        return build_model_profiles(self.events)

    @cached_property
    def scoring(self) -> Scoring:
        return Scoring(self.logs)

    @cached_property
    def risk(self) -> DataFrame:
        return self.scoring.risk_table(self.employees)

    def publish(self, folder: str | None = None) -> str:
        """Publish the scores to ``folder`` (a scratch directory by default) and return its path."""
        folder = folder or new_scratch_path(self.spark, "published")
        publish_scores(self.scoring, self.employees, folder)
        return folder
