"""Recurring job that ingests new data, rescores all employees and reports risk level changes."""

import posixpath
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from watchpost.operators.prepare import prepare_access_logs
from watchpost.operators.risk import level_movements
from watchpost.plans.scoring import Scoring
from watchpost.plans.scoring_run import write_scored_tables
from watchpost.plans.stored_log import LOG, merge_into_log
from watchpost.plans.stored_roster import ROSTER, apply_roster_exports
from watchpost.policy import DEFAULT_POLICY, RiskPolicy
from watchpost.sources import schemas
from watchpost.sources.csv_files import read_csv, write_csv
from watchpost.sources.feed import split_by_received_at
from watchpost.sources.files import FileSystem
from watchpost.sources.publishing import get_current_output_paths, publishing
from watchpost.sources.scratch import materialize
from watchpost.sources.store import Store
from watchpost.sources.tables import write_table

_CURRENT = "employee_risk_scores"
_PREVIOUS = "previous_risk_scores"
_BASIS = "_scored_parts"


class StoredTables(NamedTuple):
    """The stores populated by ``initialize_roster`` and ``initialize_log``."""

    roster: Store
    log: Store


class RescoringInputs(NamedTuple):
    """Roster export lines, raw events, and the catalog used to classify the events."""

    roster_lines: DataFrame
    feed: DataFrame
    catalog: DataFrame


def _load_previous_scores(
    spark: SparkSession, published_dir: str, basis: str
) -> DataFrame:
    """Load the baseline scores to compare against.

    ``basis`` lists the input parts being scored. If the current scores were computed from the same
    parts, this is a rerun, so return the scores they replaced. Otherwise return the current scores.
    """
    current_path = get_current_output_paths(spark, published_dir).get(f"{_CURRENT}.csv")
    if current_path is None:
        raise FileNotFoundError(f"{published_dir} holds no scoring to compare with")
    run_dir = posixpath.dirname(current_path)
    fs = FileSystem(spark, published_dir)
    is_rerun = (
        fs.exists(f"{run_dir}/{_BASIS}")
        and fs.read_text(f"{run_dir}/{_BASIS}") == basis
    )
    path = f"{run_dir}/{_PREVIOUS}.csv" if is_rerun else current_path
    return materialize(
        read_csv(spark, path, schemas.PUBLISHED_RISK_SCORES), "previous-scores"
    )


def run_rescoring_cycle(
    stored: StoredTables,
    inputs: RescoringInputs,
    published_dir: str,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Ingest the inputs, rescore the full log, publish the scores, and return ``level_movements``.

    The roster is updated first, so new events get their department from the updated roster. The
    replaced scores are kept as ``previous_risk_scores``. If the stored tables are unchanged since
    they were last scored, the run is treated as a rerun and compares against the same baseline.
    """
    spark = stored.log.spark
    apply_roster_exports(stored.roster, inputs.roster_lines)
    employees = materialize(
        stored.roster.read(ROSTER).select(*schemas.EMPLOYEES.names), "roster"
    )
    for batch_name, batch_df in split_by_received_at(inputs.feed, 1):
        merge_into_log(
            stored.log,
            batch_name,
            prepare_access_logs(batch_df, employees, inputs.catalog),
        )

    parts = [*stored.roster.parts(ROSTER), *stored.log.parts(LOG)]
    basis = "\n".join(part.folder for part in parts)
    previous_scores = _load_previous_scores(spark, published_dir, basis)
    scoring = Scoring(stored.log.read(LOG).drop("origin"), policy)
    level_changes = level_movements(
        scoring.risk_table(employees), previous_scores, policy
    )
    with publishing(spark, published_dir) as run_dir:
        write_scored_tables(scoring, employees, run_dir)
        write_csv(previous_scores, run_dir, _PREVIOUS)
        FileSystem(spark, run_dir).create_text(f"{run_dir}/{_BASIS}", basis)
        return write_table(level_changes, f"{run_dir}/level_movements")
