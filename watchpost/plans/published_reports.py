"""Job that builds the standard reports and findings tables from published scoring results."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from watchpost.functions.numeric import exact_sum
from watchpost.functions.sql import literal, named_columns
from watchpost.plans.findings_report import get_section_builders
from watchpost.plans.outputs import write_datasets
from watchpost.plans.published import PublishedScoring
from watchpost.plans.report_inputs import SHARED_TABLES, ReportInputs
from watchpost.plans.report_library import get_report_builders
from watchpost.sources.publishing import publishing


def _compute_control_totals(name: str, df: DataFrame) -> DataFrame:
    score_col = next(
        (col for col in ("rule_score", "avg_risk_score") if col in df.columns), "NULL"
    )
    score_sum = exact_sum(f"double({score_col})")
    return df.agg(
        *named_columns(
            output_name=literal(name), row_count="count(*)", score_sum=score_sum
        )
    )


def run_published_reports(
    spark: SparkSession,
    published_dir: str,
    output_dir: str,
    audited_employee: str,
    only: Sequence[str] = (),
) -> DataFrame:
    """Publish the 25 reports and the findings tables, or just those listed in ``only``.

    Requires neither the raw log nor a model. Returns the row count and score sum of each output,
    computed from the written files. A rerun replaces the outputs that it writes.
    """
    scoring = PublishedScoring(spark, published_dir)
    shared_tables = () if only else SHARED_TABLES
    inputs = ReportInputs.of(scoring, scoring.employees, stored=shared_tables)
    builders = get_report_builders(inputs, audited_employee) | get_section_builders(
        inputs
    )
    builders["findings_report_run"] = builders.pop("headline")
    if unknown := set(only) - builders.keys():
        raise ValueError(
            f"unknown reports {sorted(unknown)}; choose from {list(builders)}"
        )
    with publishing(spark, output_dir) as run_dir:
        results = write_datasets(
            spark, {name: builders[name] for name in only or builders}, run_dir
        )
    return reduce(
        DataFrame.union,
        (_compute_control_totals(name, results[name].rows) for name in results),
    )
