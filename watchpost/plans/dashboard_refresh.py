"""The jobs that rebuild the data behind the dashboard's three pages from the published tables.

Each page has its own filters. Whatever their states, up to 63 of them share two passes over the
events: one roll-up for the charts of pages 1 and 2, and one extract for the lists of page 3.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import batched, chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from watchpost.functions.sql import literal, named_columns
from watchpost.operators import dashboard, risk, slicers
from watchpost.operators.measures import KPI_CARDS, DashboardTables
from watchpost.operators.reports.overview import risk_level_distribution
from watchpost.operators.slicers import Slicer
from watchpost.plans.outputs import run_concurrently, write_datasets
from watchpost.plans.published import PublishedScoring
from watchpost.sources import schemas
from watchpost.sources.publishing import publishing
from watchpost.sources.scratch import materialize
from watchpost.sources.tables import create_local_df
from watchpost.vocabulary import ELEVATED_LEVELS

PAGES = (1, 2, 3)
NO_FILTERS = Slicer()

_INDEX_SCHEMA = schemas.schema(
    page=schemas.INT, dataset=schemas.STRING, row_count=schemas.LONG
)
_EVENT_COUNT_COLUMNS = ("total_access_events", "total_events", "event_count")


class PageState(NamedTuple):
    """One state of one page's filters."""

    page: int
    slicer_id: int
    slicer: Slicer

    @property
    def heeded(self) -> Slicer:
        """Page 1 heeds dates and departments, page 2 also levels, and page 3 also the name search.

        Page 3 shows Critical and High employees unless the state selects levels itself.
        """
        return {
            1: replace(self.slicer, risk_levels=None, name_contains=None),
            2: replace(self.slicer, name_contains=None),
            3: replace(
                self.slicer, risk_levels=self.slicer.risk_levels or ELEVATED_LEVELS
            ),
        }[self.page]


class Dataset(NamedTuple):
    """The table behind one visual."""

    page: int
    name: str

    @property
    def folder(self) -> str:
        return f"page_{self.page}/{self.name}"


def load_dashboard_tables(spark: SparkSession, published_dir: str) -> DashboardTables:
    """The published events, and the roster with its published scores."""
    scoring = PublishedScoring(spark, published_dir)
    people = materialize(scoring.scored_roster(scoring.employees), "people")
    return DashboardTables(people, scoring.events)


def get_dataset_builders(
    tables: DashboardTables, states: Sequence[PageState]
) -> dict[Dataset, Callable[[], DataFrame]]:
    """Each dataset under all states of its page, told apart by ``slicer_id``, ready to be built."""
    marked = slicers.add_slicer_masks(tables, [state.heeded for state in states])
    ids = {
        page: {
            bit: state.slicer_id
            for bit, state in enumerate(states)
            if state.page == page
        }
        for page in PAGES
    }

    def events_on(*pages: int) -> DataFrame:
        bits = sum(1 << bit for page in pages for bit in ids[page])
        events = marked.events.selectExpr(
            "* EXCEPT (passes)", f"passes & {bits}L AS passes"
        )
        return events.filter("passes != 0")

    charted = ("passes", "location", "action", "sensitivity_level")
    totals, listed = run_concurrently(
        tables.events.sparkSession,
        partial(
            materialize, risk.summary_totals(events_on(1, 2), *charted), "chart-totals"
        ),
        partial(materialize, events_on(3), "listed-events"),
    )
    people = marked.employees
    roster = tables.employees
    visuals = [
        (1, risk.monthly_trend, totals),
        (1, risk_level_distribution, people),
        (1, dashboard.location_breakdown, totals),
        (1, dashboard.active_alerts, people),
        (2, risk.department_summary, totals),
        (2, risk.monthly_trend, totals),
        (2, dashboard.action_distribution, totals),
        (2, dashboard.sensitivity_breakdown, totals),
        (3, dashboard.investigation_list, people),
        (3, dashboard.download_ranking, listed, roster),
        (3, dashboard.suspicious_records, listed),
        (3, dashboard.after_hours_pattern, listed, roster),
    ]
    cards = partial(slicers.measure_states, people, totals, ids[1], KPI_CARDS)
    return {Dataset(1, "kpi_cards"): cards} | {
        Dataset(page, build.__name__): partial(
            build,
            slicers.explode_slicer_mask(rows, ids[page]),
            *others,
            by=["slicer_id"],
        )
        for page, build, rows, *others in visuals
    }


def refresh_dashboard(
    spark: SparkSession,
    published_dir: str,
    output_dir: str,
    filters: Slicer | Mapping[int, Slicer] = NO_FILTERS,
) -> DataFrame:
    """Publish every dataset as ``page_<n>/<dataset>``, and return their row counts.

    ``filters`` is a state for each page, or one of which each page heeds its own part. Scores are
    taken as published and never refitted. A rerun replaces every dataset.
    """
    by_page = dict.fromkeys(PAGES, filters) if isinstance(filters, Slicer) else filters
    states = [PageState(page, 0, by_page.get(page, NO_FILTERS)) for page in PAGES]
    datasets = get_dataset_builders(load_dashboard_tables(spark, published_dir), states)

    def build(dataset: Dataset) -> DataFrame:
        return datasets[dataset]().drop("slicer_id")

    with publishing(spark, output_dir) as folder:
        written = write_datasets(
            spark, {each.folder: partial(build, each) for each in datasets}, folder
        )
    index = [(*dataset, written[dataset.folder].row_count) for dataset in datasets]
    return create_local_df(spark, index, _INDEX_SCHEMA)


def _build_index_rows(dataset: Dataset, rows: DataFrame, saved: DataFrame) -> DataFrame:
    """What each row adds to the index, and a blank for each saved state."""
    events = next((name for name in _EVENT_COUNT_COLUMNS if name in rows.columns), None)
    counted = rows.selectExpr(
        "slicer_id", "1L AS rows", f"bigint({events or 'NULL'}) AS events"
    )
    blanks = saved.selectExpr("slicer_id", "0L", "0L" if events else "NULL")
    return counted.union(blanks).selectExpr(
        "*", f"{dataset.page} AS page", f"{literal(dataset.name)} AS dataset"
    )


def refresh_saved_views(
    spark: SparkSession,
    published_dir: str,
    output_dir: str,
    saved: Mapping[int, DataFrame],
) -> DataFrame:
    """Like ``refresh_dashboard``, under every state in each page's table of ``saved`` states.

    Returns the rows and the events of each state in each dataset, as read back.
    """
    tables = load_dashboard_tables(spark, published_dir)
    states = (
        PageState(page, *state)
        for page in PAGES
        for state in slicers.iter_saved_slicers(saved[page])
    )
    passes = batched(states, slicers.SLICERS_PER_PASS)

    def add_to(path: str, build: Callable[[], DataFrame]) -> DataFrame:
        rows = build()
        rows.write.mode("append").parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    with publishing(spark, output_dir) as folder:
        for some in chain([next(passes, ())], passes):
            datasets = get_dataset_builders(tables, some)
            writes = (
                partial(add_to, f"{folder}/{d.folder}", datasets[d]) for d in datasets
            )
            written = run_concurrently(spark, *writes)
    tallies = (
        _build_index_rows(each, rows, saved[each.page])
        for each, rows in zip(datasets, written)
    )
    return (
        reduce(DataFrame.union, tallies)
        .groupBy("slicer_id", "page", "dataset")
        .agg(*named_columns(row_count="sum(rows)", events="sum(events)"))
    )
