"""Load access log CSV exports into a typed table, quarantining malformed lines."""

from functools import partial, reduce

from pyspark.sql import DataFrame

from watchpost.functions.sql import literal, named_columns
from watchpost.operators.parallelism import repartition_small_scan
from watchpost.plans.outputs import run_concurrently
from watchpost.sources.csv_lines import (
    GOOD,
    QUARANTINED,
    SKIPPED,
    parse_access_log_lines,
    filter_by_status,
)
from watchpost.sources.schemas import (
    ACCESS_LOG_LINES,
    ACCESS_LOGS,
    LONG,
    STRING,
    schema,
)
from watchpost.sources.scratch import materialize
from watchpost.sources.store import Batch, Store, Table

EVENTS = Table("events", schema(schema(line_id=LONG), ACCESS_LOGS, file_name=STRING))
QUARANTINE = Table("quarantine", schema(ACCESS_LOG_LINES, reason=STRING))
SKIPPED_LINES = Table("skipped", schema(line_id=LONG))
LOADED_FILES = Table(
    "files", schema(file_name=STRING, good=LONG, skipped=LONG, quarantined=LONG)
)


def load_log_exports(store: Store, lines: DataFrame) -> DataFrame:
    """Load lines from export files, and return the line counts for all files loaded so far.

    Valid lines go to ``EVENTS``, including duplicate events, and invalid lines go to ``QUARANTINE``
    with a reason. Lines are keyed by ``line_id``, so loading is idempotent and a file may arrive
    in chunks, in any order.
    """
    id_dfs = (
        store.read(table).select("line_id")
        for table in (EVENTS, QUARANTINE, SKIPPED_LINES)
    )
    loaded_ids = reduce(DataFrame.union, id_dfs)
    new_lines = repartition_small_scan(lines, "line_id").join(
        loaded_ids, "line_id", "left_anti"
    )
    count_exprs = {
        status: f"count_if(status = {literal(status)})"
        for status in (GOOD, SKIPPED, QUARANTINED)
    }

    def load_batch(batch: Batch) -> None:
        parsed_df = parse_access_log_lines(new_lines).selectExpr(
            "* EXCEPT (line)", "nvl2(reason, line, NULL) AS line"
        )
        parsed_df = materialize(parsed_df, "parsed-lines")
        file_counts = parsed_df.groupBy("file_name").agg(*named_columns(**count_exprs))
        run_concurrently(
            store.spark,
            partial(batch.write, EVENTS, filter_by_status(parsed_df, GOOD)),
            partial(batch.write, QUARANTINE, filter_by_status(parsed_df, QUARANTINED)),
            partial(batch.write, SKIPPED_LINES, filter_by_status(parsed_df, SKIPPED)),
            partial(batch.write, LOADED_FILES, file_counts),
        )

    store.apply(load_batch)
    sum_exprs = {status: f"sum({status})" for status in count_exprs}
    return (
        store.read(LOADED_FILES).groupBy("file_name").agg(*named_columns(**sum_exprs))
    )
