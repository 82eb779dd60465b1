"""Merge-on-read Parquet tables that incremental jobs update one batch at a time.

A batch writes only its new and changed rows, to one new segment directory per table, then commits
by creating one small file that lists the active segments. Readers use the latest commit, so a batch
that fails midway has no effect and is safe to retry. Files are never overwritten or deleted. A
store supports one writer at a time.
"""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from watchpost.functions.calendar import MICROSECOND, time_bucket
from watchpost.functions.sql import literal
from watchpost.sources.commits import CommitLog
from watchpost.sources.files import FileSystem
from watchpost.sources.repeats import resolve_duplicates
from watchpost.sources.schemas import BOOLEAN, LONG, STRING, schema
from watchpost.sources.scratch import materialize
from watchpost.sources.tables import (
    broadcast_room,
    fits_broadcast,
    create_local_df,
    write_with_metrics,
)

logger = logging.getLogger(__name__)

MAX_SEGMENTS = 32


@dataclass(frozen=True)
class Table:
    """Definition of a table in a store.

    Rows are upserted by ``key`` if one is set, and appended otherwise. ``clock`` is a SQL
    expression for a row's timestamp, which reads use to skip old data. It must never decrease from
    one version of a key to the next.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    clock: str | None = None


class Segment(NamedTuple):
    """One data directory of a table, with its max ``clock`` (microseconds) and max string key."""

    folder: str
    rows: int
    latest: int
    highest_key: str | None


def _filter_by_keys(rows: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Apply a null-safe semi or anti join on all columns of ``keys_df``."""
    condition = " AND ".join(f"{name} <=> _key_{name}" for name in keys_df.columns)
    return rows.join(
        keys_df.toDF(*(f"_key_{name}" for name in keys_df.columns)),
        expr(condition),
        how,
    )


def _prune_keys(table: Table, segments: list[Segment], keys_df: DataFrame) -> DataFrame:
    """Drop keys above the segments' max key if ``keys_df`` is too large to broadcast.

    IDs mostly increase over time, so pruning a large batch leaves just the updates to existing
    rows. Broadcasting those avoids shuffling the historical data.
    """
    max_keys = [
        segment.highest_key for segment in segments if segment.highest_key is not None
    ]
    if not max_keys or table.key[0] not in keys_df.columns or fits_broadcast(keys_df):
        return keys_df
    exceeds_max_key = f"{table.key[0]} > {literal(max(max_keys))}"
    return materialize(keys_df.filter(f"({exceeds_max_key}) IS NOT TRUE"), "keys")


class Store:
    """A set of tables under one root directory. Reopen it to see commits from other processes."""

    def __init__(
        self, spark: SparkSession, root: str, max_parts: int = MAX_SEGMENTS
    ) -> None:
        self.spark = spark
        self.root = root
        self.max_parts = max_parts
        self._log = CommitLog(spark, root)

    @property
    def version(self) -> int:
        return self._log.version

    @property
    def applied(self) -> list[str]:
        """The names of the batches applied so far, in order."""
        return self._log.state.get("applied", [])

    def parts(self, table: Table) -> list[Segment]:
        """Return the table's active segments, oldest first."""
        return [
            Segment(*entry)
            for entry in self._log.state.get("parts", {}).get(table.name, [])
        ]

    def read(
        self,
        table: Table,
        since: datetime | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read committed rows, optionally only those from ``since`` on with a key in ``matching``.

        ``matching`` contains some or all of the key columns.
        """
        min_micros = (
            (since - datetime.min) // MICROSECOND if since and table.clock else 0
        )
        segments = [
            segment for segment in self.parts(table) if segment.latest >= min_micros
        ]
        if not segments:
            return create_local_df(self.spark, [], table.schema)
        keys_df = None if matching is None else _prune_keys(table, segments, matching)
        latest_df = self._newest(table, segments, min_micros, keys_df)
        return latest_df.filter("NOT _removed").selectExpr(*table.schema.names)

    def changed(
        self, table: Table, rows: DataFrame, since: datetime | None = None
    ) -> DataFrame:
        """Return the new or changed rows, compared with the table's rows from ``since`` on."""
        return rows.selectExpr(*table.schema.names).subtract(self.read(table, since))

    def unused_paths(self) -> list[str]:
        """Return superseded segment and commit paths, safe to delete once ongoing reads finish."""
        fs = FileSystem(self.spark, self.root)
        active_segments = self._log.state.get("parts", {})
        folders = {
            f"{table_name}/{name}"
            for table_name in active_segments
            for name in fs.list_names(f"{self.root}/{table_name}")
            if int(name.partition("-")[0]) <= self.version
        }
        folders -= {
            Segment(*entry).folder
            for entries in active_segments.values()
            for entry in entries
        }
        return [
            f"{self.root}/{folder}" for folder in sorted(folders)
        ] + self._log.superseded()

    def apply(
        self, write_fn: Callable[["Batch"], object], name: str | None = None
    ) -> bool:
        """Run ``write_fn`` and commit its writes, unless the batch ``name`` was already applied."""
        if name in self.applied:
            return False
        batch = Batch(self)
        write_fn(batch)
        if batch.parts or name:
            self._commit(
                {t: [*self.parts(t), segment] for t, segment in batch.parts.items()},
                name,
            )
        for table, segment in batch.parts.items():
            logger.info(
                "committed %d rows to %s/%s", segment.rows, self.root, table.name
            )
            self.compact(table, self.max_parts)
        return True

    def compact(self, table: Table, max_parts: int = 1) -> None:
        """Merge the newest segments into one if the table has more than ``max_parts`` segments.

        A segment with more rows than all later ones combined is skipped where possible, so each row
        is rewritten only a logarithmic number of times. Replaced segments remain for ongoing reads.
        """
        segments = self.parts(table)
        if len(segments) <= max_parts:
            return
        start = 0
        while start < max_parts - 1 and segments[start].rows > sum(
            s.rows for s in segments[start + 1 :]
        ):
            start += 1
        merged_df = self._newest(table, segments[start:])
        _, compacted = self.write_part(
            table, merged_df if start else merged_df.filter("NOT _removed")
        )
        self._commit({table: [*segments[:start], compacted]})

    def write_part(self, table: Table, rows: DataFrame) -> tuple[DataFrame, Segment]:
        """Write rows to a new segment, which is invisible to readers until committed."""
        folder = f"{table.name}/{self.version + 1:08d}-{uuid.uuid4().hex[:8]}"
        has_string_key = table.key and table.schema[table.key[0]].dataType == STRING
        written_df, metrics = write_with_metrics(
            rows,
            f"{self.root}/{folder}",
            rows="count(*)",
            latest="nvl(max(_clock), 0)",
            highest_key=f"max({table.key[0] if has_string_key else 'string(NULL)'})",
        )
        return written_df, Segment(folder, **metrics)

    def _commit(
        self, updates: dict[Table, list[Segment]], name: str | None = None
    ) -> None:
        segments = self._log.state.get("parts", {}) | {
            table.name: updates[table] for table in updates
        }
        applied = [*self.applied, name] if name else self.applied
        self._log.commit({"applied": applied, "parts": segments})

    def _newest(
        self,
        table: Table,
        segments: list[Segment],
        min_micros: int = 0,
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return the latest version of each key in these segments, including tombstones."""
        storage_schema = schema(
            table.schema, _removed=BOOLEAN, _version=LONG, _clock=LONG
        )

        def scan_segments(subset: list[Segment]) -> DataFrame:
            paths = [f"{self.root}/{segment.folder}" for segment in subset]
            df = self.spark.read.schema(storage_schema).parquet(*paths)
            df = df.filter(f"_clock >= {min_micros}") if min_micros else df
            return df if keys_df is None else _filter_by_keys(df, keys_df, "left_semi")

        def deduplicate(rows: DataFrame) -> DataFrame:
            window_spec = (
                f"PARTITION BY {', '.join(table.key)} ORDER BY _version DESC, _removed"
            )
            ranked_df = rows.selectExpr(
                "*", f"row_number() OVER ({window_spec}) AS _age"
            )
            return ranked_df.filter("_age = 1").drop("_age")

        def merge_segments(subset: list[Segment]) -> DataFrame:
            df = scan_segments(subset)
            if not table.key or len(subset) == 1:
                return df
            return (
                resolve_duplicates(df, table.key, deduplicate)
                if keys_df is None
                else deduplicate(df)
            )

        base, *deltas = segments
        if table.key and 0 < 2 * sum(segment.rows for segment in deltas) < base.rows:
            # Anti-join a large base segment on the delta keys to avoid sorting it with the deltas.
            delta_keys_df = _prune_keys(
                table, [base], scan_segments(deltas).select(*table.key)
            )
            if (
                keys_df is not None
                or fits_broadcast(delta_keys_df)
                or not broadcast_room(self.spark)
            ):
                return _filter_by_keys(
                    scan_segments([base]), delta_keys_df, "left_anti"
                ).unionByName(merge_segments(deltas))
        return merge_segments(segments)


class Batch:
    """A set of writes committed atomically. Store reads do not see them until the commit."""

    def __init__(self, store: Store) -> None:
        self._store = store
        self.parts: dict[Table, Segment] = {}

    def write(
        self, table: Table, rows: DataFrame, remove: DataFrame | None = None
    ) -> DataFrame:
        """Append or upsert rows and return them as stored. Call once per table per batch.

        Keys in ``remove`` are deleted unless they also appear in ``rows``. ``remove`` needs only
        the key columns and the columns referenced by the table's ``clock``.
        """
        if table in self.parts:
            raise ValueError(f"this batch has already written {table.name}")
        time_expr = time_bucket(table.clock, MICROSECOND) if table.clock else "0L"
        metadata_cols = (
            f"{self._store.version + 1}L AS _version",
            f"{time_expr} AS _clock",
        )
        changes_df = rows.selectExpr(
            *table.schema.names, "FALSE AS _removed", *metadata_cols
        )
        if remove is not None:
            tombstones_df = remove.selectExpr(
                *table.key, "TRUE AS _removed", *metadata_cols
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        written_df, segment = self._store.write_part(table, changes_df)
        if segment.rows:
            self.parts[table] = segment
        return written_df.filter("NOT _removed").selectExpr(*table.schema.names)
