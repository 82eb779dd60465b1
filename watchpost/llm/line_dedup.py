"""Incremental line-level deduplication across documents.

Previously seen lines are stored in an LSM-style index of *runs*: tables that map each line hash to
the document that owns the line, bucketed and sorted by hash. Each new batch is anti-joined against
the runs with a sort-merge join that needs no shuffle or sort of the runs, and the remaining rows
are written as a level 0 run. When a level reaches ``fanout`` runs, they are compacted into one run
at the next level, so the number of runs grows logarithmically with the number of batches.
"""

import uuid
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from watchpost.functions.sql import literal, named_columns
from watchpost.llm.documents import (
    WHITE_SPACE,
    ascii_lower,
    select_texts,
    join_annotations,
    replace_texts,
)
from watchpost.llm.steps import STORAGE_CONF, settings, store
from watchpost.sources.commits import CommitLog
from watchpost.sources.scratch import new_scratch_path

MIN_LINE_LENGTH = 10
DEFAULT_BATCHES = 4
FANOUT = 3

_RUN_SCHEMA = "line_hash binary, doc_id bigint, batch int"
# Lets a sort-merge join reuse the existing sort order of a run's files.
_MERGE_CONF = STORAGE_CONF | {
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true"
}
_NEWLINE = literal("\n")


def hash_lines(docs: DataFrame, min_length: int = MIN_LINE_LENGTH) -> DataFrame:
    """Return the ``doc_id``, ``line_no`` and 128-bit ``line_hash`` of each line.

    Lines shorter than ``min_length`` after trimming are skipped.
    """
    return (
        select_texts(docs)
        .selectExpr(
            "doc_id", f"posexplode(split(text, {_NEWLINE}, -1)) AS (line_no, line)"
        )
        .selectExpr("doc_id", "line_no", f"btrim(line, {literal(WHITE_SPACE)}) AS line")
        .filter(f"length(line) >= {literal(min_length)}")
        .selectExpr(
            "doc_id",
            "line_no",
            f"unhex(left(sha2({ascii_lower('line')}, 256), 32)) AS line_hash",
        )
    )


@dataclass(frozen=True)
class IndexRun:
    """Metadata for a run of the lines first seen in ``first_batch`` through ``last_batch``."""

    name: str
    level: int
    first_batch: int
    last_batch: int


class LineIndex:
    """A line hash index persisted in ``folder`` across sessions. Supports one writer at a time.

    ``buckets`` is fixed when the index is created and defaults to the session's number of shuffle
    partitions. Runs no longer listed in ``runs`` are safe for a retention job to delete.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int | None = None,
        fanout: int = FANOUT,
    ) -> None:
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._spark = spark
        self._folder = folder
        self._fanout = fanout
        self._log = CommitLog(spark, folder)
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._buckets = self._log.state.get("buckets", buckets)

    @property
    def runs(self) -> list[IndexRun]:
        """The active runs, from oldest to newest."""
        return [IndexRun(**run) for run in self._log.state.get("runs", [])]

    @property
    def next_batch(self) -> int:
        return self.runs[-1].last_batch + 1 if self.runs else 0

    def add(self, batch_id: int, lines: DataFrame) -> DataFrame:
        """Index a batch of ``hash_lines`` output and return each new ``line_hash`` and ``doc_id``.

        Batches are numbered from 0. A line is owned by the smallest document id in the first batch
        that contains it. This is idempotent: replaying a batch leaves the index unchanged and
        returns the same rows.
        """
        if not 0 <= batch_id <= self.next_batch:
            raise ValueError(
                f"the next batch is number {self.next_batch}, not {batch_id}"
            )
        if batch_id == self.next_batch:
            self._compact()
            new_lines = lines.groupBy("line_hash").agg(
                *named_columns(doc_id="min(doc_id)", batch=str(batch_id))
            )
            # Stage the batch with the runs' bucketing and sort order so they join bucket by bucket.
            staging_path = new_scratch_path(self._spark, "batch")
            self._write(new_lines.repartition(self._buckets, "line_hash"), staging_path)
            new_lines = self._read(staging_path)
            for run in self.runs:
                new_lines = new_lines.join(
                    self._open(run).hint("merge"), "line_hash", "left_anti"
                )
            self._append(
                self.runs, IndexRun(uuid.uuid4().hex, 0, batch_id, batch_id), new_lines
            )
        batch_run = next(run for run in self.runs if batch_id <= run.last_batch)
        return self._open(batch_run).filter(f"batch = {batch_id}").drop("batch")

    def drop_seen_lines(
        self, batch_id: int, docs: DataFrame, min_length: int = MIN_LINE_LENGTH
    ) -> DataFrame:
        """Index a batch of documents and return them without the lines owned by other documents."""
        lines = store(hash_lines(docs, min_length), "lines")
        return _apply_line_removals(
            docs, _find_dropped_lines(lines, self.add(batch_id, lines))
        )

    def _compact(self) -> None:
        """Merge the newest ``fanout`` runs repeatedly while they are all at the same level."""
        while len(latest_runs := self.runs[-self._fanout :]) == self._fanout:
            if latest_runs[0].level != latest_runs[-1].level:
                return
            merged_df = reduce(DataFrame.union, map(self._open, latest_runs))
            merged_df = merged_df.repartition(self._buckets, "line_hash")
            run = IndexRun(
                uuid.uuid4().hex,
                latest_runs[0].level + 1,
                latest_runs[0].first_batch,
                latest_runs[-1].last_batch,
            )
            self._append(self.runs[: -self._fanout], run, merged_df)

    def _append(
        self, previous_runs: list[IndexRun], run: IndexRun, df: DataFrame
    ) -> None:
        """Write a run, then commit ``previous_runs`` followed by it as the active runs."""
        self._write(df, f"{self._folder}/runs/{run.name}")
        self._log.commit(
            {"buckets": self._buckets, "runs": list(map(asdict, [*previous_runs, run]))}
        )

    def _open(self, run: IndexRun) -> DataFrame:
        return self._read(f"{self._folder}/runs/{run.name}")

    def _write(self, df: DataFrame, path: str) -> None:
        """Write one sorted file per bucket. ``df`` must already be partitioned by bucket."""
        table = f"lines_{uuid.uuid4().hex}"
        writer = df.write.bucketBy(self._buckets, "line_hash").sortBy("line_hash")
        with settings(self._spark, _MERGE_CONF):
            writer.saveAsTable(table, format="parquet", path=path)
        self._spark.sql(f"DROP TABLE {table}")

    def _read(self, path: str) -> DataFrame:
        """Read bucketed files through a table, since Spark only gets bucketing from a catalog.

        The table is external, so dropping it afterwards does not delete the files.
        """
        table = f"lines_{uuid.uuid4().hex}"
        self._spark.sql(
            f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet OPTIONS (path :path) "
            f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self._buckets} BUCKETS",
            {"path": path},
        )
        try:
            return self._spark.table(table)
        finally:
            self._spark.sql(f"DROP TABLE {table}")


def _find_dropped_lines(lines: DataFrame, line_owners: DataFrame) -> DataFrame:
    """Collect the numbers of lines owned by other documents as ``dropped_lines`` per ``doc_id``."""
    duplicates = lines.join(line_owners, ["doc_id", "line_hash"], "left_anti")
    agg_columns = named_columns(dropped_lines="array_sort(collect_set(line_no))")
    return store(duplicates.groupBy("doc_id").agg(*agg_columns), "dropped-lines")


def _find_dropped_lines_in_batches(
    docs: DataFrame, min_length: int, num_batches: int
) -> DataFrame:
    """Find duplicate lines using a new index, batching by id ranges with similar line counts."""
    lines = store(hash_lines(docs, min_length), "lines")
    percentiles = ", ".join(
        literal(batch_id / num_batches) for batch_id in range(num_batches)
    )
    quantiles = (
        lines.selectExpr(f"percentile_approx(doc_id, array({percentiles}))").first()[0]
        or []
    )
    bound_predicates = [
        "TRUE",
        *(f"doc_id >= {bound}" for bound in sorted(set(quantiles[1:]))),
        "FALSE",
    ]
    index = LineIndex(
        docs.sparkSession, new_scratch_path(docs.sparkSession, "line-index")
    )
    owners_by_batch = [
        index.add(batch_id, lines.filter(f"{lower} AND NOT {upper}"))
        for batch_id, (lower, upper) in enumerate(pairwise(bound_predicates))
    ]
    return _find_dropped_lines(lines, reduce(DataFrame.union, owners_by_batch))


def _remove_lines(text: str, line_numbers: str) -> str:
    """Build SQL that removes the sorted ``line_numbers`` from ``text``, linear in its line count."""
    gap = f"number - coalesce(get({line_numbers}, rank - 1), -1) - 1"
    drop_mask = f"flatten(transform({line_numbers}, (number, rank) -> array_repeat(0, {gap}) || array(1)))"
    lines = f"split({text}, {_NEWLINE}, -1)"
    masked_lines = (
        f"zip_with({lines}, {drop_mask}, (line, mark) -> if(mark = 1, NULL, line))"
    )
    return f"if({line_numbers} IS NULL, {text}, array_join({masked_lines}, {_NEWLINE}))"


def _apply_line_removals(docs: DataFrame, dropped_lines: DataFrame) -> DataFrame:
    return replace_texts(
        docs, dropped_lines, _remove_lines("doc.text", "note.dropped_lines")
    )


def dedupe_lines(
    docs: DataFrame,
    min_length: int = MIN_LINE_LENGTH,
    num_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Deduplicate lines across documents.

    Returns ``doc_id``, the remaining ``text``, the original ``n_lines`` and ``dropped_lines`` for
    each row.

    The deduplication key is the line with whitespace trimmed and ASCII letters lowercased. Lines
    whose key has at least ``min_length`` code points are kept only in the document with the
    smallest id containing that key, which keeps every occurrence. Lines are numbered from 0, and
    null or empty text counts as one empty line. Rows with a null id are dropped, duplicate rows
    each get the document's result, and empty input gives an empty result. ``num_batches`` does not
    affect the result.
    """
    dropped_lines = _find_dropped_lines_in_batches(docs, min_length, num_batches)
    return join_annotations(select_texts(docs), dropped_lines, "left").selectExpr(
        "doc_id",
        f"{_remove_lines('text', 'dropped_lines')} AS text",
        f"bigint(size(split(text, {_NEWLINE}, -1))) AS n_lines",
        "coalesce(dropped_lines, array()) AS dropped_lines",
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_length: int = MIN_LINE_LENGTH,
    num_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Deduplicate lines as in ``dedupe_lines``, preserving all input columns.

    Null text stays null, a document that loses all its lines is kept with empty text, and the
    ``n_chars`` column is updated if present.
    """
    return _apply_line_removals(
        docs, _find_dropped_lines_in_batches(docs, min_length, num_batches)
    )
