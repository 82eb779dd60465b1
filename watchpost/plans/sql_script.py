"""Job that runs an analyst's SQL script against published scoring results."""

import re
from collections.abc import Sequence
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json, when

from watchpost.plans.published import PublishedScoring
from watchpost.plans.report_library import register_views
from watchpost.sources.files import FileSystem
from watchpost.sources.publishing import publishing
from watchpost.sources.schemas import INT, STRING, schema
from watchpost.sources.tables import create_local_df

_RECORD_SCHEMA = schema(statement_no=INT, record=STRING)
_TOKEN_PATTERN = re.compile(
    r"""\b[rR]'[^']*'|\b[rR]"[^"]*"|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|--[^\n]*|/\*|\S""",
    re.DOTALL,
)
_COMMENT_DELIMITER_PATTERN = re.compile(r"/\*|\*/")
_ISO_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class StatementError(RuntimeError):
    """Raised when a SQL statement fails. ``number`` is its 1-based position in the script."""

    def __init__(self, number: int, cause: Exception) -> None:
        super().__init__(f"statement {number} failed: {cause}")
        self.number = number


def _find_comment_end(script: str, start: int) -> int | None:
    """Return the end offset of the block comment at ``start``, or None if it is unterminated.

    Block comments may be nested.
    """
    depth = 0
    for delimiter in _COMMENT_DELIMITER_PATTERN.finditer(script, start):
        depth += 1 if delimiter[0] == "/*" else -1
        if not depth:
            return delimiter.end()
    return None


def split_statements(script: str) -> list[str]:
    """Split on semicolons outside quotes and comments, skipping empty and comment-only statements."""
    statements, start, pos, has_code = [], 0, 0, False
    while token := _TOKEN_PATTERN.search(script, pos):
        pos = token.end()
        if token[0] == ";":
            statements += [script[start : token.start()].strip()] * has_code
            start, has_code = pos, False
        elif token[0] == "/*" and (end := _find_comment_end(script, token.start())):
            pos = end
        elif not token[0].startswith("--"):
            has_code = True
    return statements + [script[start:].strip()] * has_code


def _create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same configuration and its own temp view namespace."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def _make_parquet_compatible(df: DataFrame) -> DataFrame:
    """Adapt the schema for Parquet, which needs at least one column, unique names and no void types."""
    if not df.columns:
        return df.selectExpr("string(NULL) AS result")
    unique_names = []
    for name in df.columns:
        while name.lower() in map(str.lower, unique_names):
            name += "_"
        unique_names.append(name)
    renamed_df = df.toDF(*(f"c{i}" for i in range(len(unique_names))))
    select_exprs = (
        f"string({name})" if dtype == "void" else name
        for name, dtype in renamed_df.dtypes
    )
    return renamed_df.selectExpr(*select_exprs).toDF(*unique_names)


def run_sql_script(
    spark: SparkSession, script_file: str, published_dir: str, output_dir: str
) -> list[DataFrame]:
    """Run the statements in order, publish each result as ``statements/<n>``, and return them all.

    Statements can query ``employees``, ``access_logs_enriched`` and ``employee_risk_scores``. If
    one fails, ``StatementError`` is raised with its number and nothing is published. A rerun
    replaces all results.
    """
    script = (
        FileSystem(spark, script_file).read_text(script_file).removeprefix("\ufeff")
    )
    session = _create_isolated_session(spark)
    scoring = PublishedScoring(session, published_dir)
    register_views(scoring, scoring.employees)
    results = []
    with publishing(spark, output_dir) as run_dir:
        FileSystem(spark, run_dir).create_text(
            f"{run_dir}/statements/script.sql", script
        )
        for number, statement in enumerate(split_statements(script), 1):
            path = f"{run_dir}/statements/{number}"
            try:
                _make_parquet_compatible(session.sql(statement)).write.parquet(path)
            except (PySparkException, Py4JJavaError) as exc:
                raise StatementError(number, exc) from exc
            results.append(spark.read.parquet(path))
    return results


def to_json_records(results: Sequence[DataFrame], spark: SparkSession) -> DataFrame:
    """Serialize each result row as a JSON object, omitting null and non-finite values."""

    def nullify_non_finite(name: str, dtype: str) -> Column:
        column = col(f"`{name.replace('`', '``')}`")
        finite_col = when(F.abs(column) < float("inf"), column)
        return (finite_col if dtype in ("float", "double") else column).alias(name)

    def serialize_rows(number: int, df: DataFrame) -> DataFrame:
        record = struct([nullify_non_finite(name, dtype) for name, dtype in df.dtypes])
        return df.select(lit(number), to_json(record, _ISO_TIMESTAMP_OPTIONS))

    json_dfs = (serialize_rows(number, df) for number, df in enumerate(results, 1))
    return reduce(DataFrame.union, json_dfs, create_local_df(spark, [], _RECORD_SCHEMA))
