"""Schema-enforcing readers and lossless writers for CSV files with a header.

Strings keep their commas, quotes, line breaks and whitespace. Null is written as an empty field and
the empty string as ``""``, so the two stay distinct. Booleans are written ``True`` and ``False``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from watchpost.sources import schemas
from watchpost.sources.publishing import get_current_output_paths
from watchpost.sources.tables import estimate_size_bytes, estimate_split_bytes

# Files with multiline fields are not splittable, so file size determines read parallelism.
ROWS_PER_FILE = 1_000_000
# Gzip files are not splittable. Part files of a few MB balance evenly across tasks; larger ones
# leave a straggler task parsing while the other cores sit idle.
ROWS_PER_GZIP_FILE = 100_000
# Splitting a file requires a prescan, which only pays off if it spans more splits than this.
_MIN_SPLITS_FOR_PRESCAN = 2
# Roughly a million events in Parquet, the most that a spreadsheet could open as plain CSV.
LARGE_TABLE_BYTES = 16 << 20
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

_CSV_OPTIONS = {"header": True, "escape": '"'}
# Spark reads "" as null unless nullValue is set to something else. The sentinel consists of Unicode
# noncharacters, which are reserved for this kind of internal use.
_SENTINEL = "\ufdd0\uffff\ufdd0"
_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^",][^,]*+)?'
_COMPLETE_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def _unsplittable_files(lines_df: DataFrame) -> list[str]:
    """Scan in parallel for files containing a line that is not a complete CSV record."""
    line = col("value")
    incomplete_df = lines_df.filter(
        line.contains('"') & ~line.rlike(_COMPLETE_RECORD_PATTERN)
    )
    return [
        path
        for (path,) in incomplete_df.select("_metadata.file_path").distinct().collect()
    ]


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = True
) -> DataFrame:
    """Read a CSV file or directory, failing on a header mismatch or a malformed row.

    Large files are split across tasks unless a prescan finds a multiline field. Set
    ``multiline=False`` to skip the prescan if the input is known to have no such fields. Files of
    about one split in size and gzip files, which are not splittable, are never prescanned.
    """

    def read_files(use_multiline: bool) -> DataFrame:
        # No types are inferred, and leaving preferDate on selects a much slower parser.
        reader = spark.read.schema(schema).option("preferDate", False)
        return reader.csv(
            path,
            **_CSV_OPTIONS,
            nullValue=_SENTINEL,
            multiLine=use_multiline,
            enforceSchema=False,
            mode="FAILFAST",
        )

    if not multiline:
        return read_files(False)
    lines_df = spark.read.text(path)
    is_large = col(
        "_metadata.file_size"
    ) > _MIN_SPLITS_FOR_PRESCAN * estimate_split_bytes(lines_df)
    is_large &= ~col("_metadata.file_name").endswith(".gz")
    if lines_df.filter(is_large).isEmpty():
        return read_files(True)
    unsplittable_paths = _unsplittable_files(lines_df.filter(is_large))
    should_split = is_large & ~col("_metadata.file_path").isin(unsplittable_paths)
    return (
        read_files(False)
        .filter(should_split)
        .union(read_files(True).filter(~should_split))
    )


def _format_field_expr(field: StructField) -> str:
    column = f"`{field.name}`"
    if field.dataType == schemas.BOOLEAN:
        return f"CASE {column} WHEN TRUE THEN 'True' WHEN FALSE THEN 'False' END AS {column}"
    if field.dataType == schemas.TIMESTAMP_NTZ:
        # Casting to string includes fractional seconds only when they are nonzero.
        return f"string({column}) AS {column}"
    return column


def should_compress(df: DataFrame) -> bool:
    """Return whether a stored table is large enough to gzip. Plain CSV is about 8x its size."""
    return estimate_size_bytes(df) > LARGE_TABLE_BYTES


def write_csv(
    rows: DataFrame,
    folder: str,
    name: str,
    rows_per_file: int | None = None,
    compress: bool = False,
) -> None:
    """Write part files, optionally gzipped, to the new directory ``<folder>/<name>.csv``."""
    if rows_per_file is None:
        rows_per_file = ROWS_PER_GZIP_FILE if compress else ROWS_PER_FILE
    (
        rows.selectExpr(*map(_format_field_expr, rows.schema))
        .write.option("maxRecordsPerFile", rows_per_file)
        .options(**(_FAST_GZIP_OPTIONS if compress else {}))
        .csv(
            f"{folder}/{name}.csv",
            **_CSV_OPTIONS,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    )


def read_employees(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the employee roster from ``employees.csv``."""
    return read_csv(spark, f"{input_dir}/employees.csv", schemas.EMPLOYEES)


def read_access_logs(
    spark: SparkSession, input_dir: str, multiline: bool = True
) -> DataFrame:
    """The access log, from ``access_logs.csv``."""
    return read_csv(
        spark, f"{input_dir}/access_logs.csv", schemas.ACCESS_LOGS, multiline
    )


def read_published(spark: SparkSession, published_dir: str) -> dict[str, DataFrame]:
    """Read the five dashboard tables with their declared schemas, all from the same run."""
    paths = get_current_output_paths(spark, published_dir)
    if missing := [
        name for name in schemas.PUBLISHED_TABLES if f"{name}.csv" not in paths
    ]:
        raise FileNotFoundError(f"{published_dir} lacks the published tables {missing}")
    return {
        name: read_csv(spark, paths[f"{name}.csv"], table_schema)
        for name, table_schema in schemas.PUBLISHED_TABLES.items()
    }
