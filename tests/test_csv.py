"""Tests for CSV file I/O and line parsing. Malformed lines and edge-case strings are synthetic."""

import math
from datetime import date, datetime

import pytest

from tests.awkward_data import VALID_LOG_LINE
from tests.support import (
    assert_same_rows,
    column_values,
    create_df,
    collect_records,
    to_tuples,
)
from watchpost.sources import csv_files
from watchpost.sources.csv_lines import parse_access_log_lines
from watchpost.sources.schemas import (
    ACCESS_LOG_LINES,
    ACCESS_LOGS,
    DATE,
    DOUBLE,
    BOOLEAN,
    INT,
    STRING,
    TIMESTAMP_NTZ,
    schema,
)


def parse_lines(spark, lines):
    return parse_access_log_lines(
        create_df(spark, ACCESS_LOG_LINES, ({"line": x} for x in lines))
    )


def test_round_trip_preserves_values(spark, tmp_path):
    texts = [
        "",
        None,
        " a ",
        "a\nb",
        "a\r\nb",
        '"',
        '""',
        "\\",
        '\\"',
        "#x",
        "\\N",
        "a,b",
        "Ë😀",
    ]
    sizes = [0.1 + 0.2, 1e-7, 1e22, -1.0, math.nan, math.inf]
    times = [datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 2, 30, 0, 120)]
    csv_schema = schema(
        first=STRING,
        size=DOUBLE,
        time=TIMESTAMP_NTZ,
        day=DATE,
        flag=BOOLEAN,
        last=STRING,
    )
    rows = [{"first": text, "last": text} for text in texts] + [
        {"size": size} for size in sizes
    ]
    rows += [
        {"time": time, "day": time.date(), "flag": time.microsecond > 0}
        for time in times
    ]
    df = create_df(spark, csv_schema, rows)
    csv_files.write_csv(df, str(tmp_path), "table")
    assert_same_rows(csv_files.read_csv(spark, f"{tmp_path}/table.csv", csv_schema), df)


def test_reads_single_file_with_crlf_line_endings(spark, tmp_path):
    header = ",".join(ACCESS_LOGS.names)
    (tmp_path / "access_logs.csv").write_bytes(
        f"{header}\r\n{VALID_LOG_LINE}\r\n".encode()
    )
    for multiline in (True, False):
        logs_df = csv_files.read_access_logs(spark, str(tmp_path), multiline)
        assert_same_rows(
            logs_df, parse_lines(spark, [VALID_LOG_LINE]).select(*ACCESS_LOGS.names)
        )


@pytest.mark.parametrize(
    "text", ["b,a\n1,2\n", "a,b\n1\n", "a,b\n1,2,3\n", "a,b\n1,two\n"]
)
def test_read_fails_on_malformed_file(spark, tmp_path, text):
    (tmp_path / "bad.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv_files.read_csv(spark, f"{tmp_path}/bad.csv", schema(a=INT, b=INT)).collect()


def test_large_file_is_split_unless_it_has_multiline_fields(spark, tmp_path):
    def read():
        return csv_files.read_csv(session, str(tmp_path), schema(a=INT, b=STRING))

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    text = 'a,"b" ' + "x" * 200
    lines = "a,b\n" + '1,"{}"\n'.format(text.replace('"', '""')) * 50_000
    (tmp_path / "plain lines.csv").write_text(lines)
    assert read().selectExpr("spark_partition_id()").distinct().count() == 3

    (tmp_path / "broken lines.csv").write_text(f'{lines}2,"two\n3,lines"\n')
    (tmp_path / "small.csv").write_text('a,b\n4,"\n"\n')
    counts = sorted(to_tuples(read().groupBy("a", "b").count()))
    assert counts == [(1, text, 100_000), (2, "two\n3,lines", 1), (4, "\n", 1)]

    (tmp_path / "malformed.csv").write_text(f"{lines}5\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read().groupBy("a", "b").count().collect()


def test_partition_sized_files_are_scanned_only_once(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(csv_files, "_unsplittable_files")
    for part in range(4):
        lines = "a,b\n" + f"1,{'x' * 200}\n" * 25_000 + '2,"two\n3,lines"\n'
        (tmp_path / f"{part}.csv").write_text(lines)
    df = csv_files.read_csv(spark, str(tmp_path), schema(a=INT, b=STRING))
    counts = sorted(to_tuples(df.groupBy("a", "b").count()))
    assert counts == [(1, "x" * 200, 100_000), (2, "two\n3,lines", 4)]


def test_gzip_output_from_single_partition_is_read_in_parallel(spark, tmp_path):
    numbers_df = spark.range(0, 300_000, 1, 1).selectExpr("int(id) AS a")
    csv_files.write_csv(numbers_df, str(tmp_path), "numbers", compress=True)
    df = csv_files.read_csv(spark, f"{tmp_path}/numbers.csv", schema(a=INT))
    partition_counts_df = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert column_values(partition_counts_df, "count") == [100_000] * 3
    assert sorted(column_values(df, "a")) == list(range(300_000))


@pytest.mark.parametrize("day", ["2023-02-29", "2024-13-01", "10.03.2024", "soon"])
def test_read_fails_on_invalid_date(spark, tmp_path, day):
    (tmp_path / "bad.csv").write_text(f"day\n{day}\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv_files.read_csv(spark, f"{tmp_path}/bad.csv", schema(day=DATE)).collect()


def test_valid_line_is_cast_to_schema_with_strings_preserved(spark):
    long_name = 'x,""' * 20_000
    line = (
        VALID_LOG_LINE.replace("IT", f'"{long_name}"')
        .replace("E1", '""')
        .replace("VPN", " VPN ")
    )
    (row,) = collect_records(parse_lines(spark, [line]))
    assert row["status"] == "good" and row["reason"] is None
    assert (row["department"], row["employee_id"]) == ('x,"' * 20_000, None)
    assert (row["timestamp"], row["date"]) == (
        datetime(2024, 3, 10, 2, 30),
        date(2024, 3, 10),
    )
    assert (row["location"], row["download_size_mb"]) == (" VPN ", 7.25)
    assert (row["is_after_hours"], row["access_failed"]) == (True, False)


def test_malformed_lines_are_quarantined_with_reason(spark):
    corruptions = [
        ("IT", '"IT', "broken quotes"),
        ("IT", '"I"T', "broken quotes"),
        ("IT", "I,T", "wrong number of fields"),
        (",Laptop", "", "wrong number of fields"),
        ("L1", '""', "missing log_id"),
        ("2024-03-10 02:30:00", "", "missing timestamp"),
        (" 02:30:00", "", "invalid timestamp"),
        ("02:30:00", "24:00:00", "invalid timestamp"),
        ("02:30:00", "23:59:60", "invalid timestamp"),
        ("2024-03-10,", "2023-02-29,", "invalid date"),
        ("2024-03-10,", "2024-3-10,", "invalid date"),
        (",2,", ",2147483648,", "invalid hour"),
        (",2,", ", 2,", "invalid hour"),
        (",2,", ",2.0,", "invalid hour"),
        (",2,", ",2\n,", "invalid hour"),
        ("7.25", "1e3", "invalid download_size_mb"),
        ("7.25", "NaN", "invalid download_size_mb"),
        ("false", "no", "invalid access_failed"),
    ]
    parsed_df = parse_lines(
        spark, [VALID_LOG_LINE.replace(old, new) for old, new, _ in corruptions]
    )
    assert to_tuples(parsed_df, "status", "reason") == [
        ("quarantined", reason) for _, _, reason in corruptions
    ]


def test_only_empty_lines_and_headers_are_skipped(spark):
    lines = [
        "",
        ",".join(ACCESS_LOGS.names),
        '"log_id","cut',
        "log_id",
        " ",
        "log_ids,x",
    ]
    assert (
        column_values(parse_lines(spark, lines), "status")
        == ["skipped"] * 4 + ["quarantined"] * 2
    )
