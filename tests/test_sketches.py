from collections import defaultdict
from datetime import date, timedelta

import pytest

from tests.support import database, collect_records, to_tuples
from watchpost.operators.sketches import approx_active_reach
from watchpost.queries import investigations


def test_active_counts_are_exact_at_low_cardinality_and_skip_empty_days(
    spark, awkward_dir
):
    exact_counts = database(awkward_dir).sql("""SELECT day, count(*) FILTER (age = 0),
            count(DISTINCT employee_id) FILTER (age = 0),
            count(DISTINCT ip_address) FILTER (age = 0),
            count(DISTINCT employee_id), count(DISTINCT ip_address)
        FROM (SELECT *, timestamp::DATE + age AS day
            FROM (SELECT *, unnest(range(30))::INT AS age FROM access_logs))
        GROUP BY day HAVING min(age) = 0""")
    estimates = investigations.approx_active_reach(spark, awkward_dir)
    assert sorted(to_tuples(estimates)) == sorted(exact_counts.fetchall())


def test_active_counts_are_accurate_at_high_cardinality_and_order_independent(spark):
    logs = spark.range(350_000).selectExpr(
        "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(id % 35) AS timestamp",
        "string(id div 35) AS employee_id",
        "string(id) AS ip_address",
    )
    estimates = approx_active_reach(logs).drop("total_events").toArrow()
    for row in estimates.to_pylist():
        window_days = min(
            (row["event_date"] - date(2025, 1, 1)) // timedelta(days=1) + 1, 30
        )
        assert row["active_users"] == pytest.approx(10_000, rel=0.05)
        assert row["active_users_30d"] == pytest.approx(10_000, rel=0.05)
        assert row["distinct_ips_30d"] == pytest.approx(10_000 * window_days, rel=0.05)
    estimates_with_duplicates = approx_active_reach(
        logs.union(logs.limit(50_000)).repartition(3)
    )
    assert sorted(to_tuples(estimates_with_duplicates.drop("total_events"))) == sorted(
        to_tuples(estimates)
    )


@pytest.mark.parametrize("scale", ["awkward", "sf0.1"])
def test_transfer_percentiles_are_within_rank_error_bound(
    spark, awkward_dir, sample_data, scale
):
    data_dir = awkward_dir if scale == "awkward" else str(sample_data / scale)
    transfers = database(data_dir).sql(
        """SELECT department, sensitivity_level, download_size_mb AS mb FROM access_logs
        WHERE action IN ('DOWNLOAD', 'COPY', 'SHARE') AND mb > 0 AND NOT isnan(mb) ORDER BY mb"""
    )
    sizes_by_group = defaultdict(list)
    for *group_key, size in transfers.fetchall():
        sizes_by_group[tuple(group_key)].append(size)

    rows = collect_records(investigations.approx_transfer_percentiles(spark, data_dir))
    assert len(rows) == len(sizes_by_group)
    for row in rows:
        sizes = sizes_by_group[row["department"], row["sensitivity_level"]]
        assert (row["transfer_count"], row["max_mb"]) == (len(sizes), sizes[-1])
        for column, quantile in (("p50_mb", 0.5), ("p90_mb", 0.9), ("p99_mb", 0.99)):
            ranks = [rank for rank, size in enumerate(sizes, 1) if size == row[column]]
            assert (
                min(abs(rank - quantile * len(sizes)) for rank in ranks)
                <= len(sizes) / 1000 + 1
            )
