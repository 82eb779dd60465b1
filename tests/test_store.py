from pathlib import Path

import pytest

from tests.support import at, get_physical_plan, to_tuples
from watchpost.sources.schemas import LONG, STRING, TIMESTAMP_NTZ, schema
from watchpost.sources.store import Store, Table
from watchpost.sources.tables import create_local_df

VALUES_TABLE = Table("values", schema(key=STRING, value=LONG), key=("key",))
JOURNAL_TABLE = Table("journal", schema(time=TIMESTAMP_NTZ), clock="time")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def put(store, values, remove=(), name=None):
    upserts_df = create_local_df(store.spark, values.items(), VALUES_TABLE.schema)
    deletes_df = create_local_df(store.spark, zip(remove), schema(key=STRING))
    return store.apply(
        lambda batch: batch.write(VALUES_TABLE, upserts_df, remove=deletes_df), name
    )


def read_persisted_rows(store):
    """Read the table through a new ``Store``, as a restarted job would."""
    rows = to_tuples(Store(store.spark, store.root).read(VALUES_TABLE))
    assert len(rows) == len(dict(rows))
    return dict(rows)


@pytest.mark.parametrize("base_size", [0, 50])
def test_read_returns_latest_version_of_each_key(store, base_size):
    base_rows = {str(i): i for i in range(base_size)}
    put(store, base_rows | {"a": 1, "b": 1, "c": 1, None: 1})
    put(store, {"a": 2, None: 2, "d": 2}, remove=["a", "b"])
    put(store, {"d": 3}, remove=["never there"])
    assert read_persisted_rows(store) == base_rows | {"a": 2, "c": 1, None: 2, "d": 3}


def test_key_lookup_is_null_safe(store):
    put(store, {"a": 1, "b": 1, None: 1})
    keys_df = create_local_df(store.spark, [("a",), (None,)], schema(key=STRING))
    assert dict(to_tuples(store.read(VALUES_TABLE, matching=keys_df))) == {
        "a": 1,
        None: 1,
    }


def test_large_batch_of_mostly_new_keys_does_not_shuffle_existing_rows(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    store = Store(session, str(tmp_path))
    existing_df, incoming_df = (
        session.range(start, end).selectExpr("string(id) AS key", f"{start}L AS value")
        for start, end in ((100_000, 200_000), (199_990, 240_000))
    )
    store.apply(lambda batch: batch.write(VALUES_TABLE, existing_df))
    matched_df = store.read(VALUES_TABLE, matching=incoming_df.select("key"))
    store.apply(lambda batch: batch.write(VALUES_TABLE, incoming_df))

    for df in (matched_df, store.read(VALUES_TABLE)):
        assert "hashpartitioning" not in get_physical_plan(df)
    assert matched_df.count() == 10
    counts_df = store.read(VALUES_TABLE).groupBy("value").count()
    assert dict(to_tuples(counts_df)) == {100_000: 99_990, 199_990: 40_010}


def test_named_batch_is_idempotent_across_restarts(store):
    assert put(store, {"a": 1}, name="first")
    assert not put(Store(store.spark, store.root), {"a": 2}, name="first")
    assert read_persisted_rows(store) == {"a": 1}


def test_failed_batch_leaves_table_unchanged(store):
    def fail_after_write(batch):
        batch.write(
            VALUES_TABLE, create_local_df(store.spark, [("a", 9)], VALUES_TABLE.schema)
        )
        raise InterruptedError

    with pytest.raises(InterruptedError):
        store.apply(fail_after_write, "first")
    assert read_persisted_rows(store) == {}
    assert put(store, {"b": 1}, name="first")
    assert read_persisted_rows(store) == {"b": 1}


def test_concurrent_writer_fails_without_overwriting_commit(store):
    concurrent_store = Store(store.spark, store.root)
    put(store, {"a": 1})
    with pytest.raises(FileExistsError):
        put(concurrent_store, {"a": 2})
    assert read_persisted_rows(store) == {"a": 1}


def test_read_since_prunes_older_parts(store):
    for days in ([0, 1], [2, 4], [5]):
        df = create_local_df(
            store.spark, ((at(days=day),) for day in days), JOURNAL_TABLE.schema
        )
        store.apply(lambda batch, df=df: batch.write(JOURNAL_TABLE, df))
    recent_df = store.read(JOURNAL_TABLE, since=at(days=4))
    assert sorted(to_tuples(recent_df)) == [(at(days=4),), (at(days=5),)]
    assert len({Path(file).parent for file in recent_df.inputFiles()}) == 2


def test_compaction_limits_part_count_without_rewriting_large_base(spark, tmp_path):
    store = Store(spark, str(tmp_path), max_parts=3)
    expected = {str(i): 0 for i in range(100)}
    put(store, expected)
    (base_part,) = store.parts(VALUES_TABLE)
    for step in range(6):
        put(store, {"0": step}, remove=[str(step + 1)])
        expected["0"] = step
        del expected[str(step + 1)]
        assert (
            len(store.parts(VALUES_TABLE)) <= 3
            and store.parts(VALUES_TABLE)[0] == base_part
        )
    assert read_persisted_rows(store) == expected

    store.compact(VALUES_TABLE)
    assert [part.rows for part in store.parts(VALUES_TABLE)] == [94]
    assert read_persisted_rows(store) == expected
