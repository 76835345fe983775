"""Runs that replace each other on one store."""

from __future__ import annotations

from dailypulse.guarded_store import GuardedStore
from dailypulse.schemas import DAU_WRITES, OFFSET_LEDGER


def row(spark, mid):
    values = (0, 0, 0, "2024-03-04", mid, None, None, None, None, "2024-03-04", "00", "00", 1)
    return spark.createDataFrame([values], DAU_WRITES)


def offsets(spark, start, end):
    return spark.createDataFrame([("t", "g", 0, start, end)], "topic STRING, group_id STRING, partition INT, from_offset BIGINT, until_offset BIGINT")


def state(store):
    rows = sorted(r.mid for r in store.rows().collect())
    return rows, [r.until_offset for r in store.restored().collect()]


def test_only_the_newest_run_counts(spark, tmp_path):
    store = GuardedStore(spark, str(tmp_path / "store"))
    store.load(spark.createDataFrame([], OFFSET_LEDGER))
    old = store.take_over()
    assert store.write(row(spark, "a"), old, 0) and store.commit(offsets(spark, 0, 10), old, 0)
    # Written but never committed: the next run reads these records again.
    assert store.write(row(spark, "b"), old, 1)
    new = GuardedStore(spark, store.root).take_over()
    assert new > old and state(store) == (["a"], [10])
    assert not store.write(row(spark, "c"), old, 1)
    assert not store.commit(offsets(spark, 10, 15), old, 1)
    assert store.write(row(spark, "b"), new, 0) and store.commit(offsets(spark, 10, 20), new, 0)
    assert state(store) == (["a", "b"], [20])
    assert sorted(r.step for r in store.refused().collect()) == ["commit offsets", "write rows"]


def test_a_run_that_asked_before_it_was_replaced_changes_nothing(spark, tmp_path, monkeypatch):
    store = GuardedStore(spark, str(tmp_path / "store"))
    old = store.take_over()
    store.write(row(spark, "a"), old, 0)
    store.commit(offsets(spark, 0, 10), old, 0)
    new = store.take_over()
    with monkeypatch.context() as late:
        late.setattr(GuardedStore, "_admits", lambda *_: True)
        store.write(row(spark, "late"), old, 1)
        store.commit(offsets(spark, 10, 99), old, 1)
    assert state(store) == (["a"], [10])
    third = store.take_over()
    assert third > new and state(store) == (["a"], [10])


def test_batch_written_again_replaces_its_first_attempt(spark, tmp_path):
    store = GuardedStore(spark, str(tmp_path / "store"))
    run = store.take_over()
    for mid in ("a", "b"):
        store.write(row(spark, mid), run, 0)
        store.commit(offsets(spark, 0, 10), run, 0)
    assert state(store) == (["b"], [10])
    assert store.commits().count() == 1
