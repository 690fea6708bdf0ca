import random
import shutil
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import rows
from wickline.sources.derived import DerivedTable, Revision
from wickline.sources.stored import TableLayout, StoredTable


def make_key_value_df(spark, *records):
    schema = pa.schema({"key": pa.int64(), "value": pa.int64()})
    row_dicts = [dict(zip(schema.names, record)) for record in records]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, schema)).coalesce(1)


def test_failed_write_leaves_existing_table_unchanged(spark, warehouse):
    stored_table = warehouse.table("t")
    stored_table.replace(make_key_value_df(spark, (1, 1)))
    failing_df = spark.range(0, 100, 1, 4).select(
        F.col("id").alias("key"), 1 / (F.col("id") - 99)
    )
    with pytest.raises(PySparkException):
        stored_table.replace(failing_df.toDF("key", "value"))
    assert rows(stored_table.read()) == [(1, 1)]
    assert rows(stored_table.replace(make_key_value_df(spark, (2, 2)))) == [(2, 2)]


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.table("absent").read()


def test_upsert_replaces_all_rows_per_key_and_applies_deletes(spark, warehouse):
    stored_table = warehouse.table("t", ["key"])
    stored_table.upsert(
        make_key_value_df(spark, (1, 1), (1, 2), (2, 1), (3, 1), (None, 1))
    )
    stored_table.upsert(
        make_key_value_df(spark, (1, 5), (None, 5)),
        withdrawn=make_key_value_df(spark, (1, 0), (2, 0)),
    )
    assert rows(warehouse.table("t").read()) == [(1, 5), (3, 1), (None, 5)]
    assert len(rows(stored_table.read(as_of=1))) == 5


def test_compaction_and_obsolete_path_cleanup_preserve_rows(spark, tmp_path):
    rng = random.Random(0)
    stored_table = StoredTable(spark, tmp_path, TableLayout(["key"]), max_batches=2)
    expected = {key: rng.getrandbits(60) for key in range(250)}
    stored_table.upsert(make_key_value_df(spark, *expected.items()))
    for _ in range(9):
        deleted_key, *updated_keys = rng.sample(range(250), 40)
        batch = {key: rng.getrandbits(60) for key in updated_keys}
        stored_table.upsert(
            make_key_value_df(spark, *batch.items()),
            withdrawn=make_key_value_df(spark, (deleted_key, 0)),
        )
        previous_expected = expected
        expected = {
            key: value
            for key, value in (expected | batch).items()
            if key != deleted_key
        }
        for path in stored_table.obsolete_paths():
            shutil.rmtree(path.removeprefix("file:"))
        assert sorted(rows(stored_table.read())) == sorted(expected.items())
        assert (
            len({Path(file).parent for file in stored_table.read().inputFiles()}) <= 3
        )
    assert dict(rows(stored_table.read(as_of=9))) == previous_expected
    assert not list(tmp_path.glob("00000001-*"))


def test_merge_keeps_max_row_per_key_and_writes_only_changes(spark, warehouse):
    stored_table = warehouse.table("t", ["key"])
    stored_table.merge(
        make_key_value_df(spark, (1, 5), (1, 4), (2, 5), (3, 5)), ["value"]
    )
    updates_df = make_key_value_df(spark, (1, 3), (2, 6), (2, 7), (3, 5), (4, 0))
    stored_table.merge(updates_df, ["value"])
    assert rows(stored_table.changes(since=1)) == [(2, 7), (4, 0)]
    stored_table.merge(updates_df, ["value"])
    assert rows(stored_table.changes(since=2)) == []
    assert rows(stored_table.read()) == [(1, 5), (2, 7), (3, 5), (4, 0)]


class DoublingModel(DerivedTable):
    def build(self, source_df):
        return source_df.withColumn("value", F.col("value") * 2)

    def revise(self, source_df, changed_df):
        return Revision(self.build(source_df.join(changed_df, "key", "left_semi")))


def test_derived_table_catches_up_after_missed_batches_and_source_overwrite(
    spark, warehouse
):
    source = warehouse.table("source", ["key"])
    derived = DoublingModel(warehouse.table("two", ["key"]))
    source.upsert(make_key_value_df(spark, (1, 1), (2, 1)))
    derived.catch_up(source)
    source.upsert(make_key_value_df(spark, (2, 2)))
    source.upsert(make_key_value_df(spark, (3, 3)))
    derived.catch_up(source)
    assert rows(derived.table.changes(since=1)) == [(2, 4), (3, 6)]
    assert rows(derived.read()) == [(1, 2), (2, 4), (3, 6)]

    source.replace(make_key_value_df(spark, (9, 9)))
    derived.catch_up(source)
    assert rows(derived.read()) == [(9, 18)]
