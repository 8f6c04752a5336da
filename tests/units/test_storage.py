"""Tests for table storage, with a focus on recovery from interrupted runs."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull

from areal.jobs import QualityCheckError
from areal.sources import files, scratch, storage
from tests.support.stops import Stopped, inject_failure


def counts(spark, *rows):
    return spark.createDataFrame(list(rows), "month int, total long")


def add(changes, path, change_id):
    def sum_totals(existing_df, incoming_df):
        return (
            existing_df.unionByName(incoming_df)
            .groupBy("month")
            .agg(F.sum("total").alias("total"))
        )

    return sorted(
        storage.merge_partitions(
            changes, path, ["month"], sum_totals, change_id
        ).table.collect()
    )


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


def test_write_reports_metrics_and_empty_table_stays_readable(spark, path):
    df = counts(spark, (1, 5), (1, None), (2, 7))
    result = storage.write_table(df, path, ["month"], unknown=isnull("total"))
    assert result.figures == {"rows": 3, "unknown": 1, "partitions": 2}

    storage.write_table(counts(spark), path, ["month"])
    table = storage.read_table(spark, path)
    assert table.isEmpty() and table.dtypes == df.dtypes


def test_write_fails_on_read_back_mismatch(spark, path, monkeypatch):
    monkeypatch.setattr(storage, "_read", lambda *_: counts(spark))
    with pytest.raises(QualityCheckError):
        storage.write_table(counts(spark, (1, 5)), path)


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, path):
    add(counts(spark, (1, 5), (2, 7)), path, "first")
    original_files = set(Path(path, "month=1").iterdir())
    for _ in range(2):
        assert add(counts(spark, (2, 1), (3, 1)), path, "second") == [
            (1, 5),
            (2, 8),
            (3, 1),
        ]
    assert set(Path(path, "month=1").iterdir()) == original_files
    assert not files.list_dir(spark, f"{path}/_staged")


def test_interrupted_partition_overwrite_recovers_from_staging(spark, path):
    add(counts(spark, (1, 5), (2, 7)), path, "first")
    with inject_failure(storage, "write_partitions"), pytest.raises(Stopped):
        add(counts(spark, (1, 1), (2, 1)), path, "second")
    # Simulate a partial overwrite: one partition was replaced and the other lost its data.
    storage.write_partitions(counts(spark, (1, 6), (2, 0)), path, ["month"])
    assert add(counts(spark, (2, 100)), path, "third") == [(1, 6), (2, 108)]
    assert add(counts(spark, (1, 1), (2, 1)), path, "second") == [(1, 6), (2, 108)]


def test_uncommitted_staged_data_is_ignored(spark, path):
    add(counts(spark, (1, 5)), path, "first")
    with inject_failure(files, "write_note"), pytest.raises(Stopped):
        add(counts(spark, (1, 1)), path, "second")
    assert add(counts(spark, (1, 1)), path, "second") == [(1, 6)]


def test_shard_count_is_preserved_when_cluster_size_changes(spark, path, monkeypatch):
    def upsert(*rows):
        def merge(existing_df, incoming_df):
            return existing_df.join(incoming_df, "total", "anti").unionByName(
                incoming_df
            )

        sharded_df = storage.with_shard(counts(spark, *rows), path, "total")
        return storage.merge_partitions(
            sharded_df, path, ["month", storage.SHARD_COLUMN], merge
        )

    monkeypatch.setattr(
        storage, "_CORES_PER_SHARD", spark.sparkContext.defaultParallelism / 4
    )
    assert upsert(*((1, key) for key in range(40))).figures == {
        "rows": 40,
        "partitions": 4,
    }
    monkeypatch.undo()
    for key in (5, 6):
        result = upsert((1, key))
        assert result.figures["rows"] < 20 and result.table.count() == 40


def test_append_skips_existing_rows(spark, path):
    storage.append_missing(counts(spark, (1, None), (2, 7)), path, ["month"])
    affected_df = storage.append_missing(
        counts(spark, (1, None), (1, 3)), path, ["month"]
    )
    assert affected_df.count() == 2 and storage.read_table(spark, path).count() == 3


def test_append_lists_only_affected_partitions(spark, path):
    storage.append_missing(counts(spark, (1, 5), (2, 7)), path, ["month"])
    # Add an invalid partition level so that listing the whole table would fail.
    invalid_partition_dir = Path(path, "month=2", "misplaced=1")
    invalid_partition_dir.mkdir()
    (invalid_partition_dir / "rows.parquet").write_bytes(b"no Parquet")
    affected_df = storage.append_missing(
        counts(spark, (1, 6), (-3, 1)), path, ["month"]
    )
    assert sorted(affected_df.collect()) == [(-3, 1), (1, 5), (1, 6)]
    assert storage.append_missing(counts(spark, (4, 1)), path, ["month"]).collect() == [
        (4, 1)
    ]
    assert storage.append_missing(counts(spark), path, ["month"]).isEmpty()


def test_read_returns_latest_committed_version(spark, path):
    assert storage.read_latest_version(spark, path) is None
    for version in (9, 10):
        storage.publish_version(counts(spark, (1, version)), path, version)
    with inject_failure(files, "write_note"), pytest.raises(Stopped):
        storage.publish_version(counts(spark, (1, 11)), path, 11)
    assert storage.read_latest_version(spark, path).collect() == [(1, 10)]


def test_materialize_and_count_resets_join_size_estimate(spark, capsys):
    df = counts(spark, (1, 5), (2, 7))
    materialized_df, count = scratch.materialize_and_count(
        df.join(df.select("month"), "month")
    )
    materialized_df.explain("cost")
    assert count == 2 and re.search(
        r"sizeInBytes=[\d.]+ (B|KiB)", capsys.readouterr().out
    )


def test_owned_directory_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.OwnedDirectory(spark, str(tmp_path))


def test_checkpoint_dir_comes_from_session_config_and_is_required_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=str
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "/shared"})
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_cluster_session({}))
