"""Test checkpoints, versioned folders, keyed tables and batch logs."""

from __future__ import annotations

from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ledgermill.storage import batch_log
from ledgermill.storage.batch_log import BatchLog, read_batch_log
from ledgermill.storage.keyed_table import KeyedTable, read_keyed_table
from ledgermill.storage.scratch import (
    CHECKPOINT_DIR,
    as_table,
    releasing_tables,
    save,
    save_step,
    get_scratch_root,
)
from ledgermill.storage.versions import VersionedFolder
from tests.comparing import assert_rows_equal
from tests.ledgers import make_dataframe


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR)
    existing_paths = set(Path(checkpoint_dir).glob("*/rdd-*"))
    saved = save(spark.range(3))
    assert (
        set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_paths
        and saved.frame.count() == 3
    )
    assert all(checkpoint_dir in path for path in as_table(spark.range(3)).inputFiles())


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_save_reports_row_count_byte_size_and_metrics(spark):
    df = make_dataframe(
        spark,
        "text string, items array<string>",
        [("é" * 500, ["x" * 300]), (None, None)],
    )
    saved = save(df, longest=F.max(F.length("text")))
    assert (saved.rows, saved.measures) == (2, {"longest": 500})
    assert 1_300 <= saved.size <= 1_400


def test_repeated_self_joins_keep_plan_size_estimates_bounded(spark, capsys):
    df = spark.range(3)
    for _ in range(7):
        df = save_step(df.join(df, "id").join(df, "id")).frame
    df.explain("cost")
    assert "E+" not in capsys.readouterr().out and df.count() == 3


def test_releasing_tables_deletes_only_tables_created_in_scope(spark):
    existing_df = as_table(spark.range(3))
    with releasing_tables(spark):
        (new_file,) = as_table(existing_df.coalesce(1)).inputFiles()
        assert Path(new_file.removeprefix("file://")).exists()
    assert (
        not Path(new_file.removeprefix("file://")).parent.exists()
        and existing_df.count() == 3
    )


def test_only_committed_versions_are_visible(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        folder.read("numbers")
    folder.publish({"numbers": spark.range(1)})
    with pytest.raises(OSError), folder.new_version() as version_dir:
        spark.range(2).write.parquet(f"{version_dir}/numbers")
        raise OSError("made-up failure")
    assert VersionedFolder(spark, str(tmp_path)).read("numbers").count() == 1


def test_keyed_table_applies_batches_once_and_rewrites_only_changed_partitions(
    spark, tmp_path
):
    rng, expected, schema = Random(0), {}, "key bigint, n bigint"
    for batch_id in range(6):
        keys = rng.sample(range(12), 5)
        upserts = make_dataframe(spark, schema, [(key, batch_id) for key in keys[:3]])
        deletes = make_dataframe(spark, "key bigint", [(key,) for key in keys[3:]])
        expected = {key: n for key, n in expected.items() if key not in keys}
        expected |= dict.fromkeys(keys[:3], batch_id)

        table = KeyedTable(
            spark, str(tmp_path), upserts.schema, ["key"], F.col("key") % 6
        )
        unchanged_partitions = [
            str(p) for p in set(range(6)) - {key % 6 for key in keys}
        ]
        files_before = set(table.read(unchanged_partitions).inputFiles())
        table.apply(batch_id, upserts, deletes)
        table.apply(batch_id, upserts.withColumn("n", F.col("n") + 100))
        assert_rows_equal(table.read(), expected.items())
        assert set(table.read(unchanged_partitions).inputFiles()) == files_before
    assert_rows_equal(read_keyed_table(spark, str(tmp_path)), expected.items())


def test_batch_log_compacts_batches_and_pushes_down_lookup_filters(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(batch_log, "_MERGED", 2)
    log = BatchLog(spark, str(tmp_path), {"rows": spark.range(0).schema}, "id")
    for batch_id in range(6):
        log.append(
            batch_id, {"rows": spark.range(1_000 * batch_id, 1_000 * (batch_id + 1))}
        )
    stored_df = read_batch_log(spark, str(tmp_path))
    assert_rows_equal(stored_df, zip(range(6_000)))
    assert len({Path(path).parent for path in stored_df.inputFiles()}) == 2
    assert_rows_equal(log.near("rows", spark.range(10, 2_000)), zip(range(10, 2_000)))
    point_lookup_df = log.near("rows", spark.range(7, 9_000, 4_000))
    assert_rows_equal(point_lookup_df, [(7,), (4_007,)])
    point_lookup_df.explain("formatted")
    assert "In(id" in capsys.readouterr().out


def test_empty_batch_log_lookup_avoids_shuffle(spark, tmp_path, capsys, as_if_large):
    df = spark.range(5)
    stored_df = BatchLog(spark, str(tmp_path), {"rows": df.schema}, "id").near(
        "rows", df
    )
    matched = stored_df.join(df, "id", "left_semi")
    unmatched = df.join(stored_df, "id", "left_anti")
    matched.union(unmatched).explain()
    assert "Exchange" not in capsys.readouterr().out
    assert (matched.count(), unmatched.count()) == (0, 5)
