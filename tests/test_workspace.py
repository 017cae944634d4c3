from pathlib import Path
from types import SimpleNamespace

import pytest

from spendloom.session import (
    run_concurrently,
    session_settings,
    partition_discovery_settings,
)
from spendloom.workspace import Folder, materialize, scratch_space, get_shared_folder


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    materialized_df = materialize(spark.range(10))
    assert materialized_df.count() == 10
    assert all(file.startswith(checkpoint_uri) for file in materialized_df.inputFiles())


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_failed_step_does_not_stop_other_steps(spark):
    results = []
    steps = {
        "broken": lambda: 1 / 0,
        "sound": lambda: results.append(spark.range(3).count()),
    }
    with pytest.raises(ExceptionGroup, match="failed: broken"):
        run_concurrently(spark, steps)
    assert results == [3]


def test_scratch_space_removes_only_its_own_intermediate_results(spark):
    shared_dir = Path(get_shared_folder(spark))
    existing_df = materialize(spark.range(2))
    existing_paths = set(shared_dir.iterdir())
    with scratch_space(spark):
        materialize(spark.range(3))
        run_concurrently(spark, {"other thread": lambda: materialize(spark.range(4))})
        assert len(set(shared_dir.iterdir()) - existing_paths) == 2
    assert set(shared_dir.iterdir()) == existing_paths and existing_df.count() == 2


def test_partition_discovery_settings_respect_session_overrides_and_restore_conf(spark):
    conf_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    original_conf = spark.conf.getAll
    with session_settings(spark, {conf_key: "5m"}), partition_discovery_settings(spark):
        assert spark.conf.get(conf_key) == "5m"
    with partition_discovery_settings(spark):
        assert spark.conf.getAll != original_conf
    assert spark.conf.getAll == original_conf


def test_rename_does_not_overwrite_existing_file(spark, tmp_path):
    for name in ("first", "second"):
        (tmp_path / name).write_text(name)
    folder = Folder(spark, str(tmp_path))
    folder.rename("first", "third")
    with pytest.raises(FileExistsError):
        folder.rename("second", "third")
    assert (
        folder.names() == {"second", "third"}
        and (tmp_path / "third").read_text() == "first"
    )
