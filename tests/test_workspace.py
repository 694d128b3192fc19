"""Tests that intermediate data is written only to shared storage."""

from types import SimpleNamespace

import pytest

from tickflow import filesystem
from tickflow.settings import SettingError
from tickflow.workspace import job_folder, materialize, get_checkpoint_dir


def test_temp_tables_and_job_dirs_are_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialized_df = materialize(spark.range(10))
    assert materialized_df.count() == 10 and all(
        checkpoint_dir in path for path in materialized_df.inputFiles()
    )
    assert job_folder(spark, "job").startswith(checkpoint_dir)
    assert job_folder(spark, "job") != job_folder(spark, "job")


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(SettingError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_make_temp_dir_and_move_reject_existing_target(spark, tmp_path):
    (tmp_path / "source").mkdir()
    with pytest.raises(FileExistsError):
        filesystem.make_temp_dir(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        filesystem.move(spark, str(tmp_path / "source"), str(tmp_path))
