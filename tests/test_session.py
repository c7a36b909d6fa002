"""Test the location and cleanup of scratch directories for intermediate results."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from fleetmeter.folders import Folder, HighWaterMark, generate_run_scoped_name
from fleetmeter.session import new_scratch_dir


def session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_scratch_dirs_are_unique_and_under_configured_checkpoint_dir():
    spark = session("yarn", "hdfs:///shared/")
    first_dir = new_scratch_dir(spark, "job")
    second_dir = new_scratch_dir(spark, "job")
    assert first_dir != second_dir
    assert first_dir.startswith("hdfs:///shared/fleetmeter/job-")


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_dir(session("yarn", None), "job")


def test_temporary_folder_is_deleted_and_shared_parent_is_preserved(spark):
    with Folder.temporary(spark, "test") as path:
        for name in ("batch=10", "batch=9", "batch=-1", "batch=x", "other_batch=3"):
            Folder(spark, f"{path}/batch=7/{name}").create()
        assert Folder(spark, f"{path}/batch=7").partitions("batch") == [-1, 9, 10]
    assert not Folder(spark, path).exists()
    assert Folder(spark, str(Path(path).parent)).exists()


def test_folders_not_owned_by_current_run_are_not_deleted(spark, tmp_path):
    for folder in (
        tmp_path / "given",
        tmp_path / generate_run_scoped_name() / "inside",
    ):
        folder.mkdir(parents=True)
        Folder(spark, str(folder)).remove_if_own()
        assert folder.exists()


def test_high_water_mark_is_monotonic_with_bounded_folder_count(spark, tmp_path):
    high_water_mark = HighWaterMark(spark, str(tmp_path), initial=-9)
    assert high_water_mark.value() == -9
    for value in (-3, *range(12), 2):
        high_water_mark.raise_to(value)
    assert high_water_mark.value() == 11 and len(list(tmp_path.iterdir())) < 5
