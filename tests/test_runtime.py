import pytest
from pyspark import SparkContext

from renewcast import files, runtime


def test_scratch_folders_are_unique_and_inside_shared_folder(spark, tmp_path):
    runtime.get_shared_folder(spark)
    with runtime.configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with runtime.configured(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            scratch_folders = {
                runtime.create_scratch_folder(spark, "test") for _ in range(2)
            }
    assert scratch_folders == {
        files.join(tmp_path, name)
        for name in files.list_directory(spark, str(tmp_path))
    }
    assert len(scratch_folders) == 2


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda _: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda _, key, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(spark)


def test_concurrent_execution_preserves_order_and_propagates_errors(spark):
    assert runtime.map_concurrently(
        spark, lambda n: spark.range(n).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, lambda: 1, lambda: 1 / 0)
