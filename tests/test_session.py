"""Session helpers: the shared checkpoint folder and file-system utilities."""

from __future__ import annotations

import os

from reviewlens.session import checkpoint_root, delete_path, local_path, path_exists, scratch_path


def test_checkpoint_root_and_scratch_paths(spark):
    root = checkpoint_root(spark)
    assert root
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(root.rstrip("/"))


def test_path_exists_and_delete(spark, tmp_path):
    folder = tmp_path / "made-here"
    spark.range(3).write.parquet(str(folder))
    assert path_exists(spark, str(folder)) and path_exists(spark, f"{folder}/_SUCCESS")
    delete_path(spark, str(folder))
    assert not path_exists(spark, str(folder)) and not os.path.exists(local_path(str(folder)))
