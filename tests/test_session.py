"""Work folders live under the shared checkpoint folder named by the session."""

from __future__ import annotations

from crashlens.session import checkpoint_root, work_dir


def test_work_dirs_are_new_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir")
    assert configured.rstrip("/").split("/")[-1] in root
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
