"""Where job state goes: the configured checkpoint folder, never a guess."""

from __future__ import annotations

from widen.session import checkpoint_root, new_work_dir


def test_checkpoint_root_follows_the_session(spark):
    root = checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        assert root == configured.rstrip("/")
    else:
        assert current.startswith(root)


def test_work_dirs_are_fresh_and_below_the_root(spark):
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b
    assert a.startswith(checkpoint_root(spark) + "/widen/job/")
