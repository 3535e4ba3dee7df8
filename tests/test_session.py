"""Workspaces live under the session's shared checkpoint folder."""

from pricegap.session import new_workspace, shared_dir


def test_workspaces_are_fresh_folders_under_the_checkpoint_dir(spark):
    root = shared_dir(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    first, second = new_workspace(spark, "job"), new_workspace(spark, "job")
    assert first != second
    assert first.startswith(root + "/pricegap/job-") and second.startswith(root + "/pricegap/job-")
