"""Test scratch storage and concurrent job submission."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from monthmill.session import (
    materialize,
    new_scratch_path,
    run_concurrently,
    temporary_copy,
)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir in path for path in files)


def test_temporary_copy_deletes_only_its_own_files(spark):
    other_df = materialize(spark.range(2))
    with temporary_copy(spark.range(3)) as temp_df:
        temp_dir = Path(urlsplit(temp_df.inputFiles()[0]).path).parent
        assert temp_df.count() == 3
    assert not temp_dir.exists() and other_df.count() == 2


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://cluster.invalid", "local-cluster[2,1,1024]"]
)
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=sc), "stage")


def test_run_concurrently_preserves_order_and_inherits_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "risk")
    try:
        results = run_concurrently(
            spark, lambda i: (i, sc.getLocalProperty("owner")), range(6)
        )
    finally:
        sc.setLocalProperty("owner", None)
    assert results == [(i, "risk") for i in range(6)]
