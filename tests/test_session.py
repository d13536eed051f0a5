"""Work folders and table paths."""

from __future__ import annotations

import os

from tripflow.session import run_dir, work_root
from tripflow.sources.tables import read_table, stream_path, table_path


def test_runs_get_new_folders_under_the_checkpoint_dir(spark):
    root = work_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").replace("file:", "").rstrip("/")
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(root) and os.path.isdir(a) and os.path.isdir(b)


def test_a_one_file_table_streams_through_a_glob_of_itself(spark, sf_small):
    path = table_path(sf_small, "trip_records")
    glob = stream_path(spark, path)
    assert glob != path and glob.endswith("parque[t]")
    assert stream_path(spark, sf_small) == sf_small
    assert spark.read.parquet(glob).count() == read_table(spark, sf_small, "trip_records").count()
