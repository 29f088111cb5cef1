"""Where jobs write: a folder that all executors see, or an error."""

from __future__ import annotations

import pytest

from vidpulse.session import choose_folder, shared_dir


def test_a_cluster_without_a_shared_folder_is_an_error(spark):
    filled_in = "file:/home/user/spark-warehouse"
    for master in ("spark://host:7077", "yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            choose_folder(master, None, filled_in)
        assert choose_folder(master, "hdfs:///shared/", filled_in) == "hdfs:///shared"
        assert choose_folder(master, None, "s3a://bucket/warehouse") == "s3a://bucket/warehouse"
    assert choose_folder("local[4]", None, filled_in) == filled_in
    assert shared_dir(spark).endswith("checkpoints")
