"""Storage-location helpers."""

from __future__ import annotations

import os
import tempfile

import pytest

from paylens import session
from paylens.session import (checkpoint_root, job_output_dir, source_tag,
                             stream_source_path)


def test_source_tag_is_stable_and_safe():
    assert source_tag("/data/hr/sf 1/") == source_tag("/data/hr/sf 1")
    assert source_tag("/a/x") != source_tag("/b/x")
    assert " " not in source_tag("/data/hr/sf 1")


def test_job_output_dir_prefers_given_folder(spark):
    assert job_output_dir(spark, "job", "/in", "/out/") == "/out"
    default = job_output_dir(spark, "job", "/in")
    assert default.endswith(f"/paylens/{source_tag('/in')}/job")


def test_tables_go_to_shared_storage_before_and_after_a_read(spark,
                                                             small_dir):
    first = job_output_dir(spark, "job", "/in")
    spark.read.parquet(f"{small_dir}/job_roles.parquet").count()
    assert first == job_output_dir(spark, "job", "/in")
    assert first.startswith(checkpoint_root(spark))


def test_checkpoint_root_is_known(spark):
    assert checkpoint_root(spark)


def test_stream_source_path_for_file_and_folder(spark):
    folder = tempfile.mkdtemp(prefix="paylens-src-")
    path = os.path.join(folder, "raw.parquet")
    with open(path, "wb") as handle:
        handle.write(b"x")
    assert stream_source_path(spark, folder) == folder
    assert stream_source_path(spark, path) == path[:-1] + "[t]"


def test_larger_inputs_get_more_shuffle_partitions(spark):
    count, size = ("spark.sql.shuffle.partitions",
                   "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    before = spark.conf.get(count), spark.conf.get(size)
    with pytest.raises(KeyError), session.bounded_tasks(
            spark, 99 * session.ROWS_PER_PARTITION + 1):
        assert spark.conf.get(count) == "100"
        assert spark.conf.get(size) == session.PARTITION_SIZE
        raise KeyError
    assert (spark.conf.get(count), spark.conf.get(size)) == before
    with session.bounded_tasks(spark, 1):
        assert spark.conf.get(count) == before[0]
