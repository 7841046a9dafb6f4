"""Table-maintaining jobs: reruns into the same folder add nothing, and
calls without a folder start from the inputs."""

from __future__ import annotations

import os
import tempfile

from paylens import jobs


def test_append_rerun_adds_nothing(spark, small_dir):
    out = tempfile.mkdtemp(prefix="paylens-append-")
    first = jobs.append_new_hires(spark, small_dir, out).count()
    again = jobs.append_new_hires(spark, small_dir, out).count()
    assert first == again
    batches = [d for d in os.listdir(os.path.join(out, "employees"))
               if d.startswith("load_batch=")]
    assert len(batches) == 2


def test_stream_rerun_adds_nothing(spark, small_dir):
    out = tempfile.mkdtemp(prefix="paylens-stream-job-")
    first = sorted(r.seq for r in
                   jobs.stream_load_ratings(spark, small_dir, out).collect())
    again = sorted(r.seq for r in
                   jobs.stream_load_ratings(spark, small_dir, out).collect())
    assert first == again and len(first) == len(set(first))


def test_calls_without_folder_are_independent(spark, small_dir):
    a = jobs.append_new_ratings(spark, small_dir).count()
    b = jobs.append_new_ratings(spark, small_dir).count()
    assert a == b
