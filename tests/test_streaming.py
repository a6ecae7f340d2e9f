"""Streaming jobs: the result after all input equals the batch job, also when
the input arrives in two runs that share the checkpoint (stop and restart),
and a rerun with no new input changes nothing."""

from __future__ import annotations

import os
import tempfile

import pytest

from quarry.plans import access_logs, makerspaces, words
from quarry.streaming import jobs
from rows import diff, same_multiset, spark_rows


def _split_source(spark, src_folder, name, parts, seed_col=None):
    """Copy table ``name`` into ``parts`` Parquet files of a new folder; return
    (folder, list of file paths) so tests can release the files in steps."""
    out = tempfile.mkdtemp(prefix="stream-src-")
    staging = os.path.join(out, "staging")
    df = spark.read.parquet(os.path.join(src_folder, f"{name}.parquet"))
    df.repartition(parts).write.parquet(staging)
    files = sorted(os.path.join(staging, f) for f in os.listdir(staging) if f.endswith(".parquet"))
    target = os.path.join(out, f"{name}.parquet")
    os.makedirs(target)
    return out, files, target


def _release(files, target):
    for f in files:
        os.link(f, os.path.join(target, os.path.basename(f)))


@pytest.mark.parametrize("name,stream_job,batch_job,extra_tables", [
    ("text_lines", jobs.stream_word_count, words.word_count, []),
    ("makerspaces", jobs.stream_makerspace_regions, makerspaces.makerspaces_by_region_outcode, ["postcodes"]),
    ("access_logs", jobs.stream_access_log_ingest, access_logs.access_log_requests, []),
    ("access_logs", jobs.stream_host_sessions, access_logs.host_sessions, []),
])
def test_stream_restart_equals_batch(spark, odd, name, stream_job, batch_job, extra_tables):
    folder, files, target = _split_source(spark, odd, name, 4)
    for t in extra_tables:
        os.symlink(os.path.join(odd, f"{t}.parquet"), os.path.join(folder, f"{t}.parquet"))
    scratch = tempfile.mkdtemp(prefix="stream-run-")
    out = os.path.join(scratch, "out")
    ck = os.path.join(scratch, "checkpoint")
    kwargs = {"table": out} if stream_job is jobs.stream_access_log_ingest else {"output": out}
    kwargs["checkpoint"] = ck
    kwargs["max_files_per_trigger"] = 1

    _release(files[:2], target)
    first = spark_rows(stream_job(spark, folder, **kwargs))
    _release(files[2:], target)
    second = spark_rows(stream_job(spark, folder, **kwargs))
    again = spark_rows(stream_job(spark, folder, **kwargs))

    want = spark_rows(batch_job(spark, folder))
    assert same_multiset(second, want), diff(second, want)
    assert same_multiset(again, want), diff(again, want)
    assert len(first) <= len(second) or stream_job is not jobs.stream_access_log_ingest


def test_stream_hourly_traffic_continues_after_a_stop(spark, odd):
    folder, files, target = _split_source(spark, odd, "access_logs", 3)
    out = tempfile.mkdtemp(prefix="stream-run-")
    for released in (files[:1], files[1:]):
        _release(released, target)
        got = spark_rows(jobs.stream_hourly_traffic(spark, folder, output=f"{out}/hours", checkpoint=f"{out}/checkpoint", max_files_per_trigger=1))
    want = spark_rows(access_logs.hourly_traffic(spark, folder).select("hour", "requests", "total_bytes"))
    assert same_multiset(got, want), diff(got, want)
