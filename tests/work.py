"""Helpers for collecting Spark job, stage and task metrics for a block of code."""

import json
import os
import uuid
from collections import Counter, defaultdict
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

from matchcast.runtime import make_unique_path

_METRICS = {
    "rows_read": ("Input Metrics", "Records Read"),
    "rows_shuffled": ("Shuffle Write Metrics", "Shuffle Records Written"),
    "rows_written": ("Output Metrics", "Records Written"),
    "bytes_shuffled": ("Shuffle Write Metrics", "Shuffle Bytes Written"),
}
_JOB_GROUP_PROPERTY = "spark.jobGroup.id"


@contextmanager
def _capture_event_log(spark, folder):
    """Write a Spark event log for the enclosed block only, since logging the whole session would take gigabytes."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    location_args = jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", *location_args, conf
    )
    folder.mkdir()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield
        sc.listenerBus().waitUntilEmpty(600_000)
    finally:
        sc.removeSparkListener(listener)
        listener.stop()


@contextmanager
def measured(spark):
    """Yield a namespace that is populated with Spark metrics when the block exits.

    ``jobs`` is the job count. Per stage: ``rows_read``, ``rows_shuffled``, ``rows_written`` and ``bytes_shuffled``.
    Per task: ``bytes_returned`` to the driver, ``bytes_fetched`` from shuffles and ``writer_memory``.
    Jobs from threads started inside the block are included; jobs from other threads are not.
    """
    log_dir = Path(make_unique_path(spark, "log"))
    job_group = uuid.uuid4().hex
    metrics = SimpleNamespace()
    spark.sparkContext.setLocalProperty(_JOB_GROUP_PROPERTY, job_group)
    try:
        with _capture_event_log(spark, log_dir):
            yield metrics
    finally:
        spark.sparkContext.setLocalProperty(_JOB_GROUP_PROPERTY, None)

    with (log_dir / "events").open() as log_file:
        events = [
            json.loads(line)
            for line in log_file
            if "JobStart" in line[:40] or "TaskEnd" in line[:40]
        ]
    jobs = [
        event
        for event in events
        if event.get("Properties", {}).get(_JOB_GROUP_PROPERTY) == job_group
    ]
    stage_ids = {stage_id for job in jobs for stage_id in job["Stage IDs"]}
    stage_totals = defaultdict(Counter)
    tasks = [event for event in events if event.get("Stage ID") in stage_ids]
    for task in tasks:
        stage_totals[task["Stage ID"]].update(
            {
                name: task["Task Metrics"][section][key]
                for name, (section, key) in _METRICS.items()
            }
        )
    metrics.jobs = len(jobs)
    metrics.bytes_returned = [task["Task Metrics"]["Result Size"] for task in tasks]
    metrics.bytes_fetched = [
        task["Task Metrics"]["Shuffle Read Metrics"]["Local Bytes Read"]
        for task in tasks
    ]
    write_tasks = [
        task
        for task in tasks
        if task["Task Metrics"]["Output Metrics"]["Records Written"]
    ]
    metrics.writer_memory = [
        task["Task Metrics"]["Peak Execution Memory"] for task in write_tasks
    ]
    for name in _METRICS:
        setattr(metrics, name, [totals[name] for totals in stage_totals.values()])


@contextmanager
def unreadable(paths):
    """Temporarily corrupt these Parquet files so that any job reading their rows fails. Footers are left intact."""
    original_bytes = {path: path.read_bytes() for path in paths}
    original_times = {
        path: (path.stat().st_atime_ns, path.stat().st_mtime_ns)
        for path in original_bytes
    }

    def rewrite_files(transform):
        for path, content in original_bytes.items():
            path.write_bytes(transform(content))
            os.utime(path, ns=original_times[path])

    assert original_bytes
    # Zero out everything before the footer. File size and mtime are preserved, so only a read detects the corruption.
    rewrite_files(
        lambda content: content[-8 - int.from_bytes(content[-8:-4], "little") :].rjust(
            len(content), b"\0"
        )
    )
    try:
        yield
    finally:
        rewrite_files(bytes)
