"""Session-level helpers: where a job may write, scoped settings and the load clock.

Jobs never pick a machine-local folder on their own. Every table a job writes
lives under the shared folder the cluster names in ``spark.checkpoint.dir``;
only a local-mode session without that setting (a test or a laptop run) gets a
fresh temporary folder.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job output.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    session runs in local mode, a new temporary folder is made and registered
    as the checkpoint directory; on a cluster an unset value is an error,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            # Configured on the session after the context started: use that folder.
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{_CHECKPOINT_KEY} is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="lakeloom-")
    spark.conf.set(_CHECKPOINT_KEY, root)
    sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/lakeloom/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared root and read it back.

    For small intermediate results that several steps use: they are computed
    once, outlive any executor, and Spark knows their size.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def session_conf(spark: SparkSession, **settings: str) -> Iterator[None]:
    """Set session settings for the duration of a block, then restore them.

    Pass the real keys, e.g. ``session_conf(spark, **{"spark.sql.x": "y"})``.
    """
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def at_once(spark: SparkSession, *steps: Callable[[], object], **settings: str) -> list:
    """Run steps that do not depend on each other side by side; returns their results in order.

    Small jobs spend most of their time on planning and on files, so several take hardly longer than one. Session
    settings are shared by all threads: those that a step sets for itself are given here, with the same values.
    All steps end before the first error is raised.
    """
    with few_listing_tasks(spark), session_conf(spark, **settings), ThreadPoolExecutor(len(steps)) as threads:
        running = [threads.submit(step) for step in steps]
    return [r.result() for r in running]


def few_listing_tasks(spark: SparkSession) -> contextlib.AbstractContextManager[None]:
    """List partition folders with a few tasks per core inside the block.

    Spark's default is a task per folder, which takes far longer than the listing
    itself where a table has thousands of small partitions.
    """
    tasks = 4 * spark.sparkContext.defaultParallelism
    return session_conf(spark, **{"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(tasks)})


def clock_column(clock: dt.datetime | str | None) -> Column:
    """The load clock as a timestamp column: a fixed instant when given, else now.

    A fixed clock makes reruns reproducible; naive datetimes and strings are
    read as UTC so the value does not depend on the session time zone.
    """
    if clock is None:
        return F.current_timestamp()
    if isinstance(clock, dt.datetime):
        if clock.tzinfo is not None:
            clock = clock.astimezone(dt.timezone.utc).replace(tzinfo=None)
        clock = clock.strftime("%Y-%m-%d %H:%M:%S.%f")
    # Parsing with an explicit zone gives the same instant under any session time zone.
    return F.to_timestamp(F.lit(f"{clock} Z"), "yyyy-MM-dd HH:mm:ss[.SSSSSS] X")


def date_column(value: dt.date | str) -> Column:
    """A date parameter as a date literal column."""
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")
