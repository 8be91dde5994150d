"""A file-based lease that provides mutual exclusion for writers sharing only a folder.

A writer acquires the lease by atomically creating the lease file. The holder touches the file as a
heartbeat and deletes it on release. A writer never deletes another writer's file, as that could
revoke a newly acquired lease. Instead, a waiter that sees the heartbeat time out, measured on its
own clock, permanently marks that numbered file as expired, and all writers move to the next number.
"""

import time
from itertools import count, filterfalse
from threading import Event, Thread

from pyspark.sql import SparkSession

from courseloom.sources import filesystem

LEASE_SECONDS_SETTING = "spark.courseloom.lease.seconds"

_RENEWALS_PER_LEASE = 6
_SHORTEST_PAUSE, _LONGEST_PAUSE = 0.05, 5.0


class LeaseLostError(RuntimeError):
    """The holder's heartbeat timed out and another writer has taken over the lease."""


class Lease:
    """An exclusive write lease, used as a context manager. Entering blocks until it is acquired.

    A holder that sends no heartbeat for ``spark.courseloom.lease.seconds`` (two minutes by default)
    loses the lease. The folder's file system must support atomic file creation, as local file
    systems, NFS and HDFS do.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.seconds = float(spark.conf.get(LEASE_SECONDS_SETTING, "120"))
        self._file = ""
        self._ended = Event()
        self._renewer = Thread(target=self._keep_renewing, daemon=True)

    def __enter__(self) -> "Lease":
        filesystem.ensure_dir(self.spark, self.folder)
        self._file = self._await_turn()
        self._renewer.start()
        return self

    def __exit__(self, *_: object) -> None:
        self._ended.set()
        self._renewer.join()
        filesystem.delete_created_file(self.spark, self._file)

    def confirm(self) -> None:
        """Raise :class:`LeaseLostError` if the lease has expired. Call this before each write."""
        if self._has_expired(self._file):
            raise LeaseLostError(
                f"Another writer has taken over {self.folder}. Run this job again."
            )

    def _has_expired(self, path: str) -> bool:
        return filesystem.exists(self.spark, f"{path}.expired")

    def _await_turn(self) -> str:
        last_heartbeat = None
        started_at = time.monotonic()
        while True:
            path = next(
                filterfalse(self._has_expired, (f"{self.folder}/{n}" for n in count(1)))
            )
            if filesystem.create_file_if_absent(
                self.spark, path
            ) and not self._has_expired(path):
                return path
            renewed_at = filesystem.get_modification_time(self.spark, path)
            now = time.monotonic()
            if renewed_at is None or (path, renewed_at) != last_heartbeat:
                last_heartbeat = (path, renewed_at)
                heartbeat_seen_at = now
            elif now - heartbeat_seen_at > self.seconds:
                filesystem.create_file_if_absent(self.spark, f"{path}.expired")
            time.sleep(min(_SHORTEST_PAUSE + (now - started_at) / 50, _LONGEST_PAUSE))

    def _keep_renewing(self) -> None:
        while not self._ended.wait(self.seconds / _RENEWALS_PER_LEASE):
            filesystem.touch(self.spark, self._file)
