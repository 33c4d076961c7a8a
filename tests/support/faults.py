"""Fault injection helpers: fail a job at a chosen step or simulate executor loss."""

import threading
from contextlib import contextmanager
from unittest import mock

import pytest

from hearsay.storage import Folder


@contextmanager
def stop_before_commit(table_name: str):
    """Inject a failure just before a commit to the table in folder `table_name`, and expect the block to raise."""
    original_adopt = Folder.adopt

    def adopt_or_fail(folder: Folder, location: str, name: str) -> None:
        if folder.location.endswith(f"/{table_name}"):
            raise RuntimeError("stopped by the test")
        original_adopt(folder, location, name)

    with mock.patch.object(Folder, "adopt", adopt_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def losing_executors(spark):
    """Simulate executor loss by repeatedly killing all running tasks and unregistering all shuffle output.

    The interval grows exponentially, so even the longest chain of stages eventually completes.
    """
    sc = spark.sparkContext
    stop_event = threading.Event()
    scala_sc = sc._jsc.sc()

    def inject_failures() -> None:
        interval = 0.3
        while not stop_event.wait(interval := interval * 1.15):
            next_task_id = scala_sc.taskScheduler().nextTaskId()
            for task_id in range(
                max(0, next_task_id - sc.defaultParallelism), next_task_id
            ):
                scala_sc.killTaskAttempt(task_id, False, "lost")
            scala_sc.env().mapOutputTracker().removeOutputsOnExecutor(
                scala_sc.env().executorId()
            )

    fault_thread = threading.Thread(target=inject_failures)
    fault_thread.start()
    try:
        yield
        assert fault_thread.is_alive()
    finally:
        stop_event.set()
        fault_thread.join()
