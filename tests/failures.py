"""Fault injection for simulating cluster failures in a local session."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def losing_shuffle_output(
    spark: SparkSession, times: int, pause: float
) -> Iterator[None]:
    """Repeatedly drop all shuffle output to simulate the loss of every executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()
    host = spark_env.blockManager().blockManagerId().host()

    def simulate_executor_loss() -> None:
        for _ in range(times):
            if not stop_event.wait(pause):
                spark_env.mapOutputTracker().removeOutputsOnHost(host)

    fault_thread = threading.Thread(target=simulate_executor_loss)
    fault_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_thread.join()
