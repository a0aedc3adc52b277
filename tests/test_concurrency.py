"""Tests for running sequences of Spark jobs concurrently."""

import time
from functools import partial

from shelfwise.concurrency import run_concurrently


def test_respects_concurrency_limit(spark):
    running, running_counts = set(), []

    def run_task(task_id: int) -> int:
        running.add(task_id)
        time.sleep(0.05)
        running_counts.append(len(running))
        running.remove(task_id)
        return task_id

    tasks = [partial(run_task, task_id) for task_id in range(6)]
    assert run_concurrently(spark, *tasks, at_once=2) == list(range(6))
    assert max(running_counts) <= 2
