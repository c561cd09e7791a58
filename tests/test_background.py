import threading
import time
from pathlib import Path

import pytest

from pairsim.background import BackgroundTasks
from pairsim.sources.scratch import create_scratch_folder, temporary_scratch


def test_tasks_run_concurrently_and_inherit_local_properties_and_scratch_scope(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(3, timeout=60)
    team_by_folder = {}

    def record_task_context() -> None:
        barrier.wait()
        team_by_folder[create_scratch_folder(spark, "beside")] = sc.getLocalProperty(
            "team"
        )

    sc.setLocalProperty("team", "search")
    with temporary_scratch(), BackgroundTasks(spark) as background:
        background.start(record_task_context)
        background.start(record_task_context)
        sc.setLocalProperty("team", None)
        barrier.wait()
    assert list(team_by_folder.values()) == ["search", "search"] and not any(
        Path(folder).exists() for folder in team_by_folder
    )


def test_task_exception_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError), BackgroundTasks(spark) as background:
        background.start(divmod, 1, 0)


def test_started_tasks_finish_when_caller_raises(spark):
    finished = []
    with pytest.raises(InterruptedError), BackgroundTasks(spark) as background:
        background.start(lambda: finished.append(time.sleep(0.2)))
        raise InterruptedError
    assert finished
