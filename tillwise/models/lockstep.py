"""Iterative all-reduce in one barrier stage: tasks keep their rows and exchange small partial sums.

A Spark job per round costs about 0.1 s and `allGather` about 1 s, which is too slow for fits that take
thousands of rounds. Instead, the partial sums (never the rows) go through the shared checkpoint directory.

Tasks that share keys in the first round, directly or transitively, form a peer group. Groups do not wait
for each other, and each releases its cores when it finishes.
"""

import os
import pickle
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

from pyspark import RDD, BarrierTaskContext
from pyspark.sql import SparkSession

from tillwise.session import task_slots
from tillwise.sources.files import Location
from tillwise.sources.scratch import checkpoint_root

# Takes a task's partial sums by key, waits for its peers, and returns the same totals to the whole group.
AllReduceFn = Callable[[dict], dict]

_SHORTEST_PAUSE, _LONGEST_PAUSE = 1e-4, 0.1


def slots(spark: SparkSession) -> int:
    """Return the number of barrier task slots: 0 with dynamic allocation or remote checkpoint storage."""
    if not Location(spark, checkpoint_root(spark)).absolute().startswith("file:"):
        return 0
    # A barrier stage with more tasks than slots is never scheduled.
    return task_slots(spark)


def run(
    spark: SparkSession,
    rows: RDD,
    work: Callable[[Iterator, AllReduceFn], Iterable[tuple]],
) -> dict:
    """Run `work` on all partitions in a barrier stage and collect the results by key.

    Return an empty dict if any task cannot write to the shared directory.

    Each task must submit all its keys in the first round. Tasks in a peer group must run the same number
    of rounds, and tasks that return the same key must agree on its value.
    """
    with Location(spark, checkpoint_root(spark)).temporary_folder(
        "tillwise-sums"
    ) as temp_dir:
        shared_dir = Location(spark, temp_dir).absolute().removeprefix("file:")

        def process_partition(partition: Iterator) -> Iterable[tuple]:
            context = BarrierTaskContext.get()
            attempt_ids = context.allGather(
                uuid.uuid4().hex if os.access(shared_dir, os.W_OK) else ""
            )
            if not all(attempt_ids):
                return []
            # Use a new directory per attempt to avoid reading stale files from a failed one.
            return work(
                partition,
                _FileAllReducer(
                    Path(shared_dir, min(attempt_ids)),
                    context.partitionId(),
                    len(attempt_ids),
                ).add_up,
            )

        # Spark retries a failed barrier stage only if it is followed by a shuffle.
        return (
            rows.barrier()
            .mapPartitions(process_partition)
            .reduceByKey(lambda first, _: first)
            .collectAsMap()
        )


class _FileAllReducer:
    def __init__(self, folder: Path, task_id: int, num_tasks: int):
        folder.mkdir(exist_ok=True)
        self._folder = folder
        self._task = task_id
        self._team = range(num_tasks)
        self._turn = 0

    def add_up(self, sums: dict) -> dict:
        filenames = {task_id: f"{self._turn}-{task_id}" for task_id in self._team}
        temp_path = self._folder / f"draft-{self._task}"
        temp_path.write_bytes(pickle.dumps(sums, pickle.HIGHEST_PROTOCOL))
        temp_path.rename(self._folder / filenames[self._task])

        # Poll the directory listing, which is always fresh; network file systems cache negative lookups.
        start_time = time.monotonic()
        while not set(filenames.values()).issubset(os.listdir(self._folder)):
            time.sleep(
                min(
                    _SHORTEST_PAUSE + (time.monotonic() - start_time) / 10,
                    _LONGEST_PAUSE,
                )
            )
        sums_by_task = {
            task_id: pickle.loads((self._folder / name).read_bytes())
            for task_id, name in filenames.items()
        }
        if self._turn == 0:
            self._team = _get_peer_tasks(self._task, sums_by_task)
        elif self._turn > 1:
            # All peers have read the previous round's file. Keep round 0, which other groups may still need.
            (self._folder / f"{self._turn - 1}-{self._task}").unlink()
        self._turn += 1

        totals = {}
        for task_id in self._team:
            for key, partial_sum in sums_by_task[task_id].items():
                totals[key] = (
                    totals[key] + partial_sum if key in totals else partial_sum
                )
        return totals


def _get_peer_tasks(task_id: int, sums: Mapping[int, dict]) -> list[int]:
    peers, frontier = set(), {task_id}
    while frontier:
        peers |= frontier
        keys = {key for peer in frontier for key in sums[peer]}
        frontier = {
            other for other in sums.keys() - peers if not keys.isdisjoint(sums[other])
        }
    return sorted(peers)
