from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from tillwise.models import lockstep
from tillwise.sources.files import Location
from tillwise.sources.scratch import checkpoint_root


def test_all_reduce_recovers_from_task_failure_and_cleans_up_files(spark, folder):
    num_tasks = min(3, lockstep.slots(spark))
    failure_marker = Path(folder, "failed")

    def run_task(partition, all_reduce):
        (task_id,), totals = partition, []
        for step in range(20):
            if (task_id, step) == (0, 7) and not failure_marker.exists():
                failure_marker.touch()
                raise OSError("A failure that is made up for the test")
            totals.append(all_reduce({"all": step, task_id: 1}))
        return [(task_id, totals)]

    actual = lockstep.run(
        spark, spark.sparkContext.parallelize(range(num_tasks), num_tasks), run_task
    )
    expected = [
        {"all": num_tasks * step, **dict.fromkeys(range(num_tasks), 1)}
        for step in range(20)
    ]
    assert failure_marker.exists() and actual == dict.fromkeys(
        range(num_tasks), expected
    )
    assert not [
        name
        for name in Location(spark, checkpoint_root(spark)).children()
        if "sums" in name
    ]


def test_all_reduce_synchronizes_only_tasks_connected_by_shared_keys(folder):
    keys = ["a", "c", "ab", "", "b", "c"]
    num_steps = [3, 9, 3, 1, 3, 9]

    def run_task(task_id: int) -> list[dict]:
        all_reduce = lockstep._FileAllReducer(Path(folder), task_id, len(keys)).add_up
        totals = [all_reduce(dict.fromkeys(keys[task_id], 1))]
        assert set(totals[0]) != set("abc")
        return totals + [
            all_reduce(dict.fromkeys(keys[task_id], 1))
            for _ in range(num_steps[task_id] - 1)
        ]

    with ThreadPoolExecutor(len(keys)) as pool:
        actual = list(pool.map(run_task, range(len(keys))))
    ab_totals = [{"a": 2, "b": 2}] * 3
    c_totals = [{"c": 2}] * 9
    assert actual == [ab_totals, c_totals, ab_totals, [{}], ab_totals, c_totals]
