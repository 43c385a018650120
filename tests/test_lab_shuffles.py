"""Lab analyses are dealt out once, before they are sorted or compared."""

import os

import pytest

from limnos.plans import lab


def _steps(frame):
    return frame._jdf.queryExecution().executedPlan().toString().splitlines()


@pytest.fixture()
def delivered(spark, sf0001):
    return spark.read.parquet(os.path.join(sf0001, "lab_results.parquet"))


def test_analyses_are_shuffled_once_and_sorted_afterwards(delivered):
    steps = _steps(lab.standardize(delivered))
    shuffles = [n for n, step in enumerate(steps) if "Exchange" in step]
    assert len(shuffles) == 1 and not any("Sort" in step for step in steps[shuffles[0]:])


@pytest.mark.parametrize("job", [lab.q90_series, lambda rows: lab.q90_series(rows, exact=False), lab.store_comparison])
def test_no_task_gathers_the_rows_of_a_file(delivered, job):
    steps = _steps(job(delivered))
    last = max(n for n, step in enumerate(steps) if "Exchange" in step)
    assert not any("Aggregate" in step or "Sort" in step for step in steps[last:])


@pytest.mark.parametrize("job", [lambda rows: lab.q90_series(rows, exact=False), lab.store_comparison])
def test_larger_tables_get_more_tasks(delivered, job, monkeypatch):
    few = job(delivered).collect()
    monkeypatch.setattr(lab, "ROWS_OF_TASK", delivered.count() // 20)
    more = job(delivered)
    assert any("REPARTITION_BY_NUM" in step for step in _steps(more))
    assert sorted(map(str, more.collect())) == sorted(map(str, few))
