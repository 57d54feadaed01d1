"""Every job of (spark, folder) runs end to end on the smallest scale and on the odd rows."""

from __future__ import annotations

import inspect

import pytest

from farebox.plans import jobs

JOBS = sorted(
    name
    for name, fn in vars(jobs).items()
    if inspect.isfunction(fn)
    and fn.__module__ == jobs.__name__
    and not name.startswith("_")
    and list(inspect.signature(fn).parameters) == ["spark", "folder"]
)


def test_there_is_a_job_for_each_query_family():
    assert len(JOBS) >= 60


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_runs(spark, data_dir, name, folder):
    df = getattr(jobs, name)(spark, str(data_dir / folder))
    assert df.columns and len(set(df.columns)) == len(df.columns)
    assert df.count() >= 0
