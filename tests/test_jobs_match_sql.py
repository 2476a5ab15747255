"""Tests that jobs match their reference SQL, where defined, and use scalable physical plans."""

import importlib
import importlib.util
import inspect
import re
import threading

import pytest

from shoptrail.plans.index import all_jobs
from shoptrail.plans.inputs_sql import TASK_ID
from tests.support import assert_matches_sql, plan_of

JOBS = all_jobs()


def get_reference_sql(job_name):
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)


JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]
JOBS_WITHOUT_SQL = [name for name in JOBS if not get_reference_sql(name)]


@pytest.fixture(autouse=True)
def no_cross_joins_or_python_rows(spark, monkeypatch):
    """Fail if a written or returned DataFrame uses a cross join, nested loop join or Python UDF."""
    df_class = type(spark.range(0))
    plan_lock = threading.Lock()

    def with_plan_check(method):
        def wrapper(df):
            with plan_lock:
                assert not re.search(
                    "CartesianProduct|NestedLoopJoin|EvalPython", plan_of(df)
                )
            return method(df)

        return wrapper

    monkeypatch.setattr(
        df_class, "write", property(with_plan_check(df_class.write.fget))
    )
    monkeypatch.setattr(df_class, "toArrow", with_plan_check(df_class.toArrow))


@pytest.mark.parametrize("shop", ["hostile_shop", "sample_shop", "empty_shop"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, request, name, shop):
    data_dir = request.getfixturevalue(shop)
    job = JOBS[name]
    options = (
        {"task_id": TASK_ID} if "task_id" in inspect.signature(job).parameters else {}
    )
    assert_matches_sql(
        job(spark, data_dir, **options), data_dir, get_reference_sql(name)
    )


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_without_reference_sql_returns_no_rows_for_empty_input(
    spark, empty_shop, name
):
    assert JOBS[name](spark, empty_shop).collect() == []
