"""Tests that each query with reference SQL returns exactly the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.support import collect_with_plan_check, duck, to_multiset
from tiepoint.catalog import all_queries

QUERIES = all_queries()

# These have no exact SQL equivalent. They are covered by hand-computed cases, property checks or holdout evaluation.
TESTED_ELSEWHERE = {
    "active_merchant_estimates",
    "arrival_lag_quantiles",
    "assisted_investigation_notes",
    "daily_volume_forecast",
    "exception_symptoms",
    "gated_daily_close",
    "pending_finalization_model",
    "root_cause_classifier",
    "subledger_catalog",
    "variance_item_matching",
}

# Jobs that are also tested on four months of realistic data.
END_TO_END = [
    "incremental_tieout_build",
    "gated_build",
    "tieout_from_extracts",
    "protected_backfill",
    "control_suite",
]

CASES = [
    *((name, "small") for name in END_TO_END),
    *((name, "hostile") for name in QUERIES if name not in TESTED_ELSEWHERE),
]

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def get_reference_sql(name: str) -> str | None:
    module = QUERIES[name].__module__.replace(".queries", ".sql")
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


@pytest.fixture(scope="module")
def folders(small, hostile) -> dict[str, str]:
    return {"small": small, "hostile": hostile}


@pytest.fixture(scope="module")
def answers(request, spark, folders):
    """Yield a future per selected case. Queries run concurrently because each uses only one core on small inputs."""

    def run_query(name: str, dataset: str) -> tuple[list, list]:
        result_df = QUERIES[name](spark, folders[dataset])
        return result_df.dtypes, collect_with_plan_check(result_df)

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "answers" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(run_query, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


def test_every_query_is_covered():
    assert {
        name for name in QUERIES if get_reference_sql(name) is None
    } == TESTED_ELSEWHERE


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(answers, folders, case):
    name, dataset = case
    dtypes, rows = answers[case].result()
    expected = duck(folders[dataset]).sql(get_reference_sql(name))
    expected_types = (
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    )
    assert dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert to_multiset(rows) == to_multiset(expected.fetchall())
    assert rows
