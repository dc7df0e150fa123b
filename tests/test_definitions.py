"""Compare every job that can be expressed in SQL against its SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ludorec.catalog import JOBS
from ludorec.definitions import list_sql_jobs
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    configured,
    run_sql_definition,
    get_physical_plan,
)

JOBS_REQUIRING_FIVE_ROWS = ["quintile_cuts", "quintile_ratings"]

# One job per operator that uses a different code path for very large tables or hot keys.
SIZE_DEPENDENT_JOBS = [
    "best_threshold",
    "cold_start_report",
    "drop_header",
    "fold_training_sets",
    "game_cooccurrence",
    "join_actual_predicted",
    "leading_rows_split",
    "lift_deciles",
    "predict_ratings",
    "quintile_cuts",
    "recommend_games",
    "recommend_players",
    "roc_auc",
    "row_index",
    "scan_text",
    "similar_games",
]

# Scenario name -> (data directory fixture, session config, jobs).
SCENARIOS = {
    "sample": ("sample_dir", {}, list_sql_jobs()),
    "odd": ("odd_dir", {}, list_sql_jobs()),
    "as_if_huge": ("odd_dir", LARGE_SCALE_CONF, SIZE_DEPENDENT_JOBS),
    "empty": (
        "empty_dir",
        {},
        [job for job in list_sql_jobs() if job not in JOBS_REQUIRING_FIVE_ROWS],
    ),
}
CASES = [
    (scenario, job) for scenario, (_, _, jobs) in SCENARIOS.items() for job in jobs
]


def check(spark, job, data_dir):
    result_df = JOBS[job](spark, data_dir)
    assert_same_rows(result_df.toArrow(), run_sql_definition(job, data_dir))
    for unscalable_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert unscalable_operator not in get_physical_plan(result_df)


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected cases concurrently, since a job on tiny tables uses only one core."""
    items = [item for item in request.session.items if "outcomes" in item.fixturenames]
    selected_cases = [item.callspec.params["case"] for item in items]
    futures = {}
    for scenario, (fixture_name, conf, jobs) in SCENARIOS.items():
        with configured(spark, conf), ThreadPoolExecutor(6) as pool:
            for job in jobs:
                if (scenario, job) in selected_cases:
                    data_dir = request.getfixturevalue(fixture_name)
                    futures[scenario, job] = pool.submit(check, spark, job, data_dir)
    return futures


@pytest.mark.parametrize("job", JOBS_REQUIRING_FIVE_ROWS)
def test_quintile_jobs_raise_on_empty_input(spark, empty_dir, job):
    with pytest.raises(ValueError, match="at least 5 rows"):
        JOBS[job](spark, empty_dir)
