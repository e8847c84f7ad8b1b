"""Tests that every query with a reference SQL statement matches that statement's result."""

from functools import partial

import pytest

from nextstop.queries import sql
from nextstop.queries.catalog import QUERIES
from nextstop.reports.pickup_error import pickup_estimate_error
from nextstop.sources.inputs import Inputs
from nextstop.sources.scratch import materialize
from tests.odd_tables import write_tables
from tests.support import Database, data_dir, selected_parameters, submit_jobs

CASES = [f"{dataset}:{name}" for dataset in ("sample", "odd") for name in sql.names()]
CASES += [
    f"empty:{name}"
    for name in (
        "baseline_wave_accuracy",
        "encode_feature_matrix",
        "split_counts",
        "stream_action_files",
        "stream_wave_state",
        "train_test_drift",
        "upsert_daily_orders",
        "write_daily_results",
    )
]


@pytest.fixture(scope="module")
def results(request, spark, strained, odd_dir, tmp_path_factory):
    """Run queries with default plans on sample data and large-scale plans on edge-case data."""
    empty_dir = tmp_path_factory.mktemp("empty")
    write_tables(empty_dir, {})
    setups = {
        "sample": (spark, data_dir("sf0.001")),
        "odd": (strained, odd_dir),
        "empty": (spark, str(empty_dir)),
    }

    def run_query(dataset, name):
        session, input_dir = setups[dataset]
        return materialize(QUERIES[name](session, input_dir)), input_dir

    cases = selected_parameters(request, "case")
    yield from submit_jobs(
        {case: partial(run_query, *case.split(":")) for case in cases}
    )


@pytest.mark.parametrize("case", CASES)
def test_query_matches_reference_sql(results, case):
    result_df, input_dir = results[case].result()
    Database(input_dir).assert_equal(result_df, sql.load_statement(case.split(":")[1]))


def test_pickup_error_matches_reference_sql_without_pairwise_join(strained, odd_dir):
    inputs = Inputs(strained, odd_dir)
    result_df = pickup_estimate_error(inputs.actions, inputs.orders, max_rows_to_pair=0)
    Database(odd_dir).assert_equal(
        result_df, sql.load_statement("pickup_estimate_error")
    )
