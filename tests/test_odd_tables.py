"""Check jobs against their reference results on sample tables with synthetic edge cases injected."""

import random
from functools import partial
from math import inf, nan

import pyarrow.parquet as pq
import pytest

from boxspark.cli import jobs
from boxspark.session import run_concurrently
from tests.builders import write_tables
from tests.compare import assert_same_rows, expected_result

MAX_INT32 = 2**31 - 1
EDGE_CASE_NAMES = [None, " ", "漢", 'a;"b"', " ,", "A\nB", "HOT", "hót "]
EDGE_CASE_NUMBERS = [None, nan, inf, -inf, -0.0, -3.5]

EDGE_CASES_BY_TABLE = {
    "box_lines": {
        "season": [5],
        "player": EDGE_CASE_NAMES,
        "clock": ["9999:9999", "0:0", None],
        "t2": ["9999/0", "0/9999"],
        "val": ["-9999", None],
    },
    "fixtures": {
        "league_id": [-5, 2**62],
        "stage": [0, 2, 3],
        "round_no": [-1, 100, MAX_INT32],
        "home_team": EDGE_CASE_NAMES,
        "result": ["9999-0", "0-0", None],
    },
    "report_requests": {
        "division": [None, ",", " jade , b ,x"],
        "target": ["a", " ", None],
        "top_teams": [None, [None], ["hot", ""]],
        "first_round": [-MAX_INT32, MAX_INT32],
        "phase_games": [-3, 1, MAX_INT32],
    },
    "player_seasons": {
        "player": [None, ""],
        "games": EDGE_CASE_NUMBERS,
        "pts": EDGE_CASE_NUMBERS,
        "val": EDGE_CASE_NUMBERS,
    },
    "prediction_log": {"actual": ["ALTO", None], "p_alto": EDGE_CASE_NUMBERS},
    "model_store": {},
    "route_rules": {"group_code": ["", None], "season_from": [None]},
    "season_rounds": {"rounds": [-1, 0]},
}

JOBS = (
    "crawl_gaps league_report_refresh two_stage_report scout_phase_report request_routes "
    "dataset_box_stats level_labels profile_transitions roc_curves"
).split()


@pytest.fixture(scope="module")
def odd_tables(small_tables, tmp_path_factory):
    rng, tables = random.Random(1), {}
    for name, edge_cases in EDGE_CASES_BY_TABLE.items():
        rows = pq.read_table(f"{small_tables}/{name}.parquet").to_pylist()
        mutation_rate = min(0.2, 30 / len(rows))
        # Apply the same mutation to duplicate rows so that they remain duplicates.
        mutated_rows = {
            repr(row): row
            | {
                c: rng.choice(v)
                for c, v in edge_cases.items()
                if rng.random() < mutation_rate
            }
            for row in rows
        }
        tables[name] = [mutated_rows[repr(row)] for row in rows]
    return write_tables(tmp_path_factory.mktemp("odd"), **tables)


@pytest.fixture(scope="module")
def results(spark, odd_tables):
    def run_job(name):
        return jobs()[name](spark, odd_tables).toArrow()

    return dict(
        zip(JOBS, run_concurrently(spark, *(partial(run_job, name) for name in JOBS)))
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_result(name, results, odd_tables):
    assert_same_rows(results[name], expected_result(name, odd_tables))


def test_empty_tables_produce_empty_results(spark, tmp_path):
    data_dir = write_tables(tmp_path, box_lines=[], fixtures=[])
    job_names = ("league_rankings", "stream_team_form")
    runs = (partial(jobs()[name], spark, data_dir) for name in job_names)
    assert all(result.isEmpty() for result in run_concurrently(spark, *runs))


def test_correlation_matrix_of_empty_dataset_has_all_column_pairs(spark, tmp_path):
    matrix_df = jobs()["dataset_correlations"](
        spark, write_tables(tmp_path, player_seasons=[])
    )
    assert matrix_df.select("n", "r").collect() == [(0, None)] * 45**2
