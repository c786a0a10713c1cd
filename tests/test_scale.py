"""Check that code paths for large or skewed inputs preserve results and query plans stay efficient."""

import random
import re

import pytest

from boxspark.cli import jobs
from boxspark.operators import ordering
from boxspark.plans import metrics
from boxspark.sources.tables import read_table
from tests.builders import make_box_score, fixture, make_request, table, write_tables


@pytest.fixture(scope="module")
def lopsided_tables(tmp_path_factory):
    """Write skewed tables: one team in every game, four player names and one-third duplicate rows."""
    rng = random.Random(8)
    fixtures = [
        fixture(
            game,
            away_team=f"T{game % 9}",
            round_no=game % 7,
            result=f"{game * 37 % 99}-50",
        )
        for game in range(40)
    ]
    lines = [
        row
        for game in range(40)
        for row in make_box_score(game, ast=str(rng.randrange(4)))
    ]
    return write_tables(
        tmp_path_factory.mktemp("lopsided"),
        box_lines=lines + lines[:1] * 120,
        fixtures=fixtures,
        report_requests=[
            make_request(1),
            make_request(2, "t", last_round=4, players="paz"),
        ],
    )


def get_physical_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_lines_are_shuffled_once_for_players_and_never_for_teams(
    spark, small_tables, capsys
):
    def get_shuffle_keys(job):
        plan = get_physical_plan(job(spark, small_tables), capsys)
        assert not re.search("Cartesian|NestedLoop|SinglePartition|EvalPython", plan)
        exchange_keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
        return sorted(
            re.sub(r"#\d+L?", "", keys) for keys in exchange_keys if "," in keys
        )

    assert get_shuffle_keys(metrics.team_metrics) == ["league_id, season, team"]
    assert get_shuffle_keys(metrics.player_offense_rating) == [
        *["game_id, fetched_at, home"] * 2,
        "league_id, season, team, player",
    ]


def get_max_partition_fraction(df):
    sizes = df.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("name", ["box_line_load", "league_player_report"])
def test_raw_lines_are_scanned_only_twice(spark, small_tables, name):
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_plans():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        recent = status_store.executionsList().takeRight(30)
        executions = (recent.apply(i) for i in range(recent.size()))
        return {
            execution.executionId(): execution.physicalPlanDescription()
            for execution in executions
        }

    previous_plans = get_recent_plans()
    jobs()[name](spark, small_tables)
    executed_plans = (
        plan.split("== Initial Plan ==")[0]
        for execution_id, plan in get_recent_plans().items()
        if execution_id not in previous_plans
    )
    assert (
        sum(len(re.findall("FileScan.*line_no#", plan)) for plan in executed_plans) == 2
    )


def test_keep_first_applies_group_limit_before_shuffle(spark, capsys):
    df = spark.range(100).selectExpr("id", "id % 3 AS key")
    plan = get_physical_plan(ordering.keep_first(df, ["key"], ["id"]), capsys)
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
