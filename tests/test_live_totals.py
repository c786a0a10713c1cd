import re

from boxspark.operators.lines import get_current_lines
from boxspark.streaming.live import LivePlayerTotals
from tests.builders import line, table


def test_counts_games_without_shuffling_stat_columns(spark, capsys):
    typed_df = get_current_lines(
        table(spark, "box_lines", [line(1, 1), line(1, 2), line(2, 1)])
    )
    retractions_df = LivePlayerTotals._added(typed_df, -1)
    assert tuple(retractions_df.selectExpr("sum(games)", "sum(pts)").first()) == (
        -2,
        -24,
    )
    retractions_df.explain()
    assert not re.search("partial_sum", capsys.readouterr().out)
