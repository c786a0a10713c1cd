"""Resolve each request's calendar address and the rounds to extract."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxspark.operators.distribution import broadcast_if_small
from boxspark.operators.ordering import keep_first


def with_address(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule_id`` and ``address`` from the most specific matching rule, or null if none match.

    Group rules take precedence over division-wide rules, then the latest ``season_from`` is used.
    """
    join_condition = F.expr(
        """ruled_division = pieces[0] AND (group_code IS NULL OR group_code = get(pieces, 1))
           AND season BETWEEN coalesce(season_from, season) AND coalesce(season_to, season)"""
    )
    rules = broadcast_if_small(rules.withColumnRenamed("division", "ruled_division"))
    candidates = requests.selectExpr(
        "*", "transform(split(division, ','), piece -> upper(trim(piece))) AS pieces"
    ).join(rules, join_condition, "left")
    priority_order = [
        F.col("group_code").isNull(),
        F.desc_nulls_last("season_from"),
        "rule_id",
    ]
    address = (
        "'calendario/' || competition || '/' || site_group || '/' || string(season)"
    )
    best_matches = keep_first(candidates, ["request_id"], priority_order)
    return best_matches.selectExpr(
        *requests.columns, "rule_id", f"{address} AS address"
    )


def with_rounds(requests: DataFrame, season_rounds: DataFrame) -> DataFrame:
    """Explode each request into its scheduled rounds in range, or ``round_no`` 0 if it has none."""
    first = "greatest(1, first_round)"
    last = "least(coalesce(rounds, 0), last_round)"
    return requests.join(
        broadcast_if_small(season_rounds), "season", "left"
    ).selectExpr(
        *requests.columns,
        f"explode(if({first} <= {last}, sequence({first}, {last}), array(0))) AS round_no",
        "string(season) || '/' || string(season + 1L) AS season_label",
    )
