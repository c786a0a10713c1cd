"""Column names for box scores and reports, in report order."""

# Box-score counting stats: points; two-pointers, three-pointers and free throws made and attempted;
# offensive and defensive rebounds; assists, steals, turnovers; blocks made and received; dunks;
# fouls committed and drawn; and the performance rating.
COUNT_COLUMNS = tuple(
    "pts t2m t2a t3m t3a t1m t1a orb drb ast stl tov blk blkr dunk pf pfr val".split()
)

# Columns that can be summed across games: seconds played and the counting stats.
ADDITIVE_COLUMNS = ("secs", *COUNT_COLUMNS)

SHOT_TYPES = ("t2", "t3", "t1")

# Box-score stats as shown in reports, including shooting percentages and total rebounds.
BOX_SCORE_STATS = tuple(
    "minutes pts t2m t2a t2_pct t3m t3a t3_pct t1m t1a t1_pct "
    "orb drb reb ast stl tov blk blkr dunk pf pfr val".split()
)

PLAYER_METRICS = tuple(
    "ast_pct efg ts gscore ft_rate sc_poss nsc_poss floor_pct pps reb_pct "
    "drb_pct orb_pct stl_pct touches usage_pct versatility win_score oer der net".split()
)

TEAM_METRICS = tuple(
    "poss pace oer efg play_pct ft_rate drb_pct orb_pct ast_rate tov_rate".split()
)

RANKED_STATS = (*BOX_SCORE_STATS, *PLAYER_METRICS)
PLAYER_STATS = ("games", *RANKED_STATS)
TEAM_STATS = ("games", *BOX_SCORE_STATS, *TEAM_METRICS)

# Level classifier features. The rating is excluded because the labels are derived from it.
LEVEL_FEATURES = (
    "minutes",
    "pts",
    "reb",
    "ast",
    "stl",
    "tov",
    "pf",
    "pfr",
    "oer",
    "der",
)

# Profile features. Minutes are excluded because profiles describe playing style, not playing time.
PROFILE_FEATURES = ("games", *(name for name in BOX_SCORE_STATS if name != "minutes"))

# High, low and medium. Each level is encoded as its index in this alphabetically sorted tuple.
LEVELS = ("alto", "bajo", "medio")
LEVEL_SCORES = tuple(f"p_{level}" for level in LEVELS)

LEAGUE_SEASON_KEYS = ("league_id", "season")
TEAM_SEASON_KEYS = (*LEAGUE_SEASON_KEYS, "team")
PLAYER_SEASON_KEYS = (*TEAM_SEASON_KEYS, "player")

# Chronological sort keys for games. The game id is only a tiebreaker.
GAME_ORDER = ("stage", "round_no", "game_id")
