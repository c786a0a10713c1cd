"""SQL expression builders to validate and parse scraped count, shot, clock and result cells."""

from boxspark.columns import COUNT_COLUMNS, SHOT_TYPES

# Raw counting-stat columns. Each shot cell holds both makes and attempts, as in "3/7 42,9%".
COUNT_CELLS = tuple("pts t2 t3 t1 orb drb ast stl tov blk blkr dunk pf pfr val".split())

_NUMBER = r"\d{1,4}"
_PAIR_PATTERNS = {
    # The trailing percentage in a shot cell is ignored and recomputed.
    **dict.fromkeys(SHOT_TYPES, rf"\A\s*{_NUMBER}/{_NUMBER}(?: |\s*\z)"),
    "clock": rf"\A\s*{_NUMBER}:{_NUMBER}\s*\z",
    "result": rf"\A\s*{_NUMBER}\s*-\s*{_NUMBER}\s*\z",
}


def fits(cell: str) -> str:
    """Check that the raw column ``cell`` matches its expected format. Nulls are invalid."""
    if cell in _PAIR_PATTERNS:
        return f"(({cell} RLIKE r'{_PAIR_PATTERNS[cell]}') IS TRUE)"
    sign = "-?" if cell == "val" else ""
    # Fast path: about 90% of cells hold a small number, and a set lookup is much faster than regex.
    small_values = tuple(map(str, range(11)))
    return rf"(({cell} IN {small_values} OR {cell} RLIKE r'\A\s*{sign}{_NUMBER}\s*\z') IS TRUE)"


def counts_are_valid() -> str:
    """Check that every count cell in a raw row matches its expected format."""
    return f"({' AND '.join(map(fits, COUNT_CELLS))})"


def parse_stat_cells() -> dict[str, str]:
    """Parse seconds played and counting stats from a raw row that passes ``counts_are_valid``.

    An invalid clock is parsed as 0 seconds.
    """
    minutes, seconds = parse_number_pair("clock", ":")
    exprs = {"secs": f"if({fits('clock')}, {minutes} * 60 + {seconds}, 0)"}
    exprs |= {name: f"try_cast({name} AS int)" for name in COUNT_COLUMNS}
    for shot_type in SHOT_TYPES:
        after_slash = f"substring_index(substring_index({shot_type}, '/', 2), '/', -1)"
        exprs[f"{shot_type}m"] = (
            f"try_cast(substring_index({shot_type}, '/', 1) AS int)"
        )
        exprs[f"{shot_type}a"] = (
            f"try_cast(substring_index({after_slash}, ' ', 1) AS int)"
        )
    return exprs


def parse_number_pair(cell: str, separator: str) -> list[str]:
    """Parse the two integers in a valid clock ("25:54") or result ("81-75")."""
    return [
        f"try_cast(substring_index({cell}, '{separator}', {count}) AS int)"
        for count in (1, -1)
    ]
