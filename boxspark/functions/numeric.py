"""Arithmetic that behaves the same with and without ANSI mode.

These helpers take and return SQL expression strings. Reports apply them to dozens of columns at a
time, and strings keep the formulas close to their published notation.
"""

# Well above accumulated floating-point error, well below any real difference between box scores.
EPSILON = "1e-11"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``, or 0 if the denominator is 0."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def snap_to_zero(value: str) -> str:
    """Return ``value``, or exactly 0 if it is within floating-point tolerance of 0.

    The single-element array evaluates ``value`` once. It also excludes the projection from
    whole-stage codegen, which would fuse all metrics into a method too large for the JVM to
    compile.
    """
    return f"transform(array({value}), v -> if(abs(v) < {EPSILON}, 0D, v))[0]"


def truncate_with_tolerance(value: str) -> str:
    """Truncate toward zero with floating-point tolerance, so 2.999999999999999 becomes 3."""
    return f"(signum({value}) * floor(abs({value}) * (1 + {EPSILON})))"


def to_millionths(value: str) -> str:
    """Convert to whole millionths for a sort key where floating-point error cannot break ties."""
    return f"(signum({value}) * floor(abs({value}) * 1e6 + 0.5D) + 0D)"


def stable_dispersion(agg_func: str, value: str) -> str:
    """Compute a variance or standard deviation that is exactly 0 when all values are equal.

    Merging partial means across tasks can leave a floating-point residual, which would be mistaken
    for a valid divisor when scaling.
    """
    return f"({agg_func}({value}) * int(min({value}) < max({value})))"


def is_finite(value: str) -> str:
    """Check that ``value`` is neither NaN nor infinite. Returns null for null input."""
    return f"(abs({value}) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def format_two_decimals(value: str) -> str:
    """Round to two decimals for reports. Integer hundredths are twice as fast as a direct cast."""
    return f"try_cast(rint({value} * 100) AS bigint) * 0.01"


def double_literal(value: float) -> str:
    """Return a SQL literal that Spark parses back to exactly the same double."""
    return f"double('{float(value)!r}')"
