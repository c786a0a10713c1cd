"""Helpers for building ``selectExpr`` arguments for many columns at once."""


def named(exprs: dict[str, str]) -> list[str]:
    """Convert a mapping of column names to expressions into aliased ``selectExpr`` arguments."""
    return [f"{expr} AS {name}" for name, expr in exprs.items()]


def with_pushdown_barrier(exprs: dict[str, str]) -> str:
    """Alias expensive expressions like ``named``, while blocking predicate pushdown.

    Spark inlines a column's expression into every filter on it, even inside array lambdas. It does
    not inline through a generator, so these columns are produced by a single-row generator.
    """
    return f"inline(array(struct({', '.join(named(exprs))})))"


def with_codegen_barrier(expr: str) -> str:
    """Wrap ``expr`` to exclude its entire projection from whole-stage codegen.

    Fusing dozens of expressions with adjacent operators produces a method too large for the JVM to
    compile.
    """
    return f"transform(array({expr}), v -> v)[0]"


def unpack_array(array_col: str, names: tuple[str, ...], prefix: str = "") -> list[str]:
    """Return ``selectExpr`` arguments that unpack an array column into named columns."""
    return [
        f"{array_col}[{index}] AS {prefix}{name}" for index, name in enumerate(names)
    ]
