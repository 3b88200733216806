"""Add or replace columns without re-evaluating expensive expressions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Like `withColumns`, but each expression is evaluated only once per row.

    Catalyst's predicate pushdown inlines projected expressions into the filter, which would
    normalize every identifier twice. Wrapping them in a generator blocks the pushdown.
    """
    column_list = ", ".join(columns)
    return rows.withColumns(columns).selectExpr(
        f"* EXCEPT ({column_list})", f"inline(array(struct({column_list})))"
    )


def apply_column_transforms(
    rows: DataFrame, column_names: Sequence[str], *transforms: Callable[[str], Column]
) -> DataFrame:
    """Apply each transform to the named columns, in order.

    Each transform gets its own projection. Nesting them would duplicate the inner expression
    wherever the outer one references its argument.
    """
    for transform in transforms:
        rows = rows.withColumns({name: transform(name) for name in column_names})
    return rows
