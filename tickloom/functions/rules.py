"""Named row-level validation rules that produce reject reasons and audit findings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_failed_check(**checks: Column) -> Column:
    """Return the name of the first check that is false or null, or null if all pass."""
    return F.coalesce(
        *(F.when(~is_valid.eqNullSafe(True), name) for name, is_valid in checks.items())
    )


def explode_violations(**rules: Column) -> Column:
    """Emit one row with the rule name for each rule whose violation condition is true."""
    violations = F.array(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    return F.explode(F.array_compact(violations))


def with_columns_no_pushdown(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add or replace expensive columns, blocking predicate pushdown for filters on them.

    Spark pushes a filter below a projection by inlining the projected expression at each reference.
    It cannot do so through a generator, so a single-row generator ensures they are evaluated once.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_cols = (name for name in df.columns if name not in columns)
    return df.select(*passthrough_cols, F.inline(F.array(values)))
