"""Exact quantiles for low-cardinality values, such as whole days."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from breachlake.functions.expressions import column_map, aliased_columns


def discrete_quantiles(
    df: DataFrame,
    key: str,
    value_col: str,
    weight_expr: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute the row count (``filas``), null count (``nulos``) and ``percentiles`` for each key.

    ``weight_expr`` gives each row's frequency weight. For n non-null values in ascending order,
    percentile p is the value at position ceil(p * n / 100). The window runs over one row per
    distinct value, so its size depends on cardinality rather than row count.
    """
    histogram_df = df.groupBy(key, value_col).agg(
        *aliased_columns(weight=f"sum({weight_expr})")
    )
    non_null_count_sql = f"sum(if({value_col} IS NULL, 0, weight))"
    cumulative_df = histogram_df.withColumns(
        column_map(
            running=f"{non_null_count_sql} OVER (PARTITION BY {key} ORDER BY {value_col})",
            total=f"{non_null_count_sql} OVER (PARTITION BY {key})",
        )
    )
    quantile_exprs = {
        name: f"min({value_col}) FILTER (WHERE 100 * running >= {percentile} * total)"
        for name, percentile in percentiles.items()
    }
    return cumulative_df.groupBy(key).agg(
        *aliased_columns(
            filas="sum(weight)", nulos="sum(weight) - max(total)", **quantile_exprs
        )
    )
