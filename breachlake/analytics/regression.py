"""Ridge regression over SQL expressions, fitted by Spark ML in one pass."""

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachlake.functions.expressions import combine_balanced, aliased_columns

RIDGE_PENALTY = 0.01


def log_scale(expr: str) -> str:
    """Build SQL for ``log1p(expr)`` that returns null for null or negative input."""
    return f"if({expr} >= 0, log1p({expr}), NULL)"


def fit_formula(
    train_df: DataFrame,
    target: str,
    numeric_features: Sequence[str],
    lookups: Mapping[str, DataFrame],
) -> str | None:
    """Fit a regression and return SQL that predicts ``target``, or None if ``train_df`` is empty.

    ``numeric_features`` are SQL expressions, each paired with a null indicator. ``lookups`` maps
    each categorical column of integer ids to its lookup table: known ids are one-hot encoded, and
    all other values share one indicator. Coefficients are rounded so that summation order cannot
    change a prediction.
    """
    if train_df.isEmpty():
        return None
    terms = [
        *(f"double(coalesce({feature}, 0))" for feature in numeric_features),
        *(f"double({feature} IS NULL)" for feature in numeric_features),
    ]
    for column, lookup_df in lookups.items():
        ids = sorted(
            {str(row[0]) for row in lookup_df.select(column).dropna().collect()}
        )
        terms += [f"double({column} <=> {category_id})" for category_id in ids]
        terms.append(f"double(({column} IN ({', '.join(ids) or 'NULL'})) IS NOT TRUE)")
    assembled_df = train_df.select(
        array_to_vector(F.expr(f"array({', '.join(terms)})")).alias("features"),
        *aliased_columns(label=f"double({target})"),
    )
    lr_model = LinearRegression(solver="normal", regParam=RIDGE_PENALTY).fit(
        assembled_df
    )
    weighted_terms = [
        f"{coef:.6f}D * {term}" for coef, term in zip(lr_model.coefficients, terms)
    ]
    return combine_balanced("+", [f"{lr_model.intercept:.6f}D", *weighted_terms])
