"""K-means segmentation of organizations by breach count, affected users and time to detection."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachlake.analytics.rollups import victims_by_organization
from breachlake.functions.expressions import DAYS_TO_DETECTION, aliased_columns
from breachlake.model import Model
from breachlake.scratch import checkpoint_rows
from breachlake.session import run_concurrently

_MEASURES = ["brechas", "usuarios_afectados", "dias_medios"]

# K-means can converge to a poor local optimum, so fit once per seed and keep the lowest-cost model.
_SEEDS = (1, 2, 3)

_MIN_PARTITIONS = 4
_POINTS_PER_PARTITION = 1_000_000


def compute_risk_segments(model: Model, num_segments: int) -> DataFrame:
    """Assign each breached organization a ``segmento``; a higher number means more exposure.

    Features are log-transformed and standardized before clustering, so that no single feature or
    very large organization dominates.
    """
    # Seeded sampling is reproducible only with deterministic partitioning and row order, so derive
    # the partition count from the data instead of leaving it to adaptive query execution.
    num_partitions = max(
        _MIN_PARTITIONS, model.organizations.count() // _POINTS_PER_PARTITION
    )
    partitioned_df = _build_organization_features(model).repartition(
        num_partitions, "id_organizacion"
    )
    features_df = checkpoint_rows(
        partitioned_df.sortWithinPartitions("id_organizacion")
    )
    output_cols = ["nombre_organizacion", *_MEASURES]
    moment_aggs = {
        m: f"struct(avg(log1p({m})), stddev_pop(log1p({m})))" for m in _MEASURES
    }
    moments = features_df.agg(*aliased_columns(filas="count(*)", **moment_aggs)).first()
    if not moments.filas:
        return features_df.selectExpr(*output_cols, "0 AS segmento")

    z_scores = ", ".join(_z_score_sql(f"log1p({m})", *moments[m]) for m in _MEASURES)
    scaled_df = features_df.withColumn(
        "features", array_to_vector(F.expr(f"array({z_scores})"))
    )
    # Only the row solver handles fewer distinct points than clusters.
    fit_tasks = [
        partial(KMeans(k=num_segments, seed=s, tol=0.01, solver="row").fit, scaled_df)
        for s in _SEEDS
    ]
    best_model = min(
        run_concurrently(model.spark, fit_tasks),
        key=lambda fit: round(fit.summary.trainingCost, 6),
    )

    sort_keys = [
        tuple([center.sum(), *center]) for center in best_model.clusterCenters()
    ]
    ranks = ", ".join(str(sorted(sort_keys).index(sort_key)) for sort_key in sort_keys)
    return best_model.transform(scaled_df).selectExpr(
        *output_cols, f"array({ranks})[prediction] AS segmento"
    )


def _build_organization_features(model: Model) -> DataFrame:
    return (
        model.breaches.groupBy("id_organizacion")
        .agg(
            *aliased_columns(
                brechas="count(*)", dias_medios=f"avg(greatest({DAYS_TO_DETECTION}, 0))"
            )
        )
        .join(victims_by_organization(model), "id_organizacion", "left")
        .join(model.organizations, "id_organizacion")
        .select("id_organizacion", "nombre_organizacion", *_MEASURES)
        .fillna(0)
    )


def _z_score_sql(expr: str, mean: float, stddev: float) -> str:
    return f"({expr} - {mean:.9f}D) / {stddev:.9f}D" if stddev > 1e-9 else "0D"
