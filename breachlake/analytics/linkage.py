"""Entity linkage for users and breaches, using connected components and set similarity."""

from fractions import Fraction

from pyspark.sql import DataFrame

from breachlake.functions.expressions import aliased_columns
from breachlake.functions.forms import HASH
from breachlake.model import Model
from breachlake.operators.components import connected_components, build_star_edges
from breachlake.operators.joins import prepare_lookup
from breachlake.operators.similarity import find_similar_sets
from breachlake.operators.skew import detect_hot_keys
from breachlake.scratch import Scratch

# Sentinel that sources use for a missing email address; it must not link users.
PLACEHOLDER_HASH = "0" * 32

_BREACH = "id_brecha_seguridad"


def group_linked_identities(model: Model) -> DataFrame:
    """Link users by pseudonym or email hash; return the group's minimum code and size per user."""
    scratch = Scratch(model.spark)
    valid_hash = f"nullif({HASH.typed('email_hash_usuario')}, '{PLACEHOLDER_HASH}')"
    key_sql = f"concat('p', nullif(pseudonimo_usuario, '')), concat('h', {valid_hash})"
    match_keys = model.users.selectExpr(
        "id_usuario", f"explode(array({key_sql})) AS trait"
    ).dropna()
    edges = build_star_edges(
        match_keys, "id_usuario", "trait", detect_hot_keys(match_keys, "trait")
    )
    aggs = {"lowest_code": "min(codigo_usuario)", "group_size": "count(*)"}
    return _with_component_aggregates(
        model.users, "id_usuario", edges, aggs, scratch
    ).selectExpr(
        "codigo_usuario",
        "coalesce(lowest_code, codigo_usuario) AS codigo_principal",
        "coalesce(group_size, 1) AS tamano_grupo",
    )


def cluster_breaches_by_shared_users(model: Model) -> DataFrame:
    """Return the minimum code, size and organization count of each breach's shared-user cluster."""
    scratch = Scratch(model.spark)
    edges = build_star_edges(
        _get_known_breach_users(model), _BREACH, "id_usuario", model.hot_users
    )
    aggs = {
        "lowest_code": "min(codigo_brecha)",
        "group_size": "count(*)",
        "owners": "count(DISTINCT id_organizacion)",
    }
    return _with_component_aggregates(
        model.breaches, _BREACH, edges, aggs, scratch
    ).selectExpr(
        "codigo_brecha",
        "coalesce(lowest_code, codigo_brecha) AS grupo",
        "coalesce(group_size, 1) AS brechas",
        "coalesce(owners, 1) AS organizaciones",
    )


def find_overlapping_breaches(model: Model, threshold: float) -> DataFrame:
    """Return breach pairs whose user sets have a Jaccard similarity of at least ``threshold``."""
    members = _get_known_breach_users(model).toDF("set_id", "member")
    min_jaccard = Fraction(str(threshold))
    breach_codes = model.breaches.select(_BREACH, "codigo_brecha")
    return (
        find_similar_sets(
            members,
            min_jaccard,
            model.hot_users,
            Scratch(model.spark),
            model.exposure_tasks,
        )
        .join(breach_codes.toDF("a", "code_a"), "a")
        .join(breach_codes.toDF("b", "code_b"), "b")
        .selectExpr(
            "least(code_a, code_b) AS codigo_a",
            "greatest(code_a, code_b) AS codigo_b",
            "overlap AS comunes",
            "similarity AS similitud",
        )
    )


def _get_known_breach_users(model: Model) -> DataFrame:
    # Heavily duplicated rows make their user a hot key; in that case, deduplicate before the join.
    pairs = (
        model.victims
        if model.hot_users
        else model.exposures.select(_BREACH, "id_usuario")
    )
    return pairs.join(model.breaches, _BREACH, "semi")


def _with_component_aggregates(
    df: DataFrame,
    node_col: str,
    edges: DataFrame,
    aggs: dict[str, str],
    scratch: Scratch,
) -> DataFrame:
    """Add aggregates over each row's connected component; they are null for isolated nodes."""
    labels = connected_components(edges, scratch).withColumnRenamed("node", node_col)
    stats = df.join(labels, node_col).groupBy("component").agg(*aliased_columns(**aggs))
    return df.join(
        labels.join(prepare_lookup(stats, scratch), "component"), node_col, "left"
    )
