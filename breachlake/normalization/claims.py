"""Classify a delivery's rows as new exposures or rejected rows."""

from pyspark.sql import DataFrame

from breachlake.functions.expressions import column_map, aliased_columns
from breachlake.model import Model
from breachlake.normalization.entities import ResolvedEntities
from breachlake.operators.joins import (
    prepare_lookup,
    is_broadcastable,
    prefilter_by_hash,
    filter_by_key_ranges,
)
from breachlake.schema import BREACH, DATA_TYPE, ENTITIES, EXPOSURE, ORGANIZATION, USER
from breachlake.scratch import Scratch
from breachlake.sheet import EXPOSURE_KEY

ORGANIZATION_MISMATCH = "otra_organizacion"
ALREADY_STORED = "ya_guardada"
DUPLICATE = "repetida"

_CANDIDATE_KEY = [*EXPOSURE_KEY, "nombre_organizacion"]
_CANDIDATE_COLUMNS = ["id_fila", *_CANDIDATE_KEY, "fecha_notificacion_usuario"]
_EXPOSURE_PRIMARY_KEY = list(EXPOSURE.primary_key)
_NEW_ENTITY_FLAGS = ["brecha_nueva", "usuario_nuevo", "new_type"]


def classify_exposure_candidates(
    valid_df: DataFrame, entities: ResolvedEntities
) -> DataFrame:
    """Build and validate one candidate per breach, user, data type and organization.

    Each candidate has its resolved ids, the ``id_fila`` and date of its first row, and a rejection
    reason (``motivo``) that is null if its organization matches both the breach's and the user's.
    Only one organization can match, so accepted exposures are unique. The organization id comes
    from the breach lookup, which avoids shuffling rows by organization.
    """
    data_types_df = entities.lookup(
        DATA_TYPE, "tipo_dato_expuesto", id_tipo_dato_expuesto="id", new_type="nueva"
    )
    users_df = entities.lookup(
        USER,
        "codigo_usuario",
        id_usuario="id",
        usuario_nuevo="nueva",
        user_owner="nombre_organizacion",
        user_owner_id="stored_owner_id",
    )
    # An orphaned foreign key must not match a new organization that was just assigned the same id.
    stored_org_match = "NOT new_organization AND user_owner_id <=> id_organizacion"
    mismatch_sql = f"""
        CASE WHEN NOT breach_owner <=> nombre_organizacion THEN 'codigo_brecha'
             WHEN NOT if(usuario_nuevo, user_owner = nombre_organizacion, {stored_org_match})
             THEN 'codigo_usuario' END"""
    return (
        valid_df.select(*_CANDIDATE_COLUMNS)
        .join(data_types_df, "tipo_dato_expuesto")
        .join(_resolve_breach_organizations(entities), "codigo_brecha")
        .join(users_df, "codigo_usuario")
        .groupBy(
            *_CANDIDATE_KEY,
            *_EXPOSURE_PRIMARY_KEY,
            "id_organizacion",
            *_NEW_ENTITY_FLAGS,
            *aliased_columns(columna=mismatch_sql),
        )
        .agg(
            *aliased_columns(
                filas="count(*)",
                id_fila="min(id_fila)",
                fecha_notificacion_usuario="min_by(fecha_notificacion_usuario, id_fila)",
            )
        )
        .selectExpr("*", f"nvl2(columna, '{ORGANIZATION_MISMATCH}', NULL) AS motivo")
    )


def flag_existing_exposures(
    candidates_df: DataFrame, model: Model, scratch: Scratch
) -> DataFrame:
    """Set ``motivo`` on accepted candidates whose exposure already exists in the model.

    ``candidates_df`` must be materialized. Only candidates whose breach, user and data type are all
    stored can match. The exposure scan is pruned to those users' id ranges, then prefiltered by
    hash so that only likely matches are shuffled.
    """
    may_exist = f"(motivo IS NULL AND NOT ({' OR '.join(_NEW_ENTITY_FLAGS)}))"
    keys_df = candidates_df.filter(may_exist).select(*_EXPOSURE_PRIMARY_KEY)
    pruned_df = filter_by_key_ranges(
        model.exposures.select(*_EXPOSURE_PRIMARY_KEY), keys_df, USER.id
    )
    existing_df = (
        prefilter_by_hash(pruned_df, keys_df, _EXPOSURE_PRIMARY_KEY)
        .distinct()
        .join(keys_df, _EXPOSURE_PRIMARY_KEY, "semi")
    )
    flagged_df = scratch.materialize(
        existing_df.selectExpr("*", f"'{ALREADY_STORED}' AS refusal")
    )
    return (
        candidates_df.filter(may_exist)
        .join(flagged_df, _EXPOSURE_PRIMARY_KEY, "left")
        .withColumns(column_map(motivo="refusal"))
        .drop("refusal")
        .unionByName(candidates_df.filter(f"{may_exist} IS NOT TRUE"))
    )


def build_exposure_candidates(
    valid_df: DataFrame, model: Model | None, scratch: Scratch
) -> DataFrame:
    """Return classified candidates without building the other tables, reading ``valid_df`` once."""
    keys_df = scratch.materialize(valid_df.select(*_CANDIDATE_COLUMNS))
    candidates_df = classify_exposure_candidates(
        keys_df, ResolvedEntities(keys_df, model, scratch, ENTITIES)
    )
    return (
        flag_existing_exposures(scratch.materialize(candidates_df), model, scratch)
        if model
        else candidates_df
    )


def select_new_exposures(candidates_df: DataFrame) -> DataFrame:
    """Return the rows to insert into the exposure table."""
    return candidates_df.filter("motivo IS NULL").select(*EXPOSURE.columns)


def find_rejected_rows(
    validated_df: DataFrame, candidates_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the rows that produce no exposure, with their raw values and rejection reason.

    ``validated_df`` is the output of ``sheet.with_validation_error``. Only rejected or duplicated
    candidates are joined back, and a clean delivery has few of those. If there are too many to
    broadcast, valid rows that cannot match them are filtered out before the shuffle.
    """
    flagged_df = candidates_df.filter("motivo IS NOT NULL OR filas > 1").select(
        *_CANDIDATE_KEY,
        *aliased_columns(
            first_row="id_fila", refusal="motivo", foreign_column="columna"
        ),
    )
    flagged_df = prepare_lookup(flagged_df, scratch)
    probe_df = validated_df
    if not is_broadcastable(flagged_df):
        prefiltered_df = prefilter_by_hash(
            validated_df.filter("motivo IS NULL"), flagged_df, _CANDIDATE_KEY
        )
        probe_df = validated_df.filter("motivo IS NOT NULL").unionByName(prefiltered_df)
    duplicate_reason = f"if(id_fila > first_row, '{DUPLICATE}', NULL)"
    return (
        probe_df.join(flagged_df, _CANDIDATE_KEY, "left")
        .withColumns(
            column_map(
                motivo=f"coalesce(motivo, refusal, {duplicate_reason})",
                columna="if(motivo IS NULL, foreign_column, columna)",
            )
        )
        .filter("motivo IS NOT NULL")
        .select(*validated_df.columns)
    )


def _resolve_breach_organizations(entities: ResolvedEntities) -> DataFrame:
    """Return the delivery's breaches with their organization's id and name, if it is delivered too.

    New breaches are joined to their organization by name, stored breaches by id.
    """
    orgs_df = entities.lookup(
        ORGANIZATION, "breach_owner", id_organizacion="id", new_organization="nueva"
    )

    def lookup_breaches(**org_exprs: str) -> DataFrame:
        exprs = {BREACH.id: "id", "brecha_nueva": "nueva", **org_exprs}
        return entities.lookup(BREACH, "codigo_brecha", **exprs)

    new_df = lookup_breaches(breach_owner="nombre_organizacion").filter("brecha_nueva")
    resolved_df = new_df.join(orgs_df, "breach_owner", "left")
    if entities.count_stored(BREACH):
        stored_df = lookup_breaches(id_organizacion="stored_owner_id").filter(
            "NOT brecha_nueva"
        )
        stored_orgs_df = orgs_df.filter("NOT new_organization")
        resolved_df = resolved_df.unionByName(
            stored_df.join(stored_orgs_df, "id_organizacion", "left")
        )
    return entities.sized_like(BREACH, resolved_df)
