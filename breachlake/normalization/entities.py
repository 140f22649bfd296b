"""Assign surrogate ids to the catalog values and entities in a delivery."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from breachlake.functions.expressions import aliased_columns
from breachlake.functions.forms import label_to_level
from breachlake.model import Model
from breachlake.normalization.variants import get_first_attributes
from breachlake.operators.frames import union_all
from breachlake.operators.joins import get_broadcast_threshold, is_broadcastable
from breachlake.operators.numbering import assign_positions
from breachlake.schema import KEYED_TABLES, LEVEL_CATALOGS, Table
from breachlake.scratch import Scratch
from breachlake.session import run_concurrently

# Names in valid rows have at most 100 characters, so lookup size can be estimated from row count.
_BYTES_PER_LOOKUP_ROW = 128
_BYTES_PER_ID = 8


class ResolvedEntities:
    """The natural keys in a sheet's valid rows, each with its id and its first row's attributes.

    Keys already in ``model`` keep their ids. New keys get consecutive ids after their table's
    maximum id, in key order (level order for labels). All tables are resolved together, in one pass
    over the sheet and one over the stored keys.
    """

    def __init__(
        self,
        valid_df: DataFrame,
        model: Model | None,
        scratch: Scratch,
        tables: Sequence[Table] = KEYED_TABLES,
    ):
        keys_df = _with_stored_ids(
            get_first_attributes(valid_df, tables), valid_df, model, tables
        )
        label_tables = ", ".join(f"'{table.name}'" for table in LEVEL_CATALOGS)
        order_by = [
            expr(f"if(tabla IN ({label_tables}), {label_to_level('llave')}, 0)"),
            "llave",
        ]
        positions, max_ids = run_concurrently(
            scratch.spark,
            [
                lambda: assign_positions(
                    keys_df, ["tabla", "nueva"], order_by, scratch
                ),
                lambda: model.highest_ids(tables) if model else {},
            ],
        )
        offset_cases = " ".join(
            f"WHEN '{name}' THEN {max_ids.get(name, 0) - positions.starts.get((name, True), 0)}"
            for name in (table.name for table in tables)
        )
        self._rows = positions.rows.selectExpr(
            "*",
            f"coalesce(stored_id, ordinal + 1 + CASE tabla {offset_cases} END) AS id",
        )
        self._sizes = positions.sizes
        self._broadcast_limit = get_broadcast_threshold(scratch.spark)

    def count_new(self, table: Table) -> int:
        return self._sizes[table.name, True]

    def count_stored(self, table: Table) -> int:
        return self._sizes[table.name, False]

    def prefilter(self, stored_df: DataFrame, table: Table) -> DataFrame:
        """Filter to the ids of ``table`` that the sheet references, if they can be broadcast."""
        if self.count_stored(table) * _BYTES_PER_ID > self._broadcast_limit:
            return stored_df
        ids_df = (
            self._rows.filter(f"tabla = '{table.name}' AND NOT nueva")
            .select("id")
            .toDF(table.id)
        )
        return stored_df.join(ids_df.hint("broadcast"), table.id, "semi")

    def lookup(self, table: Table, key: str, **exprs: str) -> DataFrame:
        """Return a lookup for ``table`` with its natural key aliased to the join key ``key``.

        ``exprs`` are SQL expressions over ``id``, ``nueva``, ``stored_owner_id`` and the
        first row's sheet columns.
        """
        columns = aliased_columns(**{key: "llave"}, **exprs)
        return self.sized_like(
            table, self._rows.filter(f"tabla = '{table.name}'").select(*columns)
        )

    def sized_like(self, table: Table, df: DataFrame) -> DataFrame:
        """Add a broadcast hint to ``df`` (one row per key of ``table``) if it is small enough."""
        key_count = self.count_new(table) + self.count_stored(table)
        can_broadcast = key_count * _BYTES_PER_LOOKUP_ROW <= self._broadcast_limit
        return df.hint("broadcast") if can_broadcast else df

    def new_rows(self, table: Table) -> DataFrame:
        """Return the rows to insert into ``table``, with parent names resolved to foreign keys."""
        df = self._rows.filter(f"tabla = '{table.name}' AND nueva")
        exprs = {table.id: "id", table.natural_key: "llave"}
        if table.level:
            exprs[table.level] = label_to_level("llave")
        for field in table.attributes:
            if parent := table.parent_of(field):
                parent_df = self.lookup(parent, field.source, **{field.name: "id"})
                df = df.join(parent_df, field.source)
            exprs[field.name] = field.name if parent else field.source
        return df.select(*aliased_columns(**exprs))


def build_table(
    valid_df: DataFrame, table: Table, model: Model | None = None
) -> DataFrame:
    """Return the rows that a sheet adds to one table, resolving only that table and its parents."""
    tables = [*(foreign_key.parent for foreign_key in table.foreign_keys), table]
    return ResolvedEntities(
        valid_df, model, Scratch(valid_df.sparkSession), tables
    ).new_rows(table)


def build_catalogs(valid_df: DataFrame, catalogs: Sequence[Table]) -> DataFrame:
    """Build and union catalogs with a common schema: ``catalogo``, ``id``, ``nombre``, ``nivel``."""
    entities = ResolvedEntities(
        valid_df, None, Scratch(valid_df.sparkSession), catalogs
    )
    return union_all(
        entities.new_rows(table)
        .toDF(*(column.removesuffix(f"_{table.name}") for column in table.columns))
        .selectExpr(f"'{table.name}' AS catalogo", "*")
        for table in catalogs
    )


def get_stored_keys(model: Model, tables: Sequence[Table]) -> DataFrame:
    """Union the stored natural keys as ``tabla``, ``llave``, ``id`` and ``id_organizacion``."""
    return union_all(
        model[table].selectExpr(
            f"'{table.name}' AS tabla",
            f"{table.natural_key} AS llave",
            f"{table.id} AS id",
            (
                "id_organizacion"
                if "id_organizacion" in table.columns
                else "CAST(NULL AS bigint) AS id_organizacion"
            ),
        )
        for table in tables
    )


def _with_stored_ids(
    incoming_df: DataFrame,
    valid_df: DataFrame,
    model: Model | None,
    tables: Sequence[Table],
) -> DataFrame:
    if model is None:
        return incoming_df.selectExpr(
            "*",
            "CAST(NULL AS bigint) AS stored_id",
            "CAST(NULL AS bigint) AS stored_owner_id",
            "true AS nueva",
        )
    join_keys = ["tabla", "llave"]
    stored_df = get_stored_keys(model, tables)
    if is_broadcastable(valid_df) and not is_broadcastable(stored_df):
        # Broadcast a small delivery's keys to avoid shuffling the full set of stored keys.
        stored_df = stored_df.join(
            incoming_df.select(*join_keys).hint("broadcast"), join_keys, "semi"
        )
    # Files do not enforce unique natural keys, so deduplicate by keeping the lowest id.
    stored_df = stored_df.groupBy(*join_keys).agg(
        *aliased_columns(
            stored_id="min(id)", stored_owner_id="min_by(id_organizacion, id)"
        )
    )
    return incoming_df.join(stored_df, join_keys, "left").selectExpr(
        "*", "stored_id IS NULL AS nueva"
    )
