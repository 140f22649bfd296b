"""DataFrame access to the model's ten tables."""

from collections.abc import Callable, Mapping, Sequence
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

from breachlake import schema
from breachlake.functions.expressions import in_year_ending, aliased_columns
from breachlake.operators.frames import create_literal_df, union_all
from breachlake.operators.joins import estimate_size_bytes, is_broadcastable
from breachlake.operators.skew import (
    repartition_unless_skewed,
    skew_aware_join,
    detect_hot_keys,
    estimate_task_count,
)
from breachlake.schema import Table
from breachlake.sources.store import Snapshot, TableStore
from breachlake.sources.tables import read_table

CATALOG_BROADCAST_BYTES = 1024 * 1024


class Model:
    """The model's tables, each loaded lazily on first use.

    ``model[table]`` returns a table without join hints. The six lookup table properties are
    intended for joins; see ``for_join``.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[Table], DataFrame],
        snapshot: Snapshot = Snapshot(),
    ):
        self.spark = spark
        self._open_table = cache(open_table)
        self._snapshot = snapshot

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Model":
        """Read the model from a store at ``folder``, or else from ``<folder>/<table>.parquet``."""
        store = TableStore(spark, folder)
        if store.snapshot.version:
            return cls.from_store(store)
        return cls(
            spark, lambda table: read_table(spark, folder, table.name, table.ddl)
        )

    @classmethod
    def from_store(cls, store: TableStore, since: Snapshot | None = None) -> "Model":
        """Read the store's current snapshot, or only the rows added ``since`` an earlier one."""
        snapshot = store.snapshot.since(since) if since else store.snapshot
        return cls.from_snapshot(store.spark, snapshot)

    @classmethod
    def from_snapshot(cls, spark: SparkSession, snapshot: Snapshot) -> "Model":
        """Read the model from a snapshot's table parts, whether or not they are published."""

        def open_table(table: Table) -> DataFrame:
            physical_table = (
                schema.DATED_EXPOSURE if table is schema.EXPOSURE else table
            )
            return snapshot.read(spark, table.name, physical_table.ddl)

        return cls(spark, open_table, snapshot)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "Model":
        """Read the model from the tables registered in ``database``."""
        return cls(
            spark,
            lambda t: spark.table(f"{database}.{t.name}").drop(schema.PART_COLUMN),
        )

    def replacing(self, overrides: Mapping[Table, DataFrame]) -> "Model":
        """Return a copy of the model with the given tables replaced."""
        replaced_names = {table.name for table in overrides}
        remaining_snapshot = Snapshot(
            parts=[
                part
                for part in self._snapshot.parts
                if part.table not in replaced_names
            ]
        )
        return Model(
            self.spark,
            lambda t: overrides[t] if t in overrides else self._open_table(t),
            remaining_snapshot,
        )

    def pruned_to_year_ending(self, end_date_sql: str) -> "Model":
        """Return the model with exposures pruned to the year ending on ``end_date_sql``.

        Exposures with no detection date stored in their files are kept.
        """
        date_column = schema.DETECTION_DATE_COPY_COLUMN
        pruned_df = self.dated_exposures.filter(
            f"{date_column} IS NULL OR {in_year_ending(date_column, end_date_sql)}"
        )
        return self.replacing({schema.EXPOSURE: pruned_df})

    @property
    def has_breach_order(self) -> bool:
        """Whether the store keeps a secondary copy of its exposures, clustered by breach."""
        return any(part.twin for part in self._snapshot.parts_of(schema.EXPOSURE.name))

    @property
    def dated_exposures(self) -> DataFrame:
        """The exposures with any stored detection date, preferring the copy clustered by breach."""
        table = schema.DATED_EXPOSURE
        date_column = schema.DETECTION_DATE_COPY_COLUMN
        if self.has_breach_order:
            return self._snapshot.read(self.spark, table.name, table.ddl, twins=True)
        df = self._open_table(schema.EXPOSURE)
        return (
            df
            if date_column in df.columns
            else df.selectExpr("*", f"date(NULL) AS {date_column}")
        )

    def highest_ids(self, tables: Sequence[Table]) -> dict[str, int]:
        """Return each non-empty table's max id, scanning only if the snapshot metadata lacks it."""
        known_max_ids = self._snapshot.highest_ids()
        id_dfs = [
            self[table].selectExpr(f"'{table.name}' AS tabla", f"{table.id} AS id")
            for table in tables
            if table.name not in known_max_ids
        ]
        return known_max_ids | dict(
            union_all(id_dfs).groupBy("tabla").max("id").collect() if id_dfs else []
        )

    def __getitem__(self, table: Table) -> DataFrame:
        df = self._open_table(table)
        return (
            df.drop(schema.DETECTION_DATE_COPY_COLUMN)
            if table is schema.EXPOSURE
            else df
        )

    def for_join(self, table: Table) -> DataFrame:
        """Return the table, with a broadcast hint if it is a lookup table within the size limit.

        Shuffling on a lookup table's low-cardinality key would leave most tasks idle.
        """
        df = self[table]
        should_broadcast = (
            table in schema.CATALOGS
            and estimate_size_bytes(df) <= CATALOG_BROADCAST_BYTES
        )
        return df.hint("broadcast") if should_broadcast else df

    @property
    def sectors(self) -> DataFrame:
        return self.for_join(schema.SECTOR)

    @property
    def countries(self) -> DataFrame:
        return self.for_join(schema.COUNTRY)

    @property
    def vectors(self) -> DataFrame:
        return self.for_join(schema.VECTOR)

    @property
    def severities(self) -> DataFrame:
        return self.for_join(schema.SEVERITY)

    @property
    def categories(self) -> DataFrame:
        return self.for_join(schema.CATEGORY)

    @property
    def data_types(self) -> DataFrame:
        return self.for_join(schema.DATA_TYPE)

    @property
    def organizations(self) -> DataFrame:
        return self[schema.ORGANIZATION]

    @property
    def breaches(self) -> DataFrame:
        return self[schema.BREACH]

    @property
    def users(self) -> DataFrame:
        return self[schema.USER]

    @property
    def exposures(self) -> DataFrame:
        return self[schema.EXPOSURE]

    @property
    def victims(self) -> DataFrame:
        """The distinct (breach id, user id) pairs in the exposures."""
        return self.exposures.select("id_brecha_seguridad", "id_usuario").distinct()

    @cached_property
    def hot_users(self) -> list[int]:
        """The ids of users with too many exposures for one task (hot keys); usually empty."""
        return detect_hot_keys(self.exposures, "id_usuario")

    @cached_property
    def exposure_tasks(self) -> int | None:
        """The number of tasks needed to shuffle all exposures; see ``estimate_task_count``."""
        return estimate_task_count(self.exposures)

    def by_user(self, exposures: DataFrame) -> DataFrame:
        """Repartition ``exposures`` by user unless skewed, keeping task size bounded."""
        return repartition_unless_skewed(
            exposures, "id_usuario", self.hot_users, self.exposure_tasks
        )

    def with_parent(
        self, exposures: DataFrame, parent: DataFrame, join_key: str, how: str = "inner"
    ) -> DataFrame:
        """Join ``parent`` to ``exposures`` on a foreign key, keeping task size bounded.

        Skewed breach or organization keys are salted by user id. If user ids are also skewed,
        splitting the partitions is left to Spark.
        """
        if is_broadcastable(parent) or not self.exposure_tasks or self.hot_users:
            return exposures.join(parent, join_key, how)
        hot_keys = (
            []
            if join_key == "id_usuario"
            else detect_hot_keys(self.exposures, join_key)
        )
        return skew_aware_join(
            exposures,
            parent,
            join_key,
            how,
            hot_keys,
            "id_usuario",
            self.exposure_tasks,
        )

    def row_counts(self, tables: Sequence[Table] = schema.TABLES) -> DataFrame:
        """Count rows (``registros``) per table (``tabla``) in one stage that reads no columns."""
        marker_dfs = [
            self[t].selectExpr(f"'{t.name}' AS tabla", "1 AS marker") for t in tables
        ]
        table_names_df = create_literal_df(
            self.spark, "tabla string", [(t.name,) for t in tables]
        )
        return (
            union_all([*marker_dfs, table_names_df])
            .groupBy("tabla")
            .agg(*aliased_columns(registros="count(marker)"))
        )

    def with_sensitivity(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join data type and sensitivity category to ``df``; ``"left"`` keeps unmatched rows."""
        with_data_types = df.join(self.data_types, "id_tipo_dato_expuesto", how)
        return with_data_types.join(self.categories, "id_categoria_sensibilidad", how)
