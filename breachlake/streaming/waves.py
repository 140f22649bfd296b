"""Incrementally maintain each breach's notification waves as exposures arrive in any order.

Waves are stored as a versioned log. Each micro-batch appends all waves of the affected breaches
with a higher ``version``, so its cost scales with the batch size rather than the table size.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from breachlake.functions.expressions import aliased_columns
from breachlake.operators.joins import prefilter_by_hash, filter_by_key_ranges
from breachlake.scratch import Scratch
from breachlake.sources.store import TableStore
from breachlake.streaming.sinks import create_store_writer

WAVES_TABLE = "oleadas"
WAVES_SCHEMA = (
    "id_brecha_seguridad bigint, inicio date, fin date, filas bigint, version bigint"
)

# Compact the log, dropping superseded rows, once it reaches this many parts.
MAX_LOG_PARTS = 64

_BREACH_ID = "id_brecha_seguridad"
_NOTIFICATION_DATE = "fecha_notificacion_usuario"


def track_notification_waves(
    exposures: DataFrame, gap_days: int, folder: str
) -> DataStreamWriter:
    """Return a writer that sessionizes each breach's notification dates into waves.

    Consecutive dates in a wave are at most ``gap_days`` apart, and a late row may merge two waves.
    Rows are pre-aggregated by day before the shuffle, so large breaches do not cause skew.
    Read the result with ``read_current_waves``.
    """

    def publish(store: TableStore, batch_df: DataFrame, label: str) -> None:
        version_expr = f"{store.snapshot.version}L AS version"
        if len(store.snapshot.parts_of(WAVES_TABLE)) >= MAX_LOG_PARTS:
            store.replace(
                {
                    WAVES_TABLE: read_current_waves(store).selectExpr(
                        "*", "-1L AS version"
                    )
                }
            )
        with Scratch(store.spark) as scratch:
            grouped = batch_df.groupBy(
                _BREACH_ID,
                *aliased_columns(inicio=_NOTIFICATION_DATE, fin=_NOTIFICATION_DATE),
            )
            daily_counts_df = scratch.materialize(
                grouped.agg(*aliased_columns(filas="count(*)"))
            )
            log_df = filter_by_key_ranges(
                store.read(WAVES_TABLE, WAVES_SCHEMA), daily_counts_df, _BREACH_ID
            )
            affected_df = prefilter_by_hash(log_df, daily_counts_df, [_BREACH_ID]).join(
                daily_counts_df, _BREACH_ID, "semi"
            )
            waves_df = _merge_date_spans(
                _select_latest_version(affected_df).unionByName(daily_counts_df),
                gap_days,
            )
            store.append(
                {
                    WAVES_TABLE: waves_df.selectExpr("*", version_expr).orderBy(
                        _BREACH_ID
                    )
                },
                label,
            )

    return create_store_writer(
        exposures.filter(f"{_NOTIFICATION_DATE} IS NOT NULL"), folder, "append", publish
    )


def read_current_waves(store: TableStore) -> DataFrame:
    """Return each wave's breach ID, date range (``inicio``, ``fin``) and row count (``filas``)."""
    return _select_latest_version(store.read(WAVES_TABLE, WAVES_SCHEMA))


def _select_latest_version(log_df: DataFrame) -> DataFrame:
    with_max_version_df = log_df.selectExpr(
        "*", f"max(version) OVER (PARTITION BY {_BREACH_ID}) AS newest"
    )
    return with_max_version_df.filter("version = newest").drop("version", "newest")


def _merge_date_spans(spans_df: DataFrame, gap_days: int) -> DataFrame:
    """Merge each breach's spans up to ``gap_days`` apart; windows hold at most two rows per day."""
    window_spec = f"PARTITION BY {_BREACH_ID} ORDER BY inicio, fin"
    previous_max_end = f"max(fin) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        spans_df.selectExpr(
            "*", f"datediff(inicio, {previous_max_end}) > {gap_days} AS follows_gap"
        )
        .selectExpr("*", f"count_if(follows_gap) OVER ({window_spec}) AS wave")
        .groupBy(_BREACH_ID, "wave")
        .agg(*aliased_columns(inicio="min(inicio)", fin="max(fin)", filas="sum(filas)"))
        .drop("wave")
    )
