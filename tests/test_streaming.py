"""Streaming tests for incremental results, late data and replays. All data is synthetic."""

from datetime import date

import pytest

from breachlake import Model, TableStore, sheet
from breachlake.loading.loads import QUARANTINE, QUARANTINE_SCHEMA, get_model_row_counts
from breachlake.operators.frames import create_literal_df
from breachlake.schema import EXPOSURE
from breachlake.session import overridden
from breachlake.streaming import alerts, ingest, monitors, replay, waves
from breachlake.streaming.replay import stream_table
from breachlake.streaming.sinks import create_store_writer
from tests.samples import (
    make_breach,
    csv_line,
    make_exposure,
    make_sheet_rows,
    make_sheet_values,
    make_user,
)
from tests.support import rows_of


class StreamHarness:
    """Wraps a streaming job's landing folder, input stream and output table store."""

    def __init__(self, spark, root, schema):
        self.spark, self.schema = spark, schema
        self.landing = root / "landing"
        self.output = str(root / "output")
        self.landing.mkdir()
        self.stream = stream_table(spark, str(self.landing), schema)

    def deliver(self, job, rows):
        create_literal_df(self.spark, self.schema, rows).write.mode("append").parquet(
            str(self.landing)
        )
        run_available_now(job)

    def table(self, name, schema):
        return sorted(rows_of(TableStore(self.spark, self.output).read(name, schema)))

    def waves(self):
        return sorted(
            rows_of(waves.read_current_waves(TableStore(self.spark, self.output)))
        )


def run_available_now(job):
    job.trigger(availableNow=True).start().awaitTermination()


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with overridden(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def exposures(spark, tmp_path):
    return StreamHarness(spark, tmp_path, EXPOSURE.ddl)


@pytest.fixture
def sheets(spark, tmp_path):
    return StreamHarness(spark, tmp_path, sheet.SCHEMA)


def make_notified_exposure(day, user_id=1):
    return make_exposure(1, user_id, notified=date(2026, 3, day))


def test_late_row_merges_two_waves_across_dst_transition(spark, exposures):
    with overridden(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        job = waves.track_notification_waves(exposures.stream, 7, exposures.output)
        exposures.deliver(
            job,
            [
                make_notified_exposure(1),
                make_notified_exposure(15),
                make_notified_exposure(23),
                make_exposure(1, 1, notified=None),
            ],
        )
        assert len(exposures.waves()) == 3
        exposures.deliver(job, [make_notified_exposure(8), make_notified_exposure(8)])
    assert exposures.waves() == [
        (1, date(2026, 3, 1), date(2026, 3, 15), 4),
        (1, date(2026, 3, 23), date(2026, 3, 23), 1),
    ]


@pytest.mark.parametrize("published", [False, True])
def test_output_is_exactly_once_with_crash_before_or_after_publish(
    exposures, model_of, monkeypatch, published
):
    job = monitors.track_weekly_notifications(
        exposures.stream, model_of(), exposures.output
    )
    original_publish = TableStore.publish

    def failing_publish(*args, **kwargs):
        if published:
            original_publish(*args, **kwargs)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(TableStore, "publish", failing_publish)
        exposures.deliver(
            job,
            [
                make_notified_exposure(8),
                make_notified_exposure(8),
                make_notified_exposure(9),
            ],
        )
    exposures.deliver(
        job, [make_notified_exposure(8), make_notified_exposure(2, user_id=2)]
    )

    assert exposures.table(
        monitors.WEEKLY_NOTIFICATIONS_TABLE, monitors.WEEKLY_NOTIFICATIONS_SCHEMA
    ) == [
        (date(2026, 3, 2), 4, 4, 2),
        (date(2026, 3, 9), 4, 1, 1),
    ]


def test_exposures_are_emitted_on_first_arrival_and_deduplicated(sheets):
    job = ingest.emit_distinct_exposures(sheets.stream, sheets.output)
    output_table = (ingest.DISTINCT_EXPOSURES_TABLE, ingest.DISTINCT_EXPOSURES_SCHEMA)

    sheets.deliver(job, make_sheet_rows([make_sheet_values(1, 1)] * 2))
    assert sheets.table(*output_table) == [("BR-00001", "US-000001", "Huella")]

    redelivered = make_sheet_values(1, 1, fecha_notificacion_usuario="1999-01-01")
    sheets.deliver(job, make_sheet_rows([redelivered, make_sheet_values(1, 2)]))
    assert [row[1] for row in sheets.table(*output_table)] == ["US-000001", "US-000002"]


def test_alert_excludes_incoming_breach_from_history_and_fires_once(sheets, model_of):
    model = model_of(
        brecha_seguridad=[
            make_breach(1, date(2025, 1, 1)),
            make_breach(2, date(2026, 1, 1)),
        ],
        usuario=[make_user(1), make_user(2)],
        brecha_usuario_tipo_dato=[
            make_exposure(1, 1),
            make_exposure(2, 1),
            make_exposure(2, 2),
        ],
    )
    job = alerts.raise_repeat_victim_alerts(sheets.stream, model, sheets.output)
    sheets.deliver(
        job, make_sheet_rows([make_sheet_values(2, 1), make_sheet_values(2, 2)])
    )
    sheets.deliver(
        job, make_sheet_rows([make_sheet_values(2, 1), make_sheet_values(3, 1)])
    )
    assert sheets.table(alerts.ALERTS_TABLE, alerts.ALERTS_SCHEMA) == [
        ("US-000001", "BR-00002", 1, date(2025, 1, 1)),
        ("US-000001", "BR-00003", 2, date(2026, 1, 1)),
    ]


def test_merge_is_idempotent_for_redelivered_batch(spark, sheets):
    job = ingest.merge_into_model(sheets.stream, sheets.output)
    for _ in range(2):
        sheets.deliver(
            job, make_sheet_rows([make_sheet_values(1, 1), make_sheet_values(1, 2)])
        )
    store = TableStore(spark, sheets.output)
    assert get_model_row_counts(store) == [1, 1, 2, 2]
    assert Model.from_store(store).exposures.count() == 2


def test_csv_lines_are_staged_or_quarantined_on_arrival(spark, sheets):
    job = ingest.ingest_batch_files(spark, str(sheets.landing), sheets.output)
    line = csv_line(make_sheet_values())
    for name, lines in {
        "b.csv": [sheet.HEADER, "", line],
        "a.csv": [line, line],
    }.items():
        (sheets.landing / name).write_text("\n".join(lines), encoding="utf-8-sig")
        run_available_now(job)

    (staged_row,) = sheets.table(ingest.STAGED_ROWS_TABLE, ingest.STAGED_ROWS_SCHEMA)
    assert [str(value) for value in staged_row] == ["b.csv", "3", *make_sheet_values()]
    quarantine_df = TableStore(spark, sheets.output).read(QUARANTINE, QUARANTINE_SCHEMA)
    assert sorted(rows_of(quarantine_df.select("archivo", "num_linea", "motivo"))) == [
        ("a.csv", 2, "encabezado"),
        ("b.csv", 2, "mal_formada"),
    ]


def test_micro_batch_rewrites_waves_only_for_affected_breaches(
    spark, exposures, monkeypatch
):
    monkeypatch.setattr(waves, "MAX_LOG_PARTS", 2)
    job = waves.track_notification_waves(exposures.stream, 7, exposures.output)
    for rows in (
        [make_exposure(breach_id, 1) for breach_id in range(1, 30)],
        [make_notified_exposure(1)],
        [make_notified_exposure(5)],
    ):
        exposures.deliver(job, rows)
    snapshot = TableStore(spark, exposures.output).snapshot
    assert [part.rows for part in snapshot.parts] == [30, 2]
    assert len(snapshot.finished) == 1
    assert exposures.waves()[0] == (1, date(2026, 3, 1), date(2026, 3, 5), 2)
    assert len(exposures.waves()) == 30


def test_replay_preserves_order_across_micro_batches_and_rejects_folder_reuse(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(replay, "BYTES_PER_PARTITION", 1)
    folder = replay.resolve_replay_folder(spark, str(tmp_path), "ordered")
    batches = []

    def capture_batch(store, batch_df, label):
        batches.append(sorted(row.id for row in batch_df.collect()))

    df = spark.range(99, -1, -1, numPartitions=3)
    with overridden(spark, {"spark.sql.files.maxRecordsPerFile": "20"}):
        replay.replay_rows(
            df,
            lambda stream_df: create_store_writer(
                stream_df, folder, "append", capture_batch
            ),
            2,
            order="id",
        )
    assert len(batches) > 4 and sum(batches, []) == list(range(100))
    with pytest.raises(FileExistsError):
        replay.resolve_replay_folder(spark, folder, "ordered")


def test_watch_folder_loads_each_file_once(spark, sheets):
    for file_number in (1, 2):
        lines = [sheet.HEADER, csv_line(make_sheet_values(1, file_number))]
        (sheets.landing / f"{file_number}.csv").write_text(
            "\n".join(lines), encoding="utf-8"
        )
        counts_df = ingest.watch_folder(
            spark, str(sheets.landing), sheets.output, once=True
        )
        assert dict(counts_df.collect())[EXPOSURE.name] == file_number
    assert sheets.table(QUARANTINE, QUARANTINE_SCHEMA) == []
