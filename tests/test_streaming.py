"""Tests for streaming jobs with late data, duplicate deliveries, restarts and crashes."""

from datetime import date
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from estate_audit.reports.estate import Estate
from estate_audit.storage import files
from estate_audit.storage.keyed_table import KeyedTable
from estate_audit.streaming import ledger
from estate_audit.streaming.evidence import DailyUsage, EvidenceIngest, FirstUseAlerts
from estate_audit.streaming.rollup import HostAndClusterUsage, UsageByPlacement
from estate_audit.streaming.sessions import CollectionSessions
from estate_audit.streaming.uploads import UploadAudits
from tests.example_estate import EXAMPLE_ESTATE, EXAMPLE_CELLS, build_example_upload
from tests.support import (
    at,
    make_export_table,
    make_exports,
    make_dataframe,
    observed,
    rows,
    measure_shuffle_write_bytes,
    make_upload_record,
    vm,
)


def run_stream_with_records(job, *records):
    """Write records to the job's input directory and run it from its checkpoint until caught up."""
    input_dir = Path(job.folder) / "inbox"
    input_dir.mkdir(exist_ok=True)
    if records:
        pq.write_table(
            make_export_table(job.export, records), input_dir / f"{uuid4()}.parquet"
        )
    job.start(job.read_inbox(str(input_dir))).awaitTermination()


@pytest.fixture
def deliver_with_crash(monkeypatch):
    """Like ``run_stream_with_records``, but crash after the first table commit, then restart."""
    move_into_place = files.move_into_place

    def commit_then_fail(*args):
        move_into_place(*args)
        raise OSError("power cut")

    def crash_and_restart(job, *records):
        expected_failure = pytest.raises(StreamingQueryException, match="power cut")
        with monkeypatch.context() as patch, expected_failure:
            patch.setattr(files, "move_into_place", commit_then_fail)
            run_stream_with_records(job, *records)
        run_stream_with_records(job)

    return crash_and_restart


def record(record_no, collected_at, result="used", database="db", **fields):
    return observed(
        "vm",
        database,
        "Option",
        result,
        record_no=record_no,
        collected_at=collected_at,
        **fields,
    )


def test_ingest_deduplicates_by_record_number_not_content(spark, tmp_path):
    job = EvidenceIngest(spark, str(tmp_path))
    run_stream_with_records(
        job,
        record(1, at(), note="nan"),
        record(1, at(), note="nan"),
        record(2, at(days=300)),
    )
    run_stream_with_records(
        job, record(1, at(), note="nan"), record(3, at(), note="nan"), record(4, None)
    )
    expected = [
        (1, at(), None),
        (2, at(days=300), None),
        (3, at(), None),
        (4, None, None),
    ]
    assert rows(job.result(), "record_no", "collected_at", "note") == expected


def test_batch_reads_only_matching_ledger_partitions(
    spark, tmp_path, deliver_with_crash
):
    job = EvidenceIngest(spark, str(tmp_path), range_width=100)
    run_stream_with_records(job, record(1, at()), record(101, at()))
    [first_partition_file] = tmp_path.glob("ledger/data/0-*/part=0/*.parquet")
    original_bytes = first_partition_file.read_bytes()
    first_partition_file.write_bytes(b"unreadable")
    deliver_with_crash(job, record(101, at()), record(102, at()))
    first_partition_file.write_bytes(original_bytes)
    run_stream_with_records(job, record(1, at()), record(2, at()))
    assert rows(job.result(), "record_no") == [(1,), (2,), (101,), (102,)]


def test_deduplication_does_not_shuffle_unique_records(spark, tmp_path):
    records = [
        (record_no, "".join(uuid4().hex for _ in range(30)))
        for record_no in range(1_000)
    ]
    batch_df = make_dataframe(
        spark, "record_no bigint, note string", records + records[:3]
    )
    deduplicated_df = ledger.DeduplicationLedger(spark, str(tmp_path)).admit(
        0, batch_df
    )
    assert rows(deduplicated_df) == records
    assert (
        0
        < measure_shuffle_write_bytes(deduplicated_df)
        < sum(len(note) for _, note in records) / 20
    )


@pytest.mark.parametrize("broadcast_repeats", [0, 100])
def test_deduplication_result_is_independent_of_broadcast_threshold(
    spark, tmp_path, monkeypatch, broadcast_repeats
):
    def deduplicate(batch_id, *record_numbers):
        batch_df = make_dataframe(spark, "record_no bigint", zip(record_numbers))
        return [
            record_no for (record_no,) in rows(dedup_ledger.admit(batch_id, batch_df))
        ]

    monkeypatch.setattr(ledger, "BROADCAST_REPEATS", broadcast_repeats)
    dedup_ledger = ledger.DeduplicationLedger(spark, str(tmp_path))
    assert deduplicate(0, 1, 1, 2, 3, None) == [1, 2, 3]
    for _ in range(2):
        assert deduplicate(1, 1, 2, 2, 3, 4, 4, 5, None) == [4, 5]


def test_ledger_resumes_from_state_with_only_record_numbers(spark, tmp_path):
    def make_batch(*record_numbers):
        return make_dataframe(spark, "record_no bigint", zip(record_numbers))

    dedup_ledger = ledger.DeduplicationLedger(spark, str(tmp_path))
    columns = {"record_no": "bigint"}
    partition_expr = dedup_ledger.numbers.locality
    KeyedTable(spark, str(tmp_path), ["record_no"], columns, partition_expr).merge(
        0, make_batch(1, 2)
    )
    assert rows(dedup_ledger.admit(0, make_batch(1, 1, 2))) == [(1,), (2,)]
    assert rows(dedup_ledger.admit(1, make_batch(2, 3, 3))) == [(3,)]


def test_daily_usage_counts_late_records_exactly_once(
    spark, tmp_path, deliver_with_crash
):
    job = DailyUsage(spark, str(tmp_path))
    run_stream_with_records(
        job, record(1, at()), record(2, at(days=200)), record(3, None)
    )
    deliver_with_crash(job, record(1, at()), record(4, at(hours=23), "VERIFY"))
    run_stream_with_records(
        job, record(4, at(hours=23), "VERIFY"), record(5, at(), "used ")
    )
    assert rows(job.result(), "day", "records", "used", "verify") == [
        (date(2025, 1, 1), 3, 1, 1),
        (date(2025, 7, 20), 1, 1, 0),
    ]


def test_first_use_alert_is_inserted_once_then_updated(
    spark, tmp_path, deliver_with_crash
):
    job = FirstUseAlerts(spark, str(tmp_path))
    run_stream_with_records(job, record(1, None), record(2, at(days=-9), "historical"))
    deliver_with_crash(job, record(4, at(days=5)), record(5, at(days=5)))
    run_stream_with_records(
        job, record(0, None), record(3, at(days=6)), record(4, at(days=5))
    )
    assert rows(job.result(), "first_used_at", "record_no") == [(at(days=5), 4)]
    assert rows(job.alerts.changes(), "_change", "record_no") == [
        ("insert", 1),
        ("update", 4),
    ]


def test_late_record_merges_two_sessions(spark, tmp_path, deliver_with_crash):
    job = CollectionSessions(spark, str(tmp_path))
    after_gap_time = at(minutes=90, microseconds=1)
    run_stream_with_records(
        job,
        record(1, at()),
        record(2, at(minutes=60), database="other"),
        record(3, after_gap_time),
    )
    assert job.result().count() == 3
    deliver_with_crash(job, record(4, at(minutes=30), database=None), record(1, at()))
    run_stream_with_records(
        job,
        record(5, at(minutes=-1), database="DB"),
        record(4, at(minutes=30), database=None),
    )
    expected = [
        ("vm", at(minutes=-1), at(minutes=60), 4, 2),
        ("vm", after_gap_time, after_gap_time, 1, 1),
    ]
    assert rows(job.result()) == expected


def test_streamed_evidence_never_lowers_symbol_priority(
    spark, tmp_path, deliver_with_crash
):
    job = HostAndClusterUsage(
        spark, str(tmp_path), Estate(make_exports(spark, **EXAMPLE_ESTATE))
    )
    run_stream_with_records(job, *EXAMPLE_ESTATE["usage_evidence"][:4])
    deliver_with_crash(job, *EXAMPLE_ESTATE["usage_evidence"][2:])
    expected_cells = [
        (level, entity, *cell) for level, entity, _, *cell in EXAMPLE_CELLS
    ]
    assert rows(job.result()) == [
        cell for cell in expected_cells if cell[0] in ("host", "cluster")
    ]


def test_usage_tracks_vm_migration_and_ignores_stale_records(
    spark, tmp_path, deliver_with_crash
):
    job = UsageByPlacement(
        spark, str(tmp_path), Estate(make_exports(spark, **EXAMPLE_ESTATE))
    )
    run_stream_with_records(
        job, vm("vm-a", "h1", collected_at=at()), vm("vm-b", "h1"), vm("vm-d", "h1")
    )
    assert rows(job.result()) == [
        ("h1", "partitioning", "+", 2),
        ("h1", "tuning pack", "~", 2),
    ]
    deliver_with_crash(
        job,
        vm("vm-a", "h2", record_no=4, collected_at=at()),
        vm("vm-b", "", record_no=5),
    )
    run_stream_with_records(
        job, vm("vm-a", "h3", record_no=6, collected_at=at(days=-1))
    )
    assert rows(job.result()) == [
        ("h1", "partitioning", "#", 1),
        ("h2", "partitioning", "+", 1),
        ("h2", "tuning pack", "#", 1),
    ]


def test_resent_file_reprocesses_only_affected_upload(
    spark, tmp_path, deliver_with_crash
):
    def get_first_upload_hosts():
        host_cells_df = job.cells.read().filter("upload_id = 1 AND level = 'host'")
        return {entity for (entity,) in rows(host_cells_df, "entity")}

    job = UploadAudits(spark, str(tmp_path))
    # The truncated files are synthetic test data.
    run_stream_with_records(
        job,
        *build_example_upload(1),
        *build_example_upload(2),
        make_upload_record(1, "physical_hosts.json", "[{"),
    )
    assert get_first_upload_hosts() == {"d1", "h1"}

    deliver_with_crash(
        job,
        make_upload_record(
            1, "physical_hosts.json", EXAMPLE_ESTATE["physical_hosts"], file_id=50
        ),
        make_upload_record(1, "usage_evidence.json", "[", file_id=0),
    )
    assert get_first_upload_hosts() == {"h1"}
    assert set(rows(job.cells.changes(1), "upload_id")) == {(1,)}

    run_stream_with_records(
        job, make_upload_record(2, "usage_evidence.json", "[", file_id=51)
    )
    assert rows(job.result()) == [
        (1, 10, 50, True, 5, 4, 2, 2),
        (2, 8, 51, False, 0, 0, 0, 0),
    ]


def test_backfill_is_idempotent(spark, tmp_path):
    records = [record(record_no, at()) for record_no in range(30)]
    evidence_df = spark.createDataFrame(
        make_export_table(EvidenceIngest.export, records)
    )
    for _ in range(2):
        assert EvidenceIngest(spark, str(tmp_path)).backfill(evidence_df).count() == 30
    assert len(list((tmp_path / "checkpoint" / "commits").glob("[0-9]*"))) == 3


def test_backlog_is_split_into_micro_batches_and_session_config_is_unchanged(
    spark, tmp_path
):
    (tmp_path / "inbox").mkdir()
    for record_no in range(2):
        input_table = make_export_table(DailyUsage.export, [record(record_no, at())])
        pq.write_table(input_table, tmp_path / "inbox" / f"{record_no}.parquet")
    job = DailyUsage(spark, str(tmp_path))
    original_conf = spark.conf.getAll
    query = job.start(job.read_inbox(f"{tmp_path}/inbox", maxBytesPerTrigger=1))
    query.awaitTermination()
    assert [progress.stateOperators for progress in query.recentProgress] == [[], []]
    assert rows(job.result(), "records") == [(2,)]
    assert spark.conf.getAll == original_conf
