"""Tests that streaming jobs match batch results regardless of arrival order, batching or crashes."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from tests.support.brute_force import WorkbookModel
from tests.support.tables import arrow_table, row_multiset, day, read_rows, run_sql
from tieout.queries.statements import build_statement
from tieout.sources.tables import ExtractTables, read_groups
from tieout.streaming.base import BatchTable, read_table_stream
from tieout.streaming.findings import OpenFindings
from tieout.streaming.intake import WorkbookIngest
from tieout.streaming.links import LinkIngest
from tieout.streaming.master import MasterSurvivorship
from tieout.streaming.settling import FileStabilityTracker


class LandingZone:
    """Landing directory for one input table, streamed at one file per micro-batch."""

    def __init__(self, spark, folder, table):
        self._folder = folder / f"{table}.parquet"
        self._table = table
        self._folder.mkdir(parents=True)
        self.stream = read_table_stream(spark, folder, table, files_per_batch=1)

    def deliver(self, rows):
        file_index = len(list(self._folder.iterdir()))
        pq.write_table(
            arrow_table(self._table, rows), self._folder / f"{file_index}.parquet"
        )


@pytest.fixture
def feed(spark, odd_dir, tmp_path, monkeypatch):
    """Stream a table in random order as four micro-batches. The second crashes after its first write."""

    def run_stream(table, job_factory):
        rows = read_rows(odd_dir, table)
        random.Random(0).shuffle(rows)
        landing = LandingZone(spark, tmp_path / "landing", table)
        output_dir = tmp_path / "output"
        landing.deliver(rows[0::4])
        job_factory(output_dir).catch_up(landing.stream)

        def add_and_crash(*args, original_add=BatchTable.add):
            original_add(*args)
            raise InterruptedError("crashed on purpose")

        landing.deliver(rows[1::4])
        with monkeypatch.context() as patch:
            patch.setattr(BatchTable, "add", add_and_crash)
            with pytest.raises(StreamingQueryException, match="crashed on purpose"):
                job_factory(output_dir).catch_up(landing.stream)

        landing.deliver(rows[2::4])
        landing.deliver(rows[3::4])
        job = job_factory(output_dir)
        job.catch_up(landing.stream)
        return job

    return run_stream


@pytest.fixture
def stated(odd_dir):
    return lambda name: run_sql(build_statement(name), odd_dir)


def test_link_ingest(spark, feed, stated):
    job = feed("partner_links", lambda output_dir: LinkIngest(spark, output_dir))
    assert row_multiset(job.result()) == row_multiset(stated("stream_link_ingest"))
    rejects = row_multiset(stated("link_rejects").drop_columns("rows_read"))
    assert row_multiset(job.dropped_rows()) == row_multiset(
        row for row in rejects if row[-1] > 0
    )


def test_master_survivorship(spark, feed, stated):
    job = feed("master_rows", lambda output_dir: MasterSurvivorship(spark, output_dir))
    assert row_multiset(job.result()) == row_multiset(stated("master_survivorship"))


def test_open_findings(spark, odd_dir, feed, stated):
    job = feed(
        "partner_links",
        lambda output_dir: OpenFindings(ExtractTables(spark, odd_dir), output_dir),
    )
    assert row_multiset(job.result()) == row_multiset(stated("stream_open_findings"))


def test_file_stability_tracker(spark, feed, stated):
    job = feed("file_stats", lambda output_dir: FileStabilityTracker(spark, output_dir))
    assert row_multiset(job.result()) == row_multiset(stated("stream_file_settling"))


def test_workbook_ingest(spark, odd_dir, feed):
    groups = read_groups(spark, odd_dir)
    job = feed(
        "workbooks", lambda output_dir: WorkbookIngest(spark, output_dir, groups)
    )
    model = WorkbookModel(odd_dir)
    extract_ids = {row[0] for row in model.workbook_audit}
    scan_rows = [row for row in model.workbook_scan if row[0] in extract_ids]
    assert row_multiset(job.result()) == row_multiset(model.stream_workbook_intake)
    assert row_multiset(job.decoded_rows()) == row_multiset(
        row[:3] for row in scan_rows if row[3]
    )
    assert row_multiset(job.set_aside().select("file_id")) == row_multiset(
        row[:1] for row in scan_rows if not row[3]
    )


def test_finding_is_retracted_when_missing_link_arrives(spark, golden_dir, tmp_path):
    landing = LandingZone(spark, tmp_path / "landing", "partner_links")
    job = OpenFindings(ExtractTables(spark, golden_dir), tmp_path / "output")
    link = {"folder": "3801", "kunnr": "102", "ktonr": "100", "modified_at": day(1)}

    def ingest_and_get_verdicts(*roles):
        if roles:
            landing.deliver(link | {"link_role": role} for role in roles)
        findings = job.catch_up(landing.stream).filter("customer = '102'")
        return [row.verdict for row in findings.collect()]

    assert ingest_and_get_verdicts() == ["tax_mismatch"]
    assert ingest_and_get_verdicts("BP", "PY") == ["role_mismatch"]
    assert ingest_and_get_verdicts("ZY", "BP") == []


def test_stream_reads_input_partitioned_by_folder(spark, odd_dir, stated, tmp_path):
    link_rows = ExtractTables(spark, odd_dir).link_rows
    link_rows.write.partitionBy("folder").parquet(f"{tmp_path}/partner_links.parquet")
    stream = read_table_stream(spark, tmp_path, "partner_links", files_per_batch=5)
    links = LinkIngest(spark, tmp_path / "output").catch_up(stream)
    assert row_multiset(links) == row_multiset(stated("stream_link_ingest"))


def test_batch_table_writes_idempotently_and_merges_batches(spark, tmp_path):
    def sum_ids(df):
        return df.agg(F.sum("id").alias("id"))

    table = BatchTable(spark, tmp_path, "id bigint", sum_ids)
    for batch_id in (0, 1, 1, 2, 2, 3, 4, 5, 6):
        table.add(batch_id, spark.range(10**batch_id, 10**batch_id + 1))
        assert row_multiset(table.added_by(batch_id)) == row_multiset([(10**batch_id,)])
    assert row_multiset(table.read()) == row_multiset([(1_111_111,)])
    raw_df = spark.read.parquet(str(tmp_path)).select("batch_id", "id")
    assert row_multiset(raw_df) == row_multiset(
        (batch_id, 10**batch_id) for batch_id in range(7)
    )


def test_interrupted_batch_is_replayed_without_duplicates(spark, tmp_path):
    table = BatchTable(spark, tmp_path, "id bigint")
    for batch_id in range(2):
        table.add(batch_id, spark.range(batch_id, batch_id + 1))
    with pytest.raises(Exception, match="crashed on purpose"):
        table.add(2, spark.range(1).filter(raise_error("crashed on purpose").isNull()))
    # Simulate a killed write that left partial output behind.
    (attempt_dir := tmp_path / "batch_id=2/attempt=killed").mkdir(parents=True)
    pq.write_table(spark.range(2, 3).toArrow(), attempt_dir / "part-0.parquet")
    assert row_multiset(table.read()) == row_multiset(spark.range(2))

    restarted = BatchTable(spark, tmp_path, "id bigint")
    restarted.add(2, spark.range(2, 3))
    assert row_multiset(restarted.read()) == row_multiset(spark.range(3))
    assert row_multiset(restarted.added_by(2)) == row_multiset([(2,)])
