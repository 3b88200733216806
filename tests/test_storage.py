"""Tests for commit logs, scratch tables and notices."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from tests.support.tables import row_multiset
from tieout import notices
from tieout.session import run_concurrently
from tieout.storage.commits import (
    INCREMENTAL_COMMIT,
    FULL_COMMIT,
    CommitLog,
    PartitionedCommitLog,
    table_path,
)
from tieout.storage.scratch import materialize, scratch_space, get_shared_folder


def save(log, kind, row_id):
    with log.write(kind) as path:
        log.spark.range(row_id, row_id + 1).write.parquet(path)
    return Path(path)


def content(log):
    return sorted(row.id for row in log.read("id bigint").collect())


def test_full_commit_overwrites_and_incremental_commit_appends(spark, tmp_path):
    log = CommitLog(spark, tmp_path)
    assert content(log) == []
    for row_id, kind in enumerate(
        [INCREMENTAL_COMMIT, INCREMENTAL_COMMIT, FULL_COMMIT, INCREMENTAL_COMMIT]
    ):
        save(log, kind, row_id)
    assert content(log) == [2, 3]


def test_failed_write_is_never_visible_and_is_cleaned_up(spark, tmp_path):
    log = CommitLog(spark, tmp_path)
    save(log, FULL_COMMIT, 1)
    with pytest.raises(InterruptedError), log.write() as path:
        spark.range(5).write.parquet(path)
        assert content(log) == [1]
        raise InterruptedError
    assert content(log) == [1]
    assert not Path(path).exists()


def test_superseded_commit_is_not_deleted(spark, tmp_path):
    log = CommitLog(spark, tmp_path)
    superseded_path = save(log, FULL_COMMIT, 1)
    current_path = save(log, FULL_COMMIT, 2)
    assert superseded_path.exists() and current_path.exists()
    assert content(log) == [2]


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    def list_files(df):
        return [Path(urlsplit(uri).path) for uri in df.inputFiles()]

    outer_df = materialize(spark.range(3))
    with scratch_space(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        shared_dir = urlsplit(get_shared_folder(spark)).path
        assert all(
            file.exists() and file.is_relative_to(shared_dir)
            for file in list_files(scoped_df)
        )
    assert not any(file.exists() for file in list_files(scoped_df))
    assert outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize("count", [1, 11, 1001])
def test_notice_saves_all_rows_alongside_output(spark, tmp_path, caplog, count):
    problems = spark.range(count)
    with notices.notices_beside(tmp_path):
        assert notices.announce(problems, "Bad things") == count
    path = re.search(r"all listed in (\S+)", caplog.text)[1]
    assert Path(path).parent == tmp_path / "notices"
    assert row_multiset(spark.read.parquet(path)) == row_multiset(problems)


def test_write_overwrites_only_declared_partitions(spark, tmp_path):
    log = PartitionedCommitLog(spark, tmp_path, ["id"])
    for version, (partition_range, row_range) in enumerate(
        [((0, 3), (0, 3)), ((1, 3), (1, 2))]
    ):
        with log.write(spark.range(*partition_range)) as path:
            df = spark.range(*row_range).selectExpr("id", f"{version} AS version")
            df.write.parquet(table_path(path, "rows"))
    current_df = log.saved().table("rows").scan(spark.read.format("parquet"), df.schema)
    assert row_multiset(current_df) == row_multiset([(0, 0), (1, 1)])


def test_empty_notice_is_not_logged(spark, caplog):
    assert notices.announce(spark.range(0), "Bad things") == 0
    assert "Bad things" not in caplog.text
