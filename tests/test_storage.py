"""Tests for versioned tables, model storage and the shared checkpoint directory."""

import json
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tasteloom.cli import main
from tasteloom.operators.factor_model import FactorModel
from tasteloom.session import shared_folder, workspace
from tasteloom.sources.files import Folder
from tasteloom.sources.model_store import ModelNotFoundError, load_model, save_model
from tasteloom.sources.versioned import VersionedTable, read_table
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, frame, vectors

SCHEMA = "id bigint, seq bigint, value string"


def test_merge_upserts_by_key_and_preserves_history_across_compaction(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, keys=["id"], max_changes=3)
    initial_df = table.replace(frame(spark, SCHEMA, [(0, 0, "kept"), (1, 0, "old")]))
    for step in range(1, 6):
        table.merge(
            frame(spark, SCHEMA, [(step, -step, "changed"), (step + 1, -step, "new")])
        )
    expected = [
        (0, 0, "kept"),
        *((step, -step, "changed") for step in range(1, 6)),
        (6, -5, "new"),
    ]
    assert_same_rows(read_table(spark, tmp_path), expected)
    assert len(table.current_paths()) == 3 and len(table.superseded_paths()) == 4
    for snapshot_df in (initial_df, table.read(as_of=1)):
        assert_same_rows(snapshot_df, [(0, 0, "kept"), (1, 0, "old")])


def test_merge_updates_only_when_incoming_row_is_strictly_newer(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, keys=["id"], newest_by="seq")
    table.replace(frame(spark, SCHEMA, [(id_, 5, "stored") for id_ in (4, 5, 6)]))
    table.merge(frame(spark, SCHEMA, [(id_, id_, "offered") for id_ in (4, 5, 6)]))
    assert_same_rows(
        read_table(spark, tmp_path),
        [(4, 5, "stored"), (5, 5, "stored"), (6, 6, "offered")],
    )


def test_labelled_append_is_idempotent(spark, tmp_path):
    df = frame(spark, SCHEMA, [(1, 1, "a")])
    for label in ("a/b-c: 1", "a/b-c: 1", "other"):
        VersionedTable(spark, tmp_path).merge(df, label)
    assert read_table(spark, tmp_path).count() == 2


def test_appends_are_compacted_by_generation(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, max_changes=2)
    for batch in range(9):
        table.merge(spark.range(batch, batch + 1, numPartitions=1), f"batch {batch}")
    assert_same_rows(table.read(), [(batch,) for batch in range(9)])
    assert len(table.current_paths()) <= 4 and table.has("batch 0")


def test_lookup_does_not_scan_full_commit_log(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, tmp_path)
    table.merge(spark.range(1), "first")
    first_commit = table.newest()
    for number in range(2, 10_001):
        commit = first_commit._replace(number=number, version=number, label="")
        (tmp_path / f"_commits/{number}").write_text(json.dumps(commit._asdict()))
    exists, exists_calls = Folder.exists, []
    monkeypatch.setattr(
        Folder,
        "exists",
        lambda folder, name: exists_calls.append(name) or exists(folder, name),
    )
    assert table.has("first") and not table.has("other") and len(exists_calls) == 3
    assert table.newest().version == 10_000 and len(exists_calls) < 40
    assert table.newest(as_of=77).version == 77


def test_failed_or_uncommitted_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, keys=["id"])
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.merge(
            spark.range(100).selectExpr("if(id = 99, raise_error('stop'), id) AS id")
        )
    spark.range(50).write.parquet(f"{tmp_path}/version=3")
    assert read_table(spark, tmp_path).count() == 2
    table.merge(spark.range(5))
    assert read_table(spark, tmp_path).count() == 5


def test_save_model_requires_overwrite_to_replace_existing_model(spark, tmp_path):
    def make_model(value):
        return FactorModel(
            *(
                vectors(spark, key, [2**40], np.full((1, 3), value))
                for key in ("user_id", "item_id")
            )
        )

    save_model(make_model(1.0), tmp_path)
    with pytest.raises(FileExistsError):
        save_model(make_model(2.0), tmp_path)
    save_model(make_model(3.0), tmp_path, overwrite=True)
    assert_same_rows(load_model(spark, tmp_path).to_rows(), make_model(3.0).to_rows())
    assert_same_rows(
        load_model(spark, tmp_path, version=1).to_rows(), make_model(1.0).to_rows()
    )


@pytest.mark.parametrize("holds_other_table", [False, True])
def test_loading_missing_model_raises_with_cause(spark, tmp_path, holds_other_table):
    if holds_other_table:
        VersionedTable(spark, tmp_path).replace(spark.range(1))
    with pytest.raises(ModelNotFoundError, match="No factor model") as exc_info:
        load_model(spark, tmp_path)
    assert exc_info.value.__cause__ is not None


@pytest.mark.parametrize("damage", ["corrupt", "truncated", "one-sided"])
def test_corrupt_model_fails_before_writing_output(spark, odd_folder, tmp_path, damage):
    factors = (
        vectors(spark, key, [1], np.ones((1, 3))) for key in ("user_id", "item_id")
    )
    save_model(FactorModel(*factors), tmp_path / "model")
    # Deliberately corrupt or delete the item factor files.
    for file in tmp_path.glob("model/version=1/side=item/*.parquet"):
        file.write_bytes(
            b"not Parquet" if damage == "corrupt" else file.read_bytes()[:-20]
        )
        if damage == "one-sided":
            file.unlink()
    with pytest.raises(ModelNotFoundError) as exc_info:
        load_model(spark, tmp_path / "model")
    assert exc_info.value.__cause__ is not None
    options = [
        f"--requests={odd_folder}/rating_requests.parquet",
        f"--model={tmp_path}/model",
    ]
    assert (
        main(["score", *options, f"--output={tmp_path}/out"]) == 1
        and not (tmp_path / "out").exists()
    )


def test_factor_rank_mismatch_logs_warning(spark, tmp_path, caplog):
    tables = dict.fromkeys(
        ["stored_user_factors", "stored_item_factors"], [(1, [1.0] * 5)]
    )
    load_model(spark, write_tables(tmp_path, tables))
    assert "No user has 10 finite factors" in caplog.text


def test_workspace_deletes_its_tables_on_exit(spark):
    with workspace(spark) as materialize:
        files = [
            Path(url.removeprefix("file:"))
            for url in materialize(spark.range(3)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def fake_session(master, configured_dir, current_dir=None):
    session = Mock(
        **{"conf.get.return_value": configured_dir, "sparkContext.master": master}
    )
    session.sparkContext.getCheckpointDir.return_value = current_dir
    return session


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(fake_session("yarn", None))
    shared_folder(session := fake_session("yarn", "hdfs:///scratch"))
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


@pytest.mark.parametrize(
    ("in_use", "switches"),
    [("hdfs://node/scratch/app", False), ("file:/elsewhere/app", True)],
)
def test_configured_checkpoint_dir_takes_precedence(in_use, switches):
    shared_folder(session := fake_session("yarn", "hdfs:///scratch/", in_use))
    assert session.sparkContext.setCheckpointDir.called == switches


def test_local_mode_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    shared_folder(session := fake_session("local[2]", None))
    assert (
        Path(*session.sparkContext.setCheckpointDir.call_args.args).parent == tmp_path
    )
