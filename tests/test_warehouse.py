"""Tests for warehouse table storage and atomic publishing."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from time import sleep

import pytest

from starloom.errors import ConstraintViolation, PublishConflict
from starloom.plans.batches import apply_once
from starloom.schema.table import ID, Table
from starloom.sources.literals import create_literal_df
from starloom.sources.scratch import materialize, materialized, new_scratch_path
from starloom.sources.warehouse import Warehouse
from tests.support.compare import collect_sorted_rows

NOTES = Table("test.notes", {"id": ID, "text": "string"}, nullable=("text",), key="id")
PARTITIONED_NOTES = replace(NOTES, partition_by="id div 10")


@pytest.fixture
def notes(spark):
    """Build DataFrames from IDs, with a column order and ID type that differ from the schema."""
    columns = {"text": "string", "id": "int"}
    return lambda *keys: create_literal_df(spark, [("x", key) for key in keys], columns)


def ids(df):
    return [key for (key,) in collect_sorted_rows(df, "id")]


def get_input_folder(df):
    return str(Path(df.inputFiles()[0].removeprefix("file://")).parent)


def test_unwritten_table_reads_as_empty_with_declared_schema(warehouse):
    df = warehouse.read(NOTES)
    assert (df.count(), df.dtypes) == (0, [("id", "bigint"), ("text", "string")])


def test_writes_are_visible_only_after_publish(warehouse, notes):
    draft = warehouse.draft()
    draft.replace(NOTES, notes(1, 2))
    assert (ids(draft.read(NOTES)), ids(warehouse.read(NOTES))) == ([1, 2], [])
    draft.publish()
    assert ids(Warehouse(warehouse.spark, warehouse.root).read(NOTES)) == [1, 2]
    assert warehouse.read(NOTES).dtypes == list(NOTES.columns.items())


def test_overwriting_table_from_itself_keeps_old_releases_readable(warehouse, notes):
    with warehouse.publishing() as draft:
        draft.replace(NOTES, notes(1, 2, 3))
    with warehouse.publishing() as draft:
        draft.replace(NOTES, draft.read(NOTES).filter("id < 3"))
        draft.append(NOTES, notes(0, 0))
    assert ids(warehouse.read(NOTES)) == [0, 0, 1, 2]
    assert ids(warehouse.release(1).read(NOTES)) == [1, 2, 3]


def test_consecutive_ids_are_encoded_compactly(spark, warehouse):
    df = spark.range(0, 200_000, numPartitions=1).selectExpr("id", "'x' AS text")
    files = Path(get_input_folder(warehouse.draft().replace(NOTES, df))).glob(
        "*.parquet"
    )
    assert 0 < sum(file.stat().st_size for file in files) < 20_000


def test_highest_key_is_retained_after_row_is_deleted(warehouse, notes):
    with warehouse.publishing() as draft:
        draft.replace(NOTES, notes(5, 9))
        draft.replace(NOTES, notes(5, 6))
        draft.reset(NOTES)
    assert (warehouse.latest().highest_key(NOTES), ids(warehouse.read(NOTES))) == (
        9,
        [],
    )


@pytest.mark.parametrize("partition_by", [None, "length(text)"])
def test_generated_keys_do_not_collide_with_existing_keys(
    spark, warehouse, notes, partition_by
):
    table = replace(NOTES, generates_key=True, partition_by=partition_by)
    draft = warehouse.draft()
    keyless_df = spark.range(0, 20, numPartitions=4).toDF("text")
    initial_ids = ids(draft.replace(table, keyless_df))
    appended_ids = ids(draft.append(table, keyless_df))
    assert len({*initial_ids, *appended_ids}) == 40
    assert initial_ids[0] == 1 and appended_ids == list(
        range(initial_ids[-1] + 1, initial_ids[-1] + 21)
    )

    explicit_id, generated_id = ids(draft.replace(table, notes(1, None)))
    assert explicit_id == 1 and generated_id > appended_ids[-1]
    assert ids(draft.replace(table, keyless_df))[0] == 1


def test_failed_transaction_publishes_nothing(warehouse, notes):
    with pytest.raises(
        ConstraintViolation, match="id"
    ), warehouse.publishing() as draft:
        draft.replace(NOTES, notes(1, 2))
        draft.append(NOTES, notes(3, None))
    assert warehouse.latest().number == 0


def test_second_concurrent_writer_raises_publish_conflict(warehouse, notes):
    first_draft = warehouse.draft()
    second_draft = warehouse.draft()
    first_draft.replace(NOTES, notes(1, 2))
    first_draft.publish()
    with pytest.raises(PublishConflict):
        second_draft.publish()
    assert ids(warehouse.read(NOTES)) == [1, 2]


def test_batch_is_retried_after_publish_conflict(warehouse, notes):
    def append_with_concurrent_publish(draft):
        draft.append(NOTES, notes(1))
        if warehouse.latest().number == 0:
            apply_once(
                warehouse,
                "rival",
                0,
                lambda other_draft: other_draft.append(NOTES, notes(2)),
            )

    assert apply_once(warehouse, "job", 0, append_with_concurrent_publish)
    assert ids(warehouse.read(NOTES)) == [1, 2]


def test_compaction_reduces_file_count(warehouse, notes):
    draft = warehouse.draft()
    for key in (1, 2, 3):
        draft.append(NOTES, notes(key))
    draft.compact(NOTES)
    assert (ids(draft.read(NOTES)), len(draft.read(NOTES).inputFiles())) == (
        [1, 2, 3],
        1,
    )
    with pytest.raises(ValueError, match="other columns"):
        draft.compact(NOTES.without("text"))


@pytest.mark.parametrize(
    "table", [NOTES, PARTITIONED_NOTES], ids=["whole", "partitioned"]
)
def test_repeated_appends_trigger_auto_compaction(warehouse, notes, monkeypatch, table):
    monkeypatch.setattr("starloom.sources.warehouse._CROWD", 3)
    draft = warehouse.draft()
    for key in range(10):
        draft.append(table, notes(key))
    assert (ids(draft.read(table)), len(draft.folders(table))) == (list(range(10)), 2)


def test_metrics_fall_back_to_file_scan_on_observation_timeout(
    warehouse, notes, monkeypatch
):
    monkeypatch.setattr("starloom.sources.warehouse._PATIENCE_SECONDS", 0.01)
    monkeypatch.setattr(
        "pyspark.sql.Observation.get", property(lambda _: sleep(1) or {})
    )
    draft = warehouse.draft()
    draft.replace(NOTES, notes(4, 7))
    assert draft.highest_key(NOTES) == 7
    with pytest.raises(ConstraintViolation):
        draft.replace(NOTES, notes(1, None))


def test_column_is_added_without_rewriting_rows(warehouse, notes):
    id_only_table = NOTES.without("text")
    with warehouse.publishing() as draft:
        original_files = draft.replace(id_only_table, notes(1, 2)).inputFiles()
    with pytest.raises(ValueError, match="other columns"):
        warehouse.draft().append(NOTES, notes(3, 4))

    with warehouse.publishing() as draft:
        draft.append(draft.add_column(id_only_table, "text", "string"), notes(3, 4))
    assert collect_sorted_rows(warehouse.read(NOTES)) == [
        (1, None),
        (2, None),
        (3, "x"),
        (4, "x"),
    ]
    assert set(original_files) < set(warehouse.read(NOTES).inputFiles())
    with pytest.raises(ValueError, match="already has"):
        warehouse.draft().add_column(NOTES, "text", "int")


def test_partition_overwrite_preserves_files_in_other_partitions(warehouse, notes):
    with warehouse.publishing() as draft:
        draft.replace(PARTITIONED_NOTES, notes(1, 11, 12, 21, 31))
    untouched_files = warehouse.latest().read(PARTITIONED_NOTES, [0, 3]).inputFiles()
    with warehouse.publishing() as draft:
        draft.replace_partitions(PARTITIONED_NOTES, notes(13, 32), [1, 2])
    assert ids(warehouse.read(PARTITIONED_NOTES)) == [1, 13, 31, 32]
    assert set(untouched_files) < set(warehouse.read(PARTITIONED_NOTES).inputFiles())


def test_partition_overwrite_rejects_unpartitioned_table(warehouse, notes):
    draft = warehouse.draft()
    draft.replace(NOTES, notes(1, 11))
    with pytest.raises(ValueError, match="not written in partitions"):
        draft.replace_partitions(PARTITIONED_NOTES, notes(2, 3), [0])


def test_unused_folders_are_listed_but_not_deleted(warehouse, notes):
    unpublished_df = warehouse.draft().replace(NOTES, notes(7, 8))
    with warehouse.publishing() as draft:
        draft.replace(PARTITIONED_NOTES, notes(1, 11))
    with warehouse.publishing() as draft:
        replaced_df = draft.read(PARTITIONED_NOTES, [1])
        draft.replace_partitions(PARTITIONED_NOTES, notes(12, 13), [1])
    warehouse.draft().replace(NOTES, notes(5, 6))

    assert warehouse.unused_folders(2) == [get_input_folder(unpublished_df)]
    assert set(warehouse.unused_folders(1)) == {
        get_input_folder(unpublished_df),
        get_input_folder(replaced_df),
    }
    assert ids(replaced_df) == [11]


def test_tables_can_be_queried_as_views(spark, warehouse, notes):
    with warehouse.publishing() as draft:
        draft.replace(NOTES, notes(1, 2))
    warehouse.latest().create_views()
    assert collect_sorted_rows(spark.sql("SELECT sum(id) FROM test_notes")) == [(3,)]


def test_materialize_truncates_lineage(spark):
    df = materialize(
        spark.range(5).selectExpr("reflect('java.util.UUID', 'randomUUID') AS id")
    )
    assert collect_sorted_rows(df) == collect_sorted_rows(df.select("id"))


def test_materialized_context_deletes_its_files_on_exit(spark):
    source_df = materialize(spark.range(2))
    with materialized(source_df) as temp_df:
        scratch_dir = Path(get_input_folder(temp_df))
        assert ids(temp_df) == [0, 1]
    assert not scratch_dir.exists()
    assert ids(source_df) == [0, 1]


def make_fake_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_path_uses_configured_checkpoint_dir():
    cluster_session = make_fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(cluster_session, "rows").startswith(
        "hdfs:///shared/starloom-app-1/rows-"
    )


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_cluster_session({}), "rows")


def test_local_session_without_checkpoint_dir_uses_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    local_session = make_fake_cluster_session({})
    checkpoint_dirs = [None]
    local_session.sparkContext.master = "local[2]"
    local_session.sparkContext.setCheckpointDir = checkpoint_dirs.append
    local_session.sparkContext.getCheckpointDir = lambda: checkpoint_dirs[-1]
    assert new_scratch_path(local_session, "rows").startswith(f"{tmp_path}/starloom-")
