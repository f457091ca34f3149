from __future__ import annotations

import tempfile
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from siftgate.session import run_concurrently
from siftgate.sources.scratch import (
    IterationCheckpointer,
    borrowed_folder,
    materialize,
    create_scratch_folder,
)
from siftgate.sources.warehouse import CatalogWarehouse
from tests.comparing import assert_same_rows


def rows(spark, values: str, columns: str = "key, value, part"):
    return spark.sql(f"VALUES {values} AS rows ({columns})")


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_merge_updates_inserts_moves_and_deletes(spark, warehouse, partition_by):
    warehouse.overwrite(
        "t",
        rows(spark, "(1, 'a', 1), (2, 'b', 1), (3, 'c', 2), (4, 'd', NULL)"),
        partition_by,
    )
    changes_df = rows(
        spark,
        "(1, 'A', 1, true), (3, 'C', 3, true), (5, 'e', 3, false)",
        "key, value, part, updated",
    )
    for _ in range(2):
        warehouse.merge("t", changes_df, ["key"], delete=rows(spark, "(4)", "key"))
        assert_same_rows(
            warehouse.read("t").select(*changes_df.columns),
            [
                (1, "A", 1, True),
                (2, "b", 1, None),
                (3, "C", 3, True),
                (5, "e", 3, False),
            ],
        )


def test_upsert_does_not_rewrite_unaffected_partitions(spark, warehouse):
    warehouse.upsert("t", rows(spark, "(1, 'a', 1), (2, 'b', 2)"), ["key"], ["part"])
    files_before = set(warehouse.read("t").inputFiles())
    warehouse.upsert("t", rows(spark, "(2, 'B', 2)"), ["key"], ["part"])
    assert [
        Path(path).parent.name
        for path in files_before & set(warehouse.read("t").inputFiles())
    ] == ["part=1"]


def test_failed_partition_overwrite_preserves_existing_partitions(spark, warehouse):
    warehouse.replace_partitions("t", rows(spark, "(1, 'a', 1)"), ["part"])
    failing_df = warehouse.read("t").selectExpr(
        "key", "string(raise_error('lost')) AS value", "part"
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.replace_partitions("t", failing_df, ["part"])
    assert_same_rows(warehouse.read("t"), [(1, "a", 1)])


def test_overwrite_replaces_orphan_files_from_killed_write(spark, tmp_path):
    warehouse = CatalogWarehouse(spark, "killed")
    warehouse.create_namespace(str(tmp_path))
    with pytest.raises(Exception, match="lost"):
        warehouse.overwrite(
            "t", spark.range(1).selectExpr("bigint(raise_error('lost')) AS id")
        )
    # Simulate orphan files: unlike a failed job, a killed application does not clean up its output.
    spark.range(5).write.mode("append").parquet(str(tmp_path / "t"))
    warehouse.overwrite("t", spark.range(2))
    assert_same_rows(warehouse.read("t"), [(0,), (1,)])


def test_overwrite_preserves_table_definition_unless_schema_or_partitioning_changes(
    spark, warehouse
):
    warehouse.overwrite("t", rows(spark, "(1, 'a', 1)"), ["key"])
    spark.sql(f"COMMENT ON TABLE {warehouse.name('t')} IS 'ours'")
    warehouse.overwrite("t", rows(spark, "(2, 'b', 2)"), ["key"])
    assert_same_rows(warehouse.read("t").select("key", "value"), [(2, "b")])
    assert spark.catalog.getTable(warehouse.name("t")).description == "ours"

    warehouse.overwrite(
        "t", rows(spark, "(2.5d, named_struct('odd name', 1))", "key, nested")
    )
    assert_same_rows(warehouse.read("t"), [(2.5, {"odd name": 1})])
    assert warehouse.partition_columns("t") == []


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_overwriting_table_from_itself_fails_without_data_loss(
    spark, warehouse, partition_by
):
    warehouse.overwrite("t", rows(spark, "(1, 'a', 1)"))
    with pytest.raises(AnalysisException, match="UNSUPPORTED_OVERWRITE"):
        warehouse.overwrite("t", warehouse.read("t"), partition_by)
    assert_same_rows(warehouse.read("t"), [(1, "a", 1)])


def test_merge_into_externally_created_table_preserves_other_partitions(
    spark, warehouse
):
    rows(spark, "(1, 'a', 1), (2, 'b', 2)").write.saveAsTable(
        warehouse.name("t"), partitionBy="part"
    )
    warehouse.merge("t", rows(spark, "(2, 'B', 2)"), ["key"])
    assert_same_rows(warehouse.read("t"), [(1, "a", 1), (2, "B", 2)])


def test_scratch_folder_is_created_in_shared_dir_and_cleaned_up(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir", None)
    original_checkpoint_dir = spark.sparkContext.getCheckpointDir()
    with borrowed_folder(spark) as scratch_dir:
        assert materialize(spark.range(3), scratch_dir).count() == 3
        assert (shared_dir or tempfile.gettempdir()) in scratch_dir
    assert spark.sparkContext.getCheckpointDir() == original_checkpoint_dir
    path = Path(urlparse(scratch_dir).path)
    assert path.parent.exists() and not path.exists()


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.replace(spark.range(3))
    first_files = [Path(urlparse(file).path) for file in first_df.inputFiles()]
    assert_same_rows(checkpointer.replace(first_df.filter("id > 0")), [(1,), (2,)])
    assert first_files and not any(file.exists() for file in first_files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=fake_context))


def test_run_concurrently_waits_for_other_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
