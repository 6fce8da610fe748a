"""Tests for scratch directories, scoped Spark configuration and concurrent jobs."""

from types import SimpleNamespace

import pytest

from smeltery.locations import Location
from smeltery.runtime import (
    CHECKPOINT_SETTING,
    bounded_tasks,
    map_concurrently,
    create_scratch_dir,
    session_default,
    get_shared_dir,
)

CONF_KEY = "spark.sql.files.maxRecordsPerFile"


def mock_cluster_session(conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_cluster_requires_configured_shared_dir():
    assert (
        get_shared_dir(mock_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(mock_cluster_session({}))


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    first_dir = create_scratch_dir(spark)
    second_dir = create_scratch_dir(spark)
    assert first_dir != second_dir
    assert first_dir.startswith(get_shared_dir(spark))


def test_existing_paths_cannot_be_overwritten_or_used_as_temp_dirs(spark, tmp_path):
    file = Location(spark, tmp_path) / "note.txt"
    file.write_text("first é")
    with pytest.raises(FileExistsError):
        file.write_text("second")
    with pytest.raises(FileExistsError):
        Location(spark, tmp_path).make_temporary_folder()
    assert file.read_text() == "first é"
    assert [child.name for child in Location(spark, tmp_path).children()] == [
        "note.txt"
    ]


def test_session_default_persists_until_outermost_context_exits(spark):
    with session_default(spark, CONF_KEY, "7"):
        with session_default(spark, CONF_KEY, "7"):
            pass
        assert spark.conf.get(CONF_KEY) == "7"
    assert spark.conf.get(CONF_KEY, None) is None


def test_session_default_does_not_override_explicit_conf(spark, configure):
    configure({CONF_KEY: "3"})
    with session_default(spark, CONF_KEY, "7"):
        assert spark.conf.get(CONF_KEY) == "3"
    assert spark.conf.get(CONF_KEY) == "3"


@pytest.mark.parametrize(("outer", "inner"), [(4, 1), (1, 4)])
def test_bounded_tasks_uses_smaller_partition_size_only_while_nested(
    spark, outer, inner
):
    partition_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    with bounded_tasks(spark, outer):
        with bounded_tasks(spark, inner):
            assert int(spark.conf.get(partition_size_key)) == 8 * 1024**2
        assert int(spark.conf.get(partition_size_key)) == 32 * 1024**2 // outer
    assert spark.conf.get(partition_size_key, None) is None


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])
