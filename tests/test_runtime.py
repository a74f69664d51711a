import threading
from functools import partial

import pytest

from tablewright import runtime


@pytest.fixture
def set_shared_folder(spark):
    """Yield a setter for the checkpoint directory and restore the setting after the test."""
    original_dir = spark.conf.get(runtime.CHECKPOINT_DIR_KEY, "")
    spark.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    yield lambda directory: spark.conf.set(runtime.CHECKPOINT_DIR_KEY, str(directory))
    spark.conf.set(runtime.CHECKPOINT_DIR_KEY, original_dir)


def test_checkpoints_and_outputs_use_configured_directory(
    spark, set_shared_folder, tmp_path
):
    set_shared_folder(tmp_path)
    assert runtime.checkpoint(spark.range(5)).count() == 5
    assert any(tmp_path.glob("*/rdd-*/part-*"))
    assert runtime.new_scratch_path(spark, "job").startswith(f"{tmp_path}/job-")


def test_cluster_requires_configured_shared_directory(
    spark, set_shared_folder, monkeypatch
):
    set_shared_folder("")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_KEY):
        runtime.get_shared_dir(spark)


def test_parallelism_is_increased_only_for_moderately_sized_inputs(spark):
    columns = list("abcdef")
    for df in (spark.range(10), spark.range(10**12)):
        assert runtime.spread(df) is df and runtime.split_column_groups(
            df, columns
        ) == [columns]
    groups = runtime.split_column_groups(spark.range(10**6), columns)
    assert len(groups) == min(6, spark.sparkContext.defaultParallelism)
    assert sorted(name for group in groups for name in group) == columns


def test_extreme_size_estimate_is_treated_as_large_input(spark):
    # Spark estimates join size as the product of the input sizes; checkpoints keep that estimate.
    df = spark.range(10)
    for _ in range(13):
        df = runtime.checkpoint(df.join(df.toDF("id"), "id"))
    assert runtime.spread(df) is df and runtime.estimate_shuffle_partitions(df) == 8


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert runtime.run_concurrently(spark.range(3).count, spark.range(1).count) == [
        3,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark.range(3).count, lambda: 1 / 0)


def test_concurrent_actions_inherit_isolated_local_properties(spark):
    sc = spark.sparkContext
    write_barrier = threading.Barrier(2)
    sc.setLocalProperty("owner", "caller")

    def action(name):
        inherited = sc.getLocalProperty("owner")
        sc.setLocalProperty("owner", name)
        write_barrier.wait(timeout=30)
        return inherited, sc.getLocalProperty("owner")

    actual = runtime.run_concurrently(partial(action, "a"), partial(action, "b"))
    assert actual == [("caller", "a"), ("caller", "b")]
