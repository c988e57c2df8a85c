from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from spinledger import session
from spinledger.queries.inputs import new_warehouse


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        session.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_path = urlparse(spark.conf.get(session.CHECKPOINT_SETTING)).path
    assert session.write_with_count(spark.range(3))[1] == 3
    staged = session.stage(spark.range(3))
    for path in [spark.sparkContext.getCheckpointDir(), *staged.inputFiles()]:
        assert urlparse(path).path.startswith(shared_path)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert session.run_concurrently(
        spark, spark.range(2).count, spark.range(1).count
    ) == [2, 1]
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)


def test_overlapping_settings_contexts_restore_original_config(spark):
    original_conf = spark.conf.getAll
    key = "spark.sql.files.minPartitionNum"
    first, second = (session.settings(spark, {key: value}) for value in (3, 5))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(key) == "5"
    assert spark.conf.getAll == original_conf


def test_named_query_layout_is_configured_explicitly(spark):
    with session.settings(spark, {"spark.sql.shuffle.partitions": 20_000}):
        assert new_warehouse(spark).period == "month"
    with session.settings(
        spark, {"spinledger.period": "day", "spinledger.listener_buckets": 4}
    ):
        assert (new_warehouse(spark).period, new_warehouse(spark).listener_buckets) == (
            "day",
            4,
        )


def test_cloned_session_inherits_config_and_isolates_overrides(spark):
    cloned_session = session.clone_session(spark, {"spark.sql.shuffle.partitions": 3})
    for key in (session.CHECKPOINT_SETTING, "spark.sql.session.timeZone"):
        assert cloned_session.conf.get(key) == spark.conf.get(key)
    assert (
        session.shuffle_partitions(cloned_session),
        session.shuffle_partitions(spark),
    ) == (3, 8)
    bound_df = session.bind_to_session(spark.range(5), cloned_session)
    assert bound_df.sparkSession is cloned_session and bound_df.count() == 5
