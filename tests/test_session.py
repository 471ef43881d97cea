from pathlib import Path
from unittest.mock import Mock

import pytest

from pricesieve.plans.statistics import monthly_stats_refresh
from pricesieve.scratch import checkpoint, resolve_output_dir, get_checkpoint_dir
from pricesieve.session import (
    session_setting,
    tune_shuffle_partitions,
    create_stateful_session,
)


def make_session_without_checkpoint_dir(master):
    spark = Mock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = master
    return spark


def test_checkpoints_and_default_outputs_use_configured_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 3
    assert Path(resolve_output_dir(spark, None)).parent == checkpoint_dir
    assert resolve_output_dir(spark, None) != resolve_output_dir(spark, None)


def test_checkpoint_can_be_joined_to_its_source_with_aqe_disabled(spark, awkward_dir):
    with session_setting(spark, "spark.sql.adaptive.enabled", False):
        assert monthly_stats_refresh(spark, awkward_dir).where("refreshed").count() > 0


def test_shuffle_partitions_scale_with_input_size_and_never_decrease(spark):
    partitions_key = "spark.sql.shuffle.partitions"
    with session_setting(spark, partitions_key, 8):
        for input_bytes, expected in [(0, "8"), (2**40, "8192"), (2**30, "8192")]:
            tune_shuffle_partitions(spark, input_bytes)
            assert spark.conf.get(partitions_key) == expected


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_session_without_checkpoint_dir("yarn"))


def test_local_session_defaults_to_temp_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    spark = make_session_without_checkpoint_dir("local[2]")
    checkpoint_dir = get_checkpoint_dir(spark)
    assert Path(checkpoint_dir).parent == tmp_path
    spark.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_large_state_uses_rocksdb_and_more_partitions_without_modifying_base_session(
    spark,
):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    partitions_key = "spark.sql.shuffle.partitions"
    base_session = spark.newSession()
    base_session.conf.unset(provider_key)
    base_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    stateful_session = create_stateful_session(base_session, 50_000_000)
    assert stateful_session.conf.get(provider_key).endswith("RocksDBStateStoreProvider")
    assert (
        stateful_session.conf.get(partitions_key),
        stateful_session.conf.get("spark.sql.session.timeZone"),
    ) == ("200", "Asia/Tokyo")
    assert (
        base_session.conf.get(provider_key, None),
        base_session.conf.get(partitions_key),
    ) == (None, "8")
