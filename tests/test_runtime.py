from pathlib import Path

from hearsay.runtime import (
    brief_checkpoint,
    checkpoint,
    session_settings,
    with_session_conf,
)

SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
AQE_DISABLED_CONF = {"spark.sql.adaptive.enabled": "false"}


def test_cloned_session_is_reused_until_parent_conf_changes(spark):
    def get_cloned_session():
        return with_session_conf(spark.range(1), AQE_DISABLED_CONF)._jdf.sparkSession()

    first_clone = get_cloned_session()
    assert get_cloned_session() == first_clone
    with session_settings(spark, {SHUFFLE_PARTITIONS_CONF: "3"}):
        assert get_cloned_session().conf().get(SHUFFLE_PARTITIONS_CONF) == "3"
    assert first_clone.conf().get(SHUFFLE_PARTITIONS_CONF) == spark.conf.get(
        SHUFFLE_PARTITIONS_CONF
    )
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_brief_checkpoint_deletes_only_its_own_files(spark):
    persistent_df = checkpoint(spark.range(5))
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing_paths = set(checkpoint_dir.iterdir())
    with brief_checkpoint(persistent_df) as temp_df:
        [temp_path] = set(checkpoint_dir.iterdir()) - existing_paths
        assert temp_df.count() == 5
    assert not temp_path.exists()
    assert persistent_df.count() == 5
