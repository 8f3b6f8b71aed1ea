from contextlib import ExitStack

from forgelens.session import recommended

SPLIT_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"


def test_settings_persist_until_last_overlapping_context_exits(spark):
    with ExitStack() as first_context:
        first_context.enter_context(recommended(spark, {SPLIT_SIZE_SETTING: "16m"}))
        with recommended(spark, {SPLIT_SIZE_SETTING: "16m"}):
            first_context.close()
            assert spark.conf.get(SPLIT_SIZE_SETTING, None) == "16m"
    assert spark.conf.get(SPLIT_SIZE_SETTING, None) is None


def test_recommended_settings_do_not_override_user_config(spark, configure):
    configure({SPLIT_SIZE_SETTING: "1g"})
    with recommended(spark, {SPLIT_SIZE_SETTING: "16m"}), recommended(
        spark, {SPLIT_SIZE_SETTING: "16m"}
    ):
        assert spark.conf.get(SPLIT_SIZE_SETTING) == "1g"
    assert spark.conf.get(SPLIT_SIZE_SETTING) == "1g"
