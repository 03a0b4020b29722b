"""Test that user config takes precedence and scratch tables use storage all executors can read."""

from types import SimpleNamespace

import pytest

from spendloom.session import get_or_create_session, unless_configured
from spendloom.storage.scratch import (
    CHECKPOINT_DIR_KEY,
    scratch_table,
    get_checkpoint_folder,
    stored_result,
    working_tables,
)
from tests.support import assert_same_rows

TIME_ZONE_KEY = "spark.sql.session.timeZone"
MAX_RECORDS_PER_FILE_KEY = "spark.sql.files.maxRecordsPerFile"


def test_reusing_session_preserves_config(spark):
    assert get_or_create_session().conf.get(TIME_ZONE_KEY) == "Pacific/Auckland"


def test_temporary_defaults_respect_user_config_and_are_unset_on_exit(spark):
    with unless_configured(
        spark, {TIME_ZONE_KEY: "UTC", MAX_RECORDS_PER_FILE_KEY: "5"}
    ):
        assert (
            spark.conf.get(TIME_ZONE_KEY),
            spark.conf.get(MAX_RECORDS_PER_FILE_KEY),
        ) == ("Pacific/Auckland", "5")
    assert spark.conf.get(MAX_RECORDS_PER_FILE_KEY, None) is None


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = scratch_table(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR_KEY) in file for file in files)


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_cleanup_removes_intermediate_tables_and_retains_results(spark):
    @stored_result
    def double_ids(df):
        return scratch_table(df).selectExpr("2 * id AS id")

    existing_tables = set(get_checkpoint_folder(spark).names())
    with working_tables() as retain:
        result_df = retain(double_ids(double_ids(spark.range(3))))
    assert_same_rows(result_df, zip([0, 4, 8]))
    assert len(set(get_checkpoint_folder(spark).names()) - existing_tables) == 1
