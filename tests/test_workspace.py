from pathlib import Path

import pytest

from ordermart.sources.database import URL_CONFIG_KEY, get_session_database
from ordermart.workspace import (
    CHECKPOINT_CONFIG_KEY,
    checkpoint,
    create_scratch_folder,
    scratch_scope,
    create_scratch_table,
    get_shared_folder,
)


def test_scratch_tables_use_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_CONFIG_KEY, str(tmp_path))
    assert Path(create_scratch_folder(session, "test")).parent == tmp_path
    assert all(
        str(tmp_path) in file
        for file in create_scratch_table(session.range(3)).inputFiles()
    )


def test_cluster_does_not_fall_back_to_local_folder_or_embedded_database(
    spark, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(RuntimeError, match=CHECKPOINT_CONFIG_KEY):
        get_shared_folder(spark)
    with pytest.raises(RuntimeError, match=URL_CONFIG_KEY):
        get_session_database(spark)


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    existing_dir = Path(create_scratch_folder(spark, "test").removeprefix("file:"))
    paths_before = set(existing_dir.parent.iterdir())
    with pytest.raises(OSError, match="step failed"), scratch_scope():
        assert checkpoint(spark.range(3)).count() == 3
        assert set(existing_dir.parent.iterdir()) > paths_before
        raise OSError("step failed")
    assert set(existing_dir.parent.iterdir()) == paths_before
