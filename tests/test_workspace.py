"""Where jobs write: the configured workspace, per source folder and job."""

from lyricguard.sources.tables import table_path
from lyricguard.sources.workspace import WORKSPACE_CONF, checkpoint_dir, job_dir, workspace_root


def test_job_dirs_follow_the_configured_workspace(spark):
    root = spark.conf.get(WORKSPACE_CONF)
    assert workspace_root(spark) == root.rstrip("/")
    a = job_dir(spark, "/data/lyrics/sf1/", "corpus")
    b = job_dir(spark, "/data/other/sf2", "corpus")
    assert a.startswith(f"{root.rstrip('/')}/sf1-") and a.endswith("/corpus") and "/sf2-" in b


def test_checkpoint_dir_is_registered(spark):
    assert checkpoint_dir(spark)
    assert spark.sparkContext.getCheckpointDir()


def test_table_paths(spark, tmp_path):
    (tmp_path / "metric_files").mkdir()
    assert table_path(spark, str(tmp_path), "songs_raw") == f"{tmp_path}/songs_raw.parquet"
    assert table_path(spark, f"{tmp_path}/", "metric_files") == f"{tmp_path}/metric_files"
