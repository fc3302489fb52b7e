"""Where jobs write: the session's checkpoint folder, one fresh folder per run."""

from __future__ import annotations

from marketlens import session


def test_output_dirs_live_under_the_checkpoint_folder(spark):
    root = session.checkpoint_root(spark)
    a = session.new_output_dir(spark, "job")
    b = session.new_output_dir(spark, "job")
    assert a != b
    assert a.startswith(f"{root}/marketlens/job/")


def test_materialize_reads_back_the_same_rows(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    back = session.materialize(df)
    assert sorted(back.collect()) == sorted(df.collect())
    assert "FileScan parquet" in back._jdf.queryExecution().executedPlan().toString()


def test_recommended_settings_enable_adaptive_execution():
    conf = session.recommended_conf()
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
