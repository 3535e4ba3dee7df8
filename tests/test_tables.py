"""Stored layers: overwrite rules, schema widening, scans and SQL over files."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pricegap.sources import (
    append_table,
    is_complete,
    overwrite_merge_schema,
    overwrite_table,
    replace_table,
    restore_version,
    scan_table,
    sql_over_files,
    table_versions,
)


def rows(spark, path):
    return sorted(r.id for r in scan_table(spark, path).collect())


def test_overwrite_replaces_rows(spark, workdir):
    path = os.path.join(workdir, "t")
    assert overwrite_table(spark.range(10).withColumn("v", F.lit("a")), path) == 10
    assert overwrite_table(spark.range(4).withColumn("v", F.lit("b")), path) == 4
    back = scan_table(spark, path, require_complete=True)
    assert sorted(r.id for r in back.collect()) == [0, 1, 2, 3]
    assert {r.v for r in back.collect()} == {"b"}


@pytest.mark.parametrize(
    "change",
    [
        lambda df: df.withColumn("extra", F.lit(1)),
        lambda df: df.drop("v"),
        lambda df: df.withColumn("v", F.lit(1)),
    ],
    ids=["adds", "drops", "retypes"],
)
def test_overwrite_refuses_schema_change_and_keeps_old_rows(spark, workdir, change):
    path = os.path.join(workdir, "t")
    df = spark.range(3).withColumn("v", F.lit("a"))
    overwrite_table(df, path)
    with pytest.raises(ValueError):
        overwrite_table(change(df), path)
    assert scan_table(spark, path, require_complete=True).count() == 3


def test_merge_schema_widens_and_nulls_old_only_columns(spark, workdir):
    path = os.path.join(workdir, "t")
    overwrite_table(spark.createDataFrame([(1, "x")] * 3, "a int, b string"), path)
    n = overwrite_merge_schema(spark.createDataFrame([(2, 7.5)], "a int, c double"), path)
    back = scan_table(spark, path)
    assert n == 1
    assert back.columns == ["a", "b", "c"]
    assert [tuple(r) for r in back.collect()] == [(2, None, 7.5)]


def test_merge_schema_refuses_type_change(spark, workdir):
    path = os.path.join(workdir, "t")
    overwrite_table(spark.createDataFrame([(1, "x")], "a int, b string"), path)
    with pytest.raises(ValueError):
        overwrite_merge_schema(spark.createDataFrame([(1.5,)], "a double"), path)
    assert [tuple(r) for r in scan_table(spark, path).collect()] == [(1, "x")]


def failing(spark):
    """Rows of which one fails while it is written."""
    return spark.range(100).select(F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error(F.lit("broken")).cast("long")).alias("id"))


@pytest.mark.parametrize("write", [overwrite_table, replace_table, overwrite_merge_schema, append_table])
def test_a_failed_write_leaves_the_table_and_nothing_else(spark, workdir, write):
    path = os.path.join(workdir, "my lake", "t")
    overwrite_table(spark.range(3), path)
    before = sorted(os.listdir(os.path.join(path, "_versions")))
    with pytest.raises(Exception, match="broken"):
        write(failing(spark), path)
    assert rows(spark, path) == [0, 1, 2]
    assert sorted(os.listdir(os.path.join(path, "_versions"))) == before


@pytest.mark.parametrize("write", [overwrite_table, replace_table, overwrite_merge_schema])
def test_a_table_can_be_replaced_with_its_own_rows(spark, workdir, write):
    path = os.path.join(workdir, "my lake", "t")
    overwrite_table(spark.range(5), path)
    old = scan_table(spark, path)
    assert write(old.where("id > 2"), path) == 2
    assert rows(spark, path) == [3, 4]
    # Whoever was reading the old rows still can.
    assert old.count() == 5


def test_written_rows_can_be_refused_before_they_become_current(spark, workdir):
    path = os.path.join(workdir, "my lake", "t")
    overwrite_table(spark.range(3), path)
    before = sorted(os.listdir(os.path.join(path, "_versions")))

    def refuse(written):
        assert rows(spark, path) == [0, 1, 2]
        raise ValueError(f"refused {sorted(r.id for r in written.collect())}")

    with pytest.raises(ValueError, match=r"refused \[5, 6\]"):
        replace_table(spark.range(5, 7), path, check_rows=refuse)
    assert rows(spark, path) == [0, 1, 2]
    assert sorted(os.listdir(os.path.join(path, "_versions"))) == before


def test_rows_of_a_dead_write_are_not_read(spark, workdir):
    path = os.path.join(workdir, "t")
    overwrite_table(spark.range(3), path)
    spark.range(9).write.parquet(os.path.join(path, "_versions", "stopped"))
    assert is_complete(spark, path) and rows(spark, path) == [0, 1, 2]
    # Spark died while it wrote this plain folder, so its columns bind nobody.
    plain = os.path.join(workdir, "plain")
    spark.range(3).write.parquet(plain)
    os.remove(os.path.join(plain, "_SUCCESS"))
    assert not is_complete(spark, plain) and not is_complete(spark, os.path.join(workdir, "missing"))
    with pytest.raises(RuntimeError):
        scan_table(spark, plain, require_complete=True)
    with pytest.raises(ValueError, match="schema"):
        overwrite_table(spark.range(1).selectExpr("'x' AS other"), plain)
    os.mkdir(os.path.join(plain, "_temporary"))
    assert overwrite_table(spark.range(1).selectExpr("'x' AS other"), plain) == 1
    assert scan_table(spark, plain, require_complete=True).columns == ["other"]


def test_added_rows_belong_to_the_current_version(spark, workdir):
    path = os.path.join(workdir, "t")
    assert append_table(spark.range(2), path) == 2
    assert append_table(spark.range(5, 6).withColumn("v", F.lit("new")), path) == 1
    assert sorted(map(tuple, scan_table(spark, path).collect()), key=repr) == [(0, None), (1, None), (5, "new")]
    replace_table(spark.range(7, 8), path)
    append_table(spark.range(8, 9), path)
    assert rows(spark, path) == [7, 8]
    assert [len(v.locations) for v in table_versions(spark, path)] == [1, 2, 1, 2]


def test_an_earlier_version_can_be_restored_and_that_undone(spark, workdir):
    path = os.path.join(workdir, "t")
    for week in range(1, 5):
        overwrite_table(spark.range(week), path, since=datetime(2026, 1, 7 * week))
    assert restore_version(spark, path, datetime(2026, 1, 20)).since.day == 14
    assert rows(spark, path) == [0, 1]
    with pytest.raises(ValueError, match="no version"):
        restore_version(spark, path, datetime(2026, 1, 1))
    assert rows(spark, path) == [0, 1]
    restore_version(spark, path, datetime(2026, 3, 1))
    assert rows(spark, path) == [0, 1, 2, 3]
    append_table(spark.range(9, 10), path)
    restore_version(spark, path, datetime(2026, 1, 7))
    restore_version(spark, path, datetime(2100, 1, 1))
    assert rows(spark, path) == [0, 1, 2, 3, 9]


def test_sql_over_files_binds_names(spark, workdir):
    path = os.path.join(workdir, "t")
    overwrite_table(spark.range(5), path)
    assert sql_over_files(spark, "SELECT count(*) AS n FROM {t}", t=path).first().n == 5
    assert sql_over_files(spark, "SELECT sum(id) AS s FROM layer_t", layer_t=path).first().s == 10
