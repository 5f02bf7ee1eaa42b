import os

import pytest
from pyspark.sql import functions as F

from pitwall.operators import changes
from pitwall.operators.tables import Warehouse
from pitwall.sources.schemas import schema

SCHEMA = schema("k BIGINT, v STRING, part INT")


def _wh(spark, workdir):
    wh = Warehouse(spark, workdir)
    wh.declare("t", "x", SCHEMA, "part")
    return wh


def _rows(wh):
    return sorted(tuple(r) for r in wh.read("t", "x").collect())


def test_merge_creates_then_upserts_only_touched_partitions(spark, workdir):
    wh = _wh(spark, workdir)
    changes.merge_into(wh, "t", "x", spark.createDataFrame([(1, "a", 0), (2, "b", 1)], SCHEMA), ["k"],
                       partition_by="part", partition_follows_key=True)
    out = changes.merge_into(wh, "t", "x", spark.createDataFrame([(1, "A", 0), (3, "c", 0)], SCHEMA), ["k"],
                             partition_by="part", partition_follows_key=True)
    assert out.touched_partitions == [0]
    assert _rows(wh) == [(1, "A", 0), (2, "b", 1), (3, "c", 0)]


def test_null_keys_never_match(spark, workdir):
    wh = _wh(spark, workdir)
    src = spark.createDataFrame([(None, "a", 0)], SCHEMA)
    changes.merge_into(wh, "t", "x", src, ["k"], partition_by="part")
    changes.merge_into(wh, "t", "x", src, ["k"], partition_by="part")
    assert _rows(wh) == [(None, "a", 0), (None, "a", 0)]


def test_repeated_load_changes_nothing(spark, workdir):
    wh = _wh(spark, workdir)
    changes.merge_into(wh, "t", "x", spark.createDataFrame([(None, "old", 0), (1, "old", 0)], SCHEMA), ["k"], partition_by="part")
    # Two new rows share a key, which is fine as nothing stored has it; the load then runs again.
    src = spark.createDataFrame([(None, "new", 0), (1, "new", 0), (2, "new", 1), (2, "new", 1)], SCHEMA)
    for _ in range(2):
        changes.merge_into(wh, "t", "x", src, ["k"], partition_by="part", written_before=F.col("v") == "new")
        stored = [tuple(r) for r in wh.read("t", "x").collect()]
        assert sorted(stored, key=str) == sorted([(None, "old", 0), *map(tuple, src.collect())], key=str)


def test_hot_partition_is_written_by_several_tasks(spark, workdir):
    wh = _wh(spark, workdir)
    rows = spark.range(400_000, numPartitions=8).selectExpr("id AS k", "sha2(string(id), 256) AS v", "int(id % 50 = 0) AS part")
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4MB")
    try:
        wh.write(rows, "t", "x", partition_by="part")
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
    assert len([n for n in os.listdir(f"{workdir}/t/x/part=0") if n.endswith(".parquet")]) > 3
    assert wh.read("t", "x").count() == 400_000


def test_source_conflict_leaves_target_unchanged(spark, workdir):
    wh = _wh(spark, workdir)
    changes.merge_into(wh, "t", "x", spark.createDataFrame([(1, "a", 0)], SCHEMA), ["k"], partition_by="part")
    bad = spark.createDataFrame([(1, "x", 0), (1, "y", 0)], SCHEMA)
    with pytest.raises(changes.MergeConflict):
        changes.merge_into(wh, "t", "x", bad, ["k"], partition_by="part", conflict="target")
    with pytest.raises(changes.MergeConflict):
        changes.merge_into(wh, "t", "x", bad.filter("v = 'x'").union(bad.filter("v = 'x'")), ["k"],
                           partition_by="part", conflict="source")
    assert _rows(wh) == [(1, "a", 0)]


def test_duplicate_new_keys_are_inserted_and_later_updated_per_copy(spark, workdir):
    wh = _wh(spark, workdir)
    changes.merge_into(wh, "t", "x", spark.createDataFrame([(1, "a", 0), (1, "b", 0)], SCHEMA), ["k"],
                       partition_by="part", conflict="target")
    changes.merge_into(wh, "t", "x", spark.createDataFrame([(1, "c", 0)], SCHEMA), ["k"],
                       partition_by="part", conflict="target")
    assert _rows(wh) == [(1, "c", 0), (1, "c", 0)]


def test_moved_row_leaves_no_stale_partition(spark, workdir):
    wh = _wh(spark, workdir)
    changes.merge_into(wh, "t", "x", spark.createDataFrame([(1, "a", 0)], SCHEMA), ["k"], partition_by="part")
    changes.merge_into(wh, "t", "x", spark.createDataFrame([(1, "a", 5)], SCHEMA), ["k"], partition_by="part")
    assert _rows(wh) == [(1, "a", 5)]
    assert wh.partitions("t", "x") == ["5"]


def test_partial_update_and_insert_columns(spark, workdir):
    wh = _wh(spark, workdir)
    changes.merge_into(wh, "t", "x", spark.createDataFrame([(1, "a", 0)], SCHEMA), ["k"], partition_by="part")
    src = spark.createDataFrame([(1, "new", 0), (2, "b", 0)], SCHEMA)
    changes.merge_into(wh, "t", "x", src, ["k"], partition_by="part", update_columns=[],
                       insert_columns=["k", "part"], on_insert={"v": F.lit("inserted")})
    assert _rows(wh) == [(1, "a", 0), (2, "inserted", 0)]


def test_update_and_delete_where_treat_null_as_false(spark):
    df = spark.createDataFrame([(1, 3), (2, 12), (3, None)], "id INT, position INT")
    upd = changes.update_where(df, F.col("position") <= 10, {"position": F.lit(11) - F.col("position")})
    assert sorted(tuple(r) for r in upd.collect()) == [(1, 8), (2, 12), (3, None)]
    kept = changes.delete_where(df, F.col("position") > 10)
    assert sorted(r.id for r in kept.collect()) == [1, 3]


def test_insert_missing_keeps_stored_rows(spark):
    tgt = spark.createDataFrame([(1, "a")], "k INT, v STRING")
    src = spark.createDataFrame([(1, "changed"), (2, "b"), (2, "b2")], "k INT, v STRING")
    got = sorted(tuple(r) for r in changes.insert_missing(tgt, src, ["k"]).collect())
    assert got == [(1, "a"), (2, "b"), (2, "b2")]


def test_rewrite_table_removes_emptied_partitions(spark, workdir):
    wh = _wh(spark, workdir)
    wh.write(spark.createDataFrame([(1, "a", 0), (2, "b", 1)], SCHEMA), "t", "x", partition_by="part")
    changes.rewrite_table(wh, "t", "x", lambda df: changes.delete_where(df, F.col("part") == 1), partition_by="part")
    assert wh.partitions("t", "x") == ["0"]


def test_drop_partitions_append(spark, workdir):
    wh = _wh(spark, workdir)
    wh.write(spark.createDataFrame([(1, "a", 0), (2, "b", 1)], SCHEMA), "t", "x", partition_by="part")
    changes.drop_partitions_append(wh, "t", "x", spark.createDataFrame([(3, "c", 1)], SCHEMA), "part")
    assert _rows(wh) == [(1, "a", 0), (3, "c", 1)]


def test_merge_leaves_a_large_target_where_it_is(spark, workdir):
    spark.range(100_000).selectExpr("id AS k", "id AS v").write.parquet(f"{workdir}/target")
    spark.range(99_990, 100_010).selectExpr("id AS k", "-id AS v").write.parquet(f"{workdir}/source")
    merged = changes.merged_rows(spark.read.parquet(f"{workdir}/target"), spark.read.parquet(f"{workdir}/source"), ["k"])
    assert "SortMergeJoin" not in merged._jdf.queryExecution().toString()
    assert merged.agg(F.count("k"), F.count_if(F.col("v") < 0)).first() == (100_010, 20)


def _no_write(*args, **kwargs):
    raise AssertionError("the staged rows were written a second time")


def test_new_table_takes_the_staged_files(spark, workdir, monkeypatch):
    wh = _wh(spark, workdir)
    monkeypatch.setattr(wh, "write", _no_write)
    rows = [(1, "a", 0), (2, "b", 1), (None, "c", 1), (None, "c", 1)]
    out = changes.merge_into(wh, "t", "x", spark.createDataFrame(rows, SCHEMA), ["k"], partition_by="part",
                             partition_follows_key=True, conflict="source")
    assert (out.created, out.source_rows, out.touched_partitions) == (True, 4, [0, 1])
    assert sorted(_rows_as_text(wh)) == sorted(map(str, rows))


def _rows_as_text(wh):
    return [str(tuple(r)) for r in wh.read("t", "x").collect()]


def test_new_table_from_an_empty_source(spark, workdir):
    wh = _wh(spark, workdir)
    out = changes.merge_into(wh, "t", "x", spark.createDataFrame([], SCHEMA), ["k"], partition_by="part",
                             partition_follows_key=True, conflict="source")
    assert (out.created, out.source_rows) == (True, 0)
    assert wh.exists("t", "x") and _rows(wh) == []


def test_merge_joins_only_the_slices_of_the_source(spark, workdir, monkeypatch):
    wh = Warehouse(spark, workdir)
    wh.declare("t", "x", schema("race BIGINT, k BIGINT, v STRING, part INT"), "part")

    def merge(rows):
        source = spark.createDataFrame(rows, "race BIGINT, k BIGINT, v STRING, part INT")
        changes.merge_into(wh, "t", "x", source, ["race", "k"], partition_by="part", partition_follows_key=True,
                           slice_by="race", conflict="source")

    merge([(1, 1, "a", 0), (1, 2, "b", 0), (2, 1, "c", 0), (None, 1, "d", 0), (9, 1, "e", 1)])
    joined = []
    plain = changes.merged_rows
    monkeypatch.setattr(changes, "merged_rows", lambda target, *rest: joined.append(target.count()) or plain(target, *rest))
    merge([(1, 1, "A", 0), (3, 1, "f", 0), (None, 1, "g", 0)])
    assert joined == [2]
    assert sorted(_rows_as_text(wh)) == sorted(map(str, [
        (1, 1, "A", 0), (1, 2, "b", 0), (2, 1, "c", 0), (3, 1, "f", 0), (None, 1, "d", 0), (None, 1, "g", 0), (9, 1, "e", 1),
    ]))


SLICED = schema("race BIGINT, k BIGINT, v STRING, part INT")


def _sliced(spark, workdir):
    """A stored table of 40 races in 4 partitions, large enough for small changes to be kept apart."""
    wh = Warehouse(spark, workdir)
    wh.declare("t", "x", SLICED, "part")
    rows = spark.range(20_000).selectExpr("id % 40 AS race", "id AS k", "sha2(string(id), 256) AS v", "int(id % 40 DIV 10) AS part")
    wh.write(rows, "t", "x", partition_by="part")
    return wh


def _merge_slices(spark, wh, rows, **options):
    return changes.merge_into(wh, "t", "x", spark.createDataFrame(rows, SLICED), ["race", "k"], partition_by="part",
                              slice_by="race", **options)


def _files(workdir):
    return sorted(os.path.join(d, f) for d, _, names in os.walk(f"{workdir}/t/x") for f in names if f.endswith(".parquet"))


def test_small_merge_leaves_the_partitions_as_they_are(spark, workdir):
    wh = _sliced(spark, workdir)
    files = _files(workdir)
    _merge_slices(spark, wh, [(0, 0, "changed", 0), (39, 7, "new", 3)])
    _merge_slices(spark, wh, [(0, 40, "later", 0), (50, 1, "new race", 5)])
    assert _files(workdir) == files
    expected = [(0, 0, "changed", 0), (0, 40, "later", 0), (39, 7, "new", 3), (50, 1, "new race", 5)]
    for _ in range(2):
        assert sorted(tuple(r) for r in wh.read("t", "x").filter("length(v) < 64").collect()) == expected
        assert wh.count("t", "x") == wh.read("t", "x").select("race", "k").distinct().count() == 20_002
        wh.settle("t", "x")
    assert _files(workdir) != files
    assert wh.partitions("t", "x") == ["0", "1", "2", "3", "5"]


def test_settling_removes_a_partition_whose_rows_moved(spark, workdir):
    wh = _sliced(spark, workdir)
    _merge_slices(spark, wh, [(60, 1, "a", 7)])
    wh.settle("t", "x")
    _merge_slices(spark, wh, [(60, 1, "b", 8)])
    wh.settle("t", "x")
    assert [tuple(r) for r in wh.read("t", "x").filter("race = 60").collect()] == [(60, 1, "b", 8)]
    assert wh.partitions("t", "x") == ["0", "1", "2", "3", "8"]


def test_repeated_merge_of_rows_without_a_slice_changes_nothing(spark, workdir):
    wh = _sliced(spark, workdir)
    _merge_slices(spark, wh, [(None, 1, "old", 0)])
    for _ in range(2):
        _merge_slices(spark, wh, [(None, 1, "again", 0), (3, 3, "again", 0)], written_before=F.col("v") == "again")
        assert sorted(r.v for r in wh.read("t", "x").filter("length(v) < 64").collect()) == ["again", "again", "old"]
