"""Row-level changes on Parquet tables: upserts, inserts, updates and deletes.

Parquet has no MERGE, UPDATE or DELETE, so each change is a DataFrame
transform followed by a rewrite of only the partitions it touches:

* the source is staged first, so every later step sees the same rows;
* the target is read only in the touched partitions (static partition
  pruning from a bounded list of partition values);
* the merged rows are staged, then written back with dynamic partition
  overwrite, and partitions left empty are removed;
* merges of few slices (such as races) write only these, apart from the partitions.

Semantics follow SQL ``MERGE``: NULL keys never match, a target row matched by
two source rows is an error, and a target row with duplicates is updated once
per copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators import fs
from pitwall.operators.tables import Warehouse, of_slices, stage, write_path


class MergeConflict(ValueError):
    """A source breaks the uniqueness a merge needs; the target is left unchanged."""


@dataclass
class MergeOutcome:
    created: bool
    source_rows: int
    touched_partitions: list
    source_partitions: list


def _keys_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Non-NULL keys that occur more than once, with their row count."""
    return df.filter(_keys_present(keys)).groupBy(*keys).count().filter(F.col("count") > 1)


def require_unique(df: DataFrame, keys: Sequence[str], what: str = "source") -> None:
    """Fail when any non-NULL key occurs twice."""
    if not duplicate_keys(df, keys).isEmpty():
        raise MergeConflict(f"{what} has several rows for one key {tuple(keys)}")


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column] | None = None) -> DataFrame:
    """One row per key: the first by ``order``, or an arbitrary one without it."""
    if not order:
        return df.dropDuplicates(list(keys))
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def touched_values(df: DataFrame, column: str) -> list:
    """Distinct values of a partition column in a batch.

    Bounded by the number of partitions (seasons, race blocks), never by rows,
    so it is safe to bring to the driver and use for static partition pruning.
    """
    return sorted(r[0] for r in df.select(column).distinct().collect() if r[0] is not None)


def affected_slices(df: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """All rows of every slice (season, race) that a batch touched."""
    return df.join(batch.select(column).distinct(), column, "left_semi")


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """``UPDATE ... SET ... WHERE``: assignments see the old values; NULL predicates change nothing."""
    cols = []
    for c in df.columns:
        if c in assignments:
            cols.append(F.when(predicate, assignments[c]).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """``DELETE ... WHERE``: rows where the predicate is true go; NULL keeps the row."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert-only merge: source rows whose key is absent from the target."""
    return target.unionByName(source.join(target.select(*keys).distinct(), list(keys), "left_anti"))


def merged_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Iterable[str] | None = None,
    insert_columns: Iterable[str] | None = None,
    on_update: Mapping[str, Column] | None = None,
    on_insert: Mapping[str, Column] | None = None,
) -> DataFrame:
    """The rows of a ``MERGE``: updated and kept target rows, then inserted source rows.

    Matched rows take the listed ``update_columns`` (all by default) from the
    source and ``on_update`` expressions; unmatched target rows stay; unmatched
    source rows are inserted with ``insert_columns`` (all by default),
    ``on_insert`` expressions and NULL elsewhere.

    The target is only ever the left side of a join, so it stays where it is
    while the source is small enough to be broadcast.
    """
    cols = target.columns
    update_columns = set(cols if update_columns is None else update_columns)
    insert_columns = set(cols if insert_columns is None else insert_columns)
    on_update = dict(on_update or {})
    on_insert = dict(on_insert or {})
    t = target.select(*[F.col(c).alias(f"t__{c}") for c in cols])
    s = source.select(
        *[F.col(c).alias(f"s__{c}") for c in cols if c in source.columns], F.lit(True).alias("s__present")
    )
    same_key = [F.col(f"t__{k}") == F.col(f"s__{k}") for k in keys]

    def rows(joined: DataFrame, value: Callable[[str, Column], Column]) -> DataFrame:
        return joined.select(*[
            value(c, F.col(f"s__{c}") if c in source.columns else F.lit(None)).cast(target.schema[c].dataType).alias(c)
            for c in cols
        ])

    def updated(c: str, new: Column) -> Column:
        old = F.col(f"t__{c}")
        if c in on_update:
            new = on_update[c]
        elif c not in update_columns:
            return old
        return F.when(F.col("s__present"), new).otherwise(old)

    def inserted(c: str, new: Column) -> Column:
        return on_insert[c] if c in on_insert else new if c in insert_columns else F.lit(None)

    source_keys = s.select(*[f"s__{k}" for k in keys]).distinct()
    stored_keys = t.select(*[f"t__{k}" for k in keys]).join(source_keys, same_key, "left_semi").distinct()
    return rows(t.join(s, same_key, "left"), updated).unionByName(rows(s.join(stored_keys, same_key, "left_anti"), inserted))


def _source_profile(src: DataFrame, keys: Sequence[str], partition_by: str | None):
    """Row count, largest key multiplicity and partition values of a staged source, in one job."""
    group = list(keys) + ([partition_by] if partition_by else [])
    per_key = src.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.max(_keys_present(keys)).alias("has_key"))
    per_key = per_key.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.max("has_key").alias("has_key"),
        *([F.collect_set(partition_by).alias("parts")] if partition_by else []),
    )
    # A row per key and partition value: the final set holds partition values only, however many keys there are.
    if partition_by:
        per_key = per_key.select("n", "has_key", F.posexplode_outer("parts").alias("at", "part"))
        per_key = per_key.withColumn("once", F.when(F.coalesce("at", F.lit(0)) == 0, F.col("n")))
    row = per_key.agg(
        F.sum("once" if partition_by else "n").alias("rows"),
        F.max(F.when(F.col("has_key"), F.col("n"))).alias("most"),
        *([F.collect_set("part").alias("parts")] if partition_by else []),
    ).first()
    rows = int(row["rows"] or 0)
    most = int(row["most"] or 0)
    parts = sorted(v for v in (row["parts"] or [])) if partition_by else []
    return rows, most, parts


def _stage_profiled(source: DataFrame, path: str, keys: Sequence[str], partition_by: str | None, as_table: bool):
    """Stage a source whose partition follows from its key, and read its profile (see ``_source_profile``) from that.

    Where the source already lies by a part of its key, counting the rows of each key costs no shuffle.
    ``as_table`` stages it in the layout of the stored table, which has no place for those counts; then
    the keys alone are shuffled to find repeated ones.
    """
    spark = source.sparkSession
    if as_table:
        write_path(source, path, partition_by=partition_by, clustered=True)
        staged = spark.read.schema(source.schema).parquet(path).select(*source.columns)
        most = F.max(F.lit(1 if duplicate_keys(staged, keys).isEmpty() else 2))
    else:
        copies = F.count(F.lit(1)).over(Window.partitionBy(*([partition_by] if partition_by else []), *keys))
        staged = stage(spark, source.withColumn("__copies", F.when(_keys_present(keys), copies)), path)
        most = F.max("__copies")
    row = staged.agg(
        F.count(F.lit(1)).alias("rows"), most.alias("most"),
        *([F.collect_set(partition_by).alias("parts")] if partition_by else []),
    ).first()
    parts = sorted(row["parts"]) if partition_by else []
    return staged.select(*source.columns), row["rows"], row["most"] or 0, parts


def _without_repeats(target: DataFrame, src: DataFrame, keys: Sequence[str], written_before: Column, several: bool) -> DataFrame:
    """``target`` without the rows of an earlier attempt that merging ``src`` again would repeat."""
    again = F.coalesce(written_before, F.lit(False))
    kept = target.filter(~(again & ~_keys_present(keys)))
    if several:
        repeated = duplicate_keys(src, keys).select(*keys, F.lit(True).alias("__repeated"))
        kept = kept.join(repeated, list(keys), "left").filter(~(again & F.col("__repeated").isNotNull())).select(*target.columns)
    return kept


def merge_into(
    wh: Warehouse,
    layer: str,
    table: str,
    source: DataFrame,
    keys: Sequence[str],
    *,
    partition_by: str | None = None,
    partition_follows_key: bool = False,
    slice_by: str | None = None,
    update_columns: Iterable[str] | None = None,
    insert_columns: Iterable[str] | None = None,
    on_update: Mapping[str, Column] | None = None,
    on_insert: Mapping[str, Column] | None = None,
    conflict: str = "target",
    written_before: Column | None = None,
    before_write: Callable[[DataFrame, DataFrame], None] | None = None,
) -> MergeOutcome:
    """Upsert ``source`` into a stored table, creating it if absent.

    ``conflict`` picks the uniqueness rule: ``"target"`` fails when a stored
    row is matched by two source rows (SQL ``MERGE``); ``"source"`` fails when
    any key occurs twice in the source.  On failure nothing is written.

    When the partition value follows from the key (``partition_follows_key``)
    only the source's partitions are rewritten, by the tasks that read them (a source
    should then lie by partition, too); otherwise the partitions of the
    stored rows the source matches are added, so a row that moves leaves no
    stale copy behind.  The merged partitions are written with a dynamic
    overwrite, which reads the old files before its commit replaces them.

    ``slice_by`` is a key column with few values in a source, such as the race.  Only stored rows of
    the source's slices are then joined, and the result is kept apart from the partitions (see
    ``Warehouse.keep_apart``).  So a merge costs one reading of the table and no copy of it.

    ``written_before`` is true for stored rows that this very load wrote in an
    earlier attempt.  Those that the merge would add again, as their key is NULL or
    occurs more than once in the source, are replaced; so a repeated load changes nothing.

    ``before_write`` gets the stored rows and the staged source once nothing speaks against the
    merge and before it changes the table.
    """
    spark = wh.spark
    staging = wh.staging(f"merge-{table}")
    exists = wh.exists(layer, table)
    # A new table that takes the source as it is gets the staged files themselves.
    as_table = partition_follows_key and not exists and not before_write and insert_columns is None and not on_insert
    try:
        if partition_follows_key:
            src, src_rows, most, source_parts = _stage_profiled(source, f"{staging}/source", keys, partition_by, as_table)
        else:
            src = stage(spark, source, f"{staging}/source")
            src_rows, most, source_parts = _source_profile(src, keys, partition_by)
        if conflict == "source" and most > 1:
            raise MergeConflict(f"{layer}.{table}: the source has several rows for one key {tuple(keys)}")
        if as_table:
            fs.move_owned(spark, f"{staging}/source", wh.path(layer, table))
            return MergeOutcome(True, src_rows, source_parts, source_parts)
        if not exists:
            # Known to be empty when the query is planned, which removes the joins with it.
            empty_target = src.limit(0)
            if before_write:
                before_write(empty_target, src)
            created = merged_rows(empty_target, src, keys, update_columns, insert_columns, on_update, on_insert)
            wh.write(created, layer, table, partition_by=partition_by, clustered=partition_follows_key)
            return MergeOutcome(True, src_rows, source_parts, source_parts)
        if not slice_by:
            wh.settle(layer, table)
        target_all = wh.read(layer, table, with_partition_column=True)
        if slice_by:
            target_all = stage(spark, of_slices(target_all, src, slice_by, "left_semi").hint("rebalance"), f"{staging}/near")
        if written_before is not None:
            target_all = _without_repeats(target_all, src, keys, written_before, most > 1)
        if conflict == "target" and most > 1:
            dups = duplicate_keys(src, keys)
            if not dups.join(target_all.select(*keys), list(keys), "left_semi").isEmpty():
                raise MergeConflict(f"{layer}.{table}: a stored row matches several source rows on {tuple(keys)}")
        if src_rows == 0:
            return MergeOutcome(False, 0, [], [])
        if before_write:
            before_write(target_all, src)
        if not partition_by:
            merged = stage(spark, merged_rows(target_all, src, keys, update_columns, insert_columns, on_update, on_insert),
                           f"{staging}/merged")
            wh.write(merged, layer, table)
            return MergeOutcome(False, src_rows, [], [])
        if slice_by:
            near, loose = target_all.filter(F.col(slice_by).isNotNull()), target_all.filter(F.col(slice_by).isNull())
            merged = merged_rows(near, src, keys, update_columns, insert_columns, on_update, on_insert)
            wh.keep_apart(layer, table, merged.unionByName(loose), slice_by)
            return MergeOutcome(False, src_rows, source_parts, source_parts)
        touched = set(source_parts)
        if not partition_follows_key:
            hits = target_all.select(*keys, partition_by).join(src.select(*keys).distinct(), list(keys), "left_semi")
            touched |= set(touched_values(hits, partition_by))
        target = target_all.filter(F.col(partition_by).isin(sorted(touched)))
        merged = merged_rows(target, src, keys, update_columns, insert_columns, on_update, on_insert)
        moves = partition_by in set(target.columns if update_columns is None else update_columns)
        if moves and not partition_follows_key:
            # A matched row may change partition and leave its old one empty, which is then removed.
            emptied = touched - set(touched_values(merged, partition_by))
        else:
            emptied = set()
        wh.write(merged, layer, table, partition_by=partition_by, dynamic=True, clustered=partition_follows_key)
        wh.drop_partitions(layer, table, sorted(emptied))
        return MergeOutcome(False, src_rows, sorted(touched), source_parts)
    finally:
        fs.delete_owned(spark, staging)


def rewrite_table(wh: Warehouse, layer: str, table: str, transform, partition_by: str | None = None) -> None:
    """Apply ``transform`` to a stored table and replace it with the result.

    The result is staged before the old files are replaced.  A full
    (static) overwrite also removes partitions the transform emptied.
    """
    staging = wh.staging(f"rewrite-{table}")
    try:
        wh.settle(layer, table)
        current = wh.read(layer, table, with_partition_column=True)
        new = stage(wh.spark, transform(current), staging)
        wh.write(new, layer, table, partition_by=partition_by)
    finally:
        fs.delete_owned(wh.spark, staging)


def overwrite_partitions(wh: Warehouse, layer: str, table: str, df: DataFrame, partition_by: str) -> None:
    """Create the table, or replace only the partitions present in ``df``.

    ``df`` must not read the table it replaces partitions of; stage it first
    if it does.
    """
    wh.settle(layer, table)
    wh.write(df, layer, table, partition_by=partition_by, dynamic=True)


def drop_partitions_append(wh: Warehouse, layer: str, table: str, df: DataFrame, partition_by: str) -> list:
    """Drop the stored partitions present in ``df`` (if any), then append ``df``."""
    staging = wh.staging(f"append-{table}")
    try:
        staged = stage(wh.spark, df, staging)
        values = touched_values(staged, partition_by)
        if wh.exists(layer, table):
            wh.settle(layer, table)
            wh.drop_partitions(layer, table, values)
        wh.write(staged, layer, table, partition_by=partition_by, mode="append")
        return values
    finally:
        fs.delete_owned(wh.spark, staging)
