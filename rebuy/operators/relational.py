"""Reusable relational building blocks: size-checked broadcasts, dense ordered
ids, ordinals within groups, pivots, latest-per-group, and SQL-style delete and
update as rewrites.

All of them are compositions of DataFrame operators; none brings a group or a
table to one task or to the driver. What the driver sees is bounded metadata
(one count per range partition, the names of pivot columns).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebuy.session import COMPRESSION, shared_dir

ROW_POS = "__row_pos"
# Spark removes a finished query's shuffle files at once with this setting, instead of when its plan is collected.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ROW_HASH = "__row_hash"
# So many hashes of repeated rows are sent to every task; with more, whole rows are shuffled.
MOST_REPEATED = 1_000_000
# So many hashes of keys are sent to every task to find the rows that they name.
MOST_NAMED = 2_000_000
PART_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _cols(cols: Iterable[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` if it has at most ``max_rows`` rows, else leave the join
    strategy to the planner. The check reads at most ``max_rows + 1`` rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def named_rows(df: DataFrame, columns: Sequence[str], keys: DataFrame, how: str = "left_semi") -> DataFrame | None:
    """The rows of ``df`` whose ``columns`` stand in ``keys``, or with ``how`` left_anti the others, without a shuffle of
    ``df``: hashes of the keys are sent to every task. None if more than ``MOST_NAMED`` are given. Equal hashes let a few
    more rows count as named, so this narrows the input of an exact join."""
    typed = keys.select(*[F.col(k).cast(df.schema[c].dataType) for k, c in zip(keys.columns, columns, strict=True)])
    hashes = typed.select(F.xxhash64(*typed.columns).alias("__named")).distinct()
    if hashes.limit(MOST_NAMED + 1).count() > MOST_NAMED:
        return None
    return df.join(F.broadcast(hashes), F.xxhash64(*columns) == F.col("__named"), how)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once as Parquet in a fresh folder under the shared checkpoint
    folder and read it back: lineage is cut, later stages (and retried tasks after
    a lost executor) read the stored rows instead of recomputing, and every
    consumer sees the same rows. The shuffle files behind ``df`` are removed."""
    spark = df.sparkSession
    path = shared_dir(spark, "stage")
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("errorifexists").option("compression", COMPRESSION).parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def stored_distinct(df: DataFrame) -> DataFrame:
    """``df.distinct()``, computed once and stored. Equal rows have equal hashes, so only the hashes of all
    rows are shuffled, and whole rows only where a hash repeats."""
    stored = materialize(df.withColumn(ROW_HASH, F.xxhash64(*df.columns)))
    repeated = materialize(stored.groupBy(ROW_HASH).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select(ROW_HASH))
    if repeated.count() > MOST_REPEATED:
        return materialize(stored.drop(ROW_HASH).distinct())
    hashes = F.broadcast(repeated)
    once = materialize(stored.join(hashes, ROW_HASH, "left_semi").distinct())
    return stored.join(hashes, ROW_HASH, "left_anti").unionByName(once).drop(ROW_HASH)


def dense_ids(df: DataFrame, order: Sequence[str | Column], name: str = "idx", offset: int | Column = 0,
              partitions: int | None = None, expand: Callable[[DataFrame], DataFrame] | None = None,
              then: Sequence[str | Column] = (), ranges: Sequence[str | Column] | None = None) -> DataFrame:
    """Number rows 1 + offset, 2 + offset, ... in ``order`` without a global sort
    into one partition.

    Rows are range-partitioned on the order key and sorted within partitions; the
    result is checkpointed so the partition boundaries are fixed; each partition's
    row count gives it a starting id. The driver only sees one count per partition.
    Rows that tie on the whole order key get distinct ids in arbitrary order.

    ``expand`` turns the partitioned rows into those to number, for example without
    repeats. It must keep the columns of ``order`` and need no shuffle of its own; rows
    that tie on ``order`` are then sorted by ``then``. Where it also makes columns of ``order``,
    ``ranges`` gives the same order on the rows before it.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = _cols(order)
    ranged = df.repartitionByRange(n, *(_cols(ranges) if ranges else order_cols))
    ranged = ((expand(ranged) if expand else ranged)
                .sortWithinPartitions(*order_cols, *_cols(then))
                .withColumn(ROW_POS, F.monotonically_increasing_id()))
    ranged = materialize(ranged)
    part = F.shiftright(F.col(ROW_POS), PART_BITS)
    counts = sorted((r["p"], r["n"]) for r in ranged.groupBy(part.alias("p")).agg(F.count("*").alias("n")).collect())
    off = offset if isinstance(offset, Column) else F.lit(int(offset))
    if not counts:
        return ranged.drop(ROW_POS).withColumn(name, F.lit(None).cast("long"))
    starts, total = {}, 0
    for p, cnt in counts:
        starts[p] = total
        total += cnt
    start_of = F.element_at(F.create_map(*[x for p, s in starts.items() for x in (F.lit(p), F.lit(s))]), part)
    local = F.col(ROW_POS).bitwiseAND(F.lit((1 << PART_BITS) - 1))
    return ranged.withColumn(name, (off + start_of + local + 1).cast("long")).drop(ROW_POS)


def ordinal_within(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], name: str = "rn") -> DataFrame:
    """``row_number() over (partition by keys order by order)`` that scales when
    one key holds a large share of the rows: ids are numbered globally over
    (keys, order) and each key's first id is subtracted. NULL keys form a group."""
    key_order = [F.col(k).asc_nulls_first() for k in keys]
    numbered = dense_ids(df, key_order + _cols(order), name="__gid")
    starts = (numbered.groupBy(*keys).agg(F.min("__gid").alias("__gstart"))
              .select(*[F.col(k).alias(f"__key{i}") for i, k in enumerate(keys)], "__gstart"))
    cond = [F.col(k).eqNullSafe(F.col(f"__key{i}")) for i, k in enumerate(keys)]
    joined = numbered.join(starts, cond, "inner").drop(*[f"__key{i}" for i in range(len(keys))])
    return joined.withColumn(name, (F.col("__gid") - F.col("__gstart") + 1).cast("int")).drop("__gid", "__gstart")


def latest_per_group(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Keep every row tied at its group's largest ``ts``; NULL keys or ``ts`` drop."""
    w = Window.partitionBy(*keys)
    present = F.col(ts).isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    return (df.where(present)
              .withColumn("__max_ts", F.max(ts).over(w))
              .where(F.col(ts) == F.col("__max_ts")).drop("__max_ts"))


def pivot_sum(df: DataFrame, keys: Sequence[str], name_col: str, value_col: str,
              names: Sequence[str] | None = None, fill=0) -> DataFrame:
    """Pivot a long table to one column per ``name_col`` value (sorted), summing
    ``value_col``; cells without rows are ``fill``. Value discovery returns only
    the distinct names to the driver. The long rows are sent once, by key, rather than
    wide rows that are mostly empty."""
    if names is None:
        names = [r[0] for r in df.select(name_col).distinct().orderBy(name_col).collect()]
    names = sorted(names)
    if not names:
        return df.select(*keys).limit(0)
    wide = df.select(*keys, name_col, value_col).repartition(*keys).groupBy(*keys).pivot(name_col, list(names)).agg(F.sum(value_col))
    vtype = df.schema[value_col].dataType
    return wide.select(*keys, *[F.coalesce(F.col(f"`{n}`"), F.lit(fill)).cast(vtype).alias(n) for n in names])


def require_unique(df: DataFrame, keys: Sequence[str], what: str) -> None:
    """Raise if any key occurs twice (a source of updates must name one winner)."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"duplicate {what} key {[dup[0][k] for k in keys]}")


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows a SQL ``DELETE ... WHERE predicate`` would keep: a NULL predicate keeps the row."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def update_from(target: DataFrame, source: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``UPDATE target SET columns = source.columns FROM source WHERE key matches``:
    matched rows take the source's values, NULLs included; other rows and columns
    stay. A key repeated in the source has no single winner and raises."""
    require_unique(source, [key], "update source")
    src = source.select(F.col(key).alias("__key"), F.lit(True).alias("__hit"),
                        *[F.col(c).alias(f"__new_{c}") for c in columns])
    joined = target.join(src, target[key] == src["__key"], "left")
    return joined.select(*[F.when(F.col("__hit"), F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c)
                           if c in columns else F.col(c) for c in target.columns])
