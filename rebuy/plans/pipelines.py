"""End-to-end table jobs over a ``TableStore``: build and refresh the order fact,
apply serial corrections, reload device history, installed base and loyalty,
build or refresh the monthly feature tables, and backfill update features.

Every job publishes through the store, so a reader sees each table either
before or after the job, never half-written. Jobs that touch several tables are
written so that rerunning them after a failure repairs a partial run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuy.operators.relational import delete_where, materialize, require_unique, update_from
from rebuy.plans import devices, fact as fact_plan, loyalty as loyalty_plan, monthly
from rebuy.sources.raw import Sources
from rebuy.sources.store import TableStore, partition_value

FACT = "order_fact"
CORRECTIONS = "serial_corrections"
CONFLICTS = "serial_conflicts"
HISTORY = "device_history"
BASE = "installed_base"
LOYALTY = "shop_loyalty"
TRAINING = "monthly_training"
SPEND = "monthly_spend"
HEADCOUNT = "monthly_headcount"
UPDATES = "update_features"
SPEND_KEYS = ["idx", "partyid"]


def _date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value)[:10])


def previous_month_start(as_of) -> dt.date:
    """First day of the month before ``as_of``'s month (January gives December)."""
    d = _date(as_of).replace(day=1)
    return (d - dt.timedelta(days=1)).replace(day=1)


def _max_idx(df: DataFrame) -> int:
    value = df.agg(F.max("idx")).first()[0]
    return int(value or 0)


# ---- order fact ------------------------------------------------------------

def build_order_fact(store: TableStore, src: Sources, since: str = fact_plan.EARLIEST) -> DataFrame:
    """Write the fact, partitioned by completion month, with stored serial corrections applied."""
    return store.overwrite(FACT, _corrected(store, src, fact_plan.order_fact(src, since), since), partition_by="completedate")


def _corrected(store: TableStore, src: Sources, fact: DataFrame, since: str = fact_plan.EARLIEST) -> DataFrame:
    """``fact`` with the stored corrections to its order lines from ``since`` on."""
    if not store.exists(CORRECTIONS):
        return fact
    return fact_plan.with_corrected_serials(fact, materialize(fact_plan.corrected_serials(src, store.read(CORRECTIONS), since)))


def load_serial_corrections(store: TableStore, src: Sources, corrections: DataFrame) -> DataFrame:
    """Store newly delivered corrections of order lines and apply all stored ones to the fact.

    Corrections name order lines, not fact ids, so later refreshes put them on the same
    lines again, and one that came before its line waits for it. Loading a delivery twice
    changes nothing. Fact rows whose corrections contradict each other keep their serial and are
    listed in the table ``serial_conflicts``.
    """
    delivered = corrections.select("orderdetailid", "client_key", "serialnumber_guess", "correcteddate").distinct()
    if store.exists(CORRECTIONS):
        store.append(CORRECTIONS, delivered.subtract(store.read(CORRECTIONS)))
    else:
        store.overwrite(CORRECTIONS, delivered)
    fixes = materialize(fact_plan.corrected_serials(src, store.read(CORRECTIONS)))
    store.overwrite(CONFLICTS, fixes.where("contradictory").select("fact_row.*"))
    return publish_changes(store, FACT, lambda rows: fact_plan.with_corrected_serials(rows, fixes), ["serialnumber_fuzzy"])


def apply_serial_corrections(fact: DataFrame, corrections: DataFrame) -> DataFrame:
    """Final serial: the correction for the row's idx when present and not NULL,
    else the cleaned serial. Two corrections for one idx are an error."""
    require_unique(corrections, ["idx"], "serial correction")
    fixes = corrections.select(F.col("idx").alias("__fix_idx"), F.col("serialnumber_guess").alias("__guess"))
    joined = fact.join(fixes, fact["idx"] == fixes["__fix_idx"], "left")
    return joined.select(*[F.coalesce(F.col("__guess"), F.col("serialnumber_adj")).alias(c)
                           if c == "serialnumber_fuzzy" else F.col(c) for c in fact.columns])


def publish_changes(store: TableStore, name: str, update: Callable[[DataFrame], DataFrame], columns: list[str],
                    values: Iterable[str | None] | None = None) -> DataFrame:
    """Replace the partitions in which ``update`` changes some of ``columns``; nothing is written when no value
    changes. ``update`` returns the rows it gets, all their columns included. With ``values``, only these partitions are read."""
    def compared(rows: DataFrame) -> DataFrame:
        updated = update(rows.withColumns({f"__old_{c}": F.col(c) for c in columns}))
        differs = [~F.col(c).eqNullSafe(F.col(f"__old_{c}")) for c in columns]
        return updated.withColumn("__changed", F.greatest(*differs) if len(differs) > 1 else differs[0])

    new = lambda rows: compared(rows).select(*store.schema(name).fieldNames())
    changed = compared(store.read(name, values)).where("__changed")
    part_col = store.partition_by(name)
    if part_col is None:
        return store.read(name) if changed.isEmpty() else store.rewrite(name, new(store.read(name)))
    touched = [r[0] for r in changed.select(partition_value(changed, part_col)).distinct().collect()]
    return store.replace_partitions(name, new(store.read(name, touched)), touched) if touched else store.read(name)


def correct_serials(store: TableStore, corrections: DataFrame) -> DataFrame:
    """Set the fact's final serials from the corrections, rewriting only the month
    partitions where some row's serial changes (none when the corrections were
    already applied). Fails, writing nothing, on duplicate ids."""
    return publish_changes(store, FACT, lambda rows: apply_serial_corrections(rows, corrections), ["serialnumber_fuzzy"])


def replace_differences(store: TableStore, fresh: DataFrame, months: Iterable[str | None] | None = None) -> DataFrame:
    """Give the fact the rows of ``fresh`` in ``months`` (all if not given), repeats included, in one publish.

    Rows found on both sides keep their ids, new ones get ids above all others, and months without a
    difference aren't written. Both sides are compared as bags in one grouping: equal rows are numbered on
    each side, and a number that only one side has is an addition or a removal.
    """
    stored = store.read(FACT, months)
    content = [c for c in stored.columns if c != "idx"]
    sides = (stored.withColumn("side", F.lit("stored"))
             .unionByName(fresh.select(*content, F.lit(None).cast("long").alias("idx"), F.lit("fresh").alias("side")))
             .repartition(*content))  # serves the numbering and the grouping
    repeat = F.row_number().over(Window.partitionBy(*content, "side").orderBy("idx"))
    both = (sides.withColumn("repeat", repeat).groupBy(*content, "repeat")
            .agg(F.max("idx").alias("idx"), F.bool_or(F.col("side") == "fresh").alias("wanted")))
    both = materialize(both.withColumn("__month", partition_value(both, store.partition_by(FACT))))
    differs = both.where(F.col("idx").isNull() | ~F.col("wanted"))
    touched = [r[0] for r in differs.select("__month").distinct().collect()]
    if not touched:
        return store.read(FACT)
    known = F.greatest(*[F.col("__month").eqNullSafe(F.lit(m)) for m in touched], F.lit(False))
    kept = both.where(known & F.col("wanted") & F.col("idx").isNotNull()).select(*fact_plan.FACT_COLUMNS)
    added = fact_plan.numbered(both.where(F.col("idx").isNull()).select(*content), _max_idx(store.read(FACT)))
    return store.replace_partitions(FACT, kept.unionByName(added), touched)


def catch_up_orders(store: TableStore, src: Sources, changed_since) -> DataFrame:
    """Take in or remove every order modified from ``changed_since`` on, whenever it was completed.

    Only months in which such an order was completed are built again and compared with the stored fact.
    An order whose completion moved to another month leaves its old one when that month is next caught up
    or refreshed, since the extract no longer names it. Rerunning changes nothing.
    """
    month = F.date_format(F.trunc(F.to_date("completedate"), "month"), "yyyy-MM-dd")
    changed = src.order_headers.where((F.col("modifieddate") >= F.lit(str(changed_since)).cast("timestamp_ntz")) & F.col("completedate").isNotNull())
    months = sorted(r[0] for r in changed.select(month).distinct().collect())
    if not months:
        return store.read(FACT)
    redone = src.with_table("order_headers", src.order_headers.where(month.isin(months)))
    fresh = fact_plan.fact_rows(redone, since=months[0])
    if store.exists(CORRECTIONS):  # which read the rows twice
        fresh = materialize(fresh)
    return replace_differences(store, _corrected(store, redone, fresh, months[0]), months)


def reidentify_orders(store: TableStore, identity_map: DataFrame) -> DataFrame:
    """Look up the parties of all stored fact rows again, whatever their age; rows whose parties stay keep their ids."""
    stored = store.read(FACT)
    lines = stored.drop("idx", "partyid", "shoppartyid").distinct()
    return replace_differences(store, fact_plan.resolve_parties(lines, identity_map))


def refresh_order_fact(store: TableStore, src: Sources, as_of) -> DataFrame:
    """Reload the fact from the previous month's start: the months from the cutoff
    are replaced by a fresh build in one publish; ids continue above the largest
    surviving id; stored corrections are re-applied to the lines they name."""
    cutoff = previous_month_start(as_of)
    old = store.read(FACT)
    mark = _max_idx(old.where(F.col("completedate") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")))
    src = fact_plan.recent_sources(src, cutoff.isoformat())
    fresh = fact_plan.order_fact(src, since=cutoff.isoformat(), idx_offset=mark)
    return store.replace_partitions_from(FACT, _corrected(store, src, fresh, cutoff.isoformat()), cutoff.isoformat())


# ---- device and shop tables ------------------------------------------------

def reload_device_history(store: TableStore, src: Sources) -> DataFrame:
    return store.replace_rows(HISTORY, devices.device_history(src.device_status))


def reload_installed_base(store: TableStore, src: Sources) -> DataFrame:
    return store.replace_rows(BASE, devices.installed_base(src.opportunity_list))


def reload_shop_loyalty(store: TableStore, fact: DataFrame, base: DataFrame,
                        year: int = loyalty_plan.DEFAULT_YEAR) -> DataFrame:
    return store.replace_rows(LOYALTY, loyalty_plan.shop_loyalty(fact, base, year))


# ---- monthly feature tables ------------------------------------------------

def build_monthly(store: TableStore, fact: DataFrame, loyalty: DataFrame, as_of=monthly.DEFAULT_AS_OF,
                  start=monthly.CALENDAR_START) -> DataFrame:
    """Rebuild training, spend and headcount over one materialised set of snapshots."""
    training, spend, headcount = monthly.monthly_tables(fact, loyalty, as_of, start)
    store.overwrite(SPEND, spend, key_range="idx")
    store.overwrite(HEADCOUNT, headcount, key_range="idx")
    return store.overwrite(TRAINING, training, partition_by="date_predict")


def rollback_snapshots(store: TableStore, cutoff) -> int:
    """Delete training rows from ``cutoff`` on (NULL dates stay), then spend and
    headcount rows above the largest surviving id. Returns that id (0 if none)."""
    cut = _date(cutoff)
    if store.partition_by(TRAINING) == "date_predict" and cut.day == 1:
        kept = store.drop_partitions_from(TRAINING, cut.isoformat())
    else:
        kept = store.rewrite(TRAINING, delete_where(store.read(TRAINING),
                                                    F.col("date_predict") >= F.lit(cut.isoformat()).cast("date")))
    mark = _max_idx(kept)
    for name in (SPEND, HEADCOUNT):
        if store.exists(name):
            store.delete_above(name, "idx", mark)
    return mark


def append_evolving(store: TableStore, name: str, batch: DataFrame, keys=SPEND_KEYS, fill=0) -> DataFrame:
    """Append a batch whose columns may differ from the table's. Missing columns
    are zero-filled on either side (existing NULLs stay NULL); a new column widens
    the table: both sides are padded, unioned by name, ordered keys first then
    sorted names, and the table is replaced."""
    if not store.exists(name):
        return store.overwrite(name, batch, key_range=keys[0])
    schema = store.schema(name)
    stored_cols = schema.fieldNames()
    new_cols = [c for c in batch.columns if c not in stored_cols]
    if not new_cols:
        padded = batch.select(*[F.col(f.name) if f.name in batch.columns else F.lit(fill).cast(f.dataType).alias(f.name)
                                for f in schema.fields])
        return store.append(name, padded, key_range=keys[0])
    stored = store.read(name)
    types = {f.name: f.dataType for f in schema.fields}
    types.update({f.name: f.dataType for f in batch.schema.fields if f.name not in types})
    others = sorted(c for c in set(stored_cols) | set(batch.columns) if c not in keys)
    order = list(keys) + others

    def pad(df: DataFrame) -> DataFrame:
        return df.select(*[(F.col(c) if c in df.columns else F.lit(fill)).cast(types[c]).alias(c) for c in order])

    return store.rewrite(name, pad(stored).unionByName(pad(batch)), keep_schema=False)


def refresh_monthly(store: TableStore, fact: DataFrame, loyalty: DataFrame, as_of, months: int = 2) -> DataFrame:
    """Redo the last ``months`` months of snapshots: compute them, roll
    back from the cutoff, and append new training, spend (widening if needed) and headcount rows whose
    ids continue above the surviving maximum. Rerunning repairs a partial run."""
    cutoff = _date(as_of).replace(day=1)
    for _ in range(months - 1):
        cutoff = previous_month_start(cutoff)
    mark = 0
    if store.exists(TRAINING):
        mark = _max_idx(delete_where(store.read(TRAINING), F.col("date_predict") >= F.lit(cutoff.isoformat()).cast("date")))
    training, spend, headcount = (materialize(t) for t in monthly.monthly_tables(fact, loyalty, as_of, idx_offset=mark, since=cutoff))
    if store.exists(TRAINING):
        rollback_snapshots(store, cutoff)
    else:  # an earlier first run may have stopped before it published any snapshots
        for name in (SPEND, HEADCOUNT):
            if store.exists(name):
                store.delete_above(name, "idx", 0)
    append_evolving(store, SPEND, spend)
    if store.exists(HEADCOUNT):
        store.append(HEADCOUNT, headcount, key_range="idx")
    else:
        store.overwrite(HEADCOUNT, headcount, key_range="idx")
    if store.exists(TRAINING):
        return store.append(TRAINING, training)
    return store.overwrite(TRAINING, training, partition_by="date_predict")


# ---- update features -------------------------------------------------------

def update_training_features(training: DataFrame, features: DataFrame) -> DataFrame:
    """Replace the five update columns of rows whose idx has a features row (NULLs
    included); other rows and columns are unchanged."""
    return update_from(training, features, "idx", list(monthly.UPDATE_FEATURE_COLUMNS))


def backfill_update_features(store: TableStore, fact: DataFrame, history: DataFrame, training: str = TRAINING,
                             updates: str = UPDATES) -> DataFrame:
    """Compute the update features of a stored training table (monthly or yearly), store them, and fill in its columns."""
    snaps = store.read(training).select("idx", "partyid", "date_predict")
    require_unique(snaps, ["idx"], "update feature")  # every snapshot gets one row
    features = store.overwrite(updates, devices.update_features(devices.snapshot_serials(snaps, fact), devices.release_updates(history)))
    return publish_changes(store, training, lambda rows: update_training_features(rows, features),
                           list(monthly.UPDATE_FEATURE_COLUMNS))


# ---- corrections of stored snapshots ------------------------------------------

def backfill_labels(store: TableStore, fact: DataFrame, bought_since=None) -> DataFrame:
    """Set the labels of stored snapshots by the purchases known today; ids and attributes stay.

    A purchase reaches the labels of the twelve months before it, so only months from a year before ``bought_since``
    on are read. By default that is the newest snapshot's month, up to which orders were known when it was built;
    give an earlier date after older orders changed.
    """
    months = [m for m in store.partition_values(TRAINING) if m is not None]
    if not months:
        return store.read(TRAINING)
    newest = _date(bought_since or months[-1])
    first = newest.replace(day=1)
    for _ in range(max(monthly.HORIZONS)):
        first = previous_month_start(first)
    bought = materialize(monthly.next_purchases(fact, first))
    return publish_changes(store, TRAINING, lambda rows: monthly.with_labels(rows, bought), ["label1", "label2", "label3"],
                           [m for m in months if m >= first.isoformat()])


def backfill_loyalty(store: TableStore, fact: DataFrame, base: DataFrame) -> DataFrame:
    """Give every stored snapshot its shop's loyalty as it was known at the start of the snapshot's year."""
    flags = materialize(loyalty_plan.shop_loyalty_as_known(fact, base).select("loyalty_year", "shoppartyid", "loyalty"))
    return publish_changes(store, TRAINING, lambda rows: monthly.with_loyalty_of_year(rows, flags), ["loyalty"])


# ---- the daily run ---------------------------------------------------------

def daily_refresh(store: TableStore, src: Sources, as_of) -> DataFrame:
    """Refresh everything in dependency order and report each table's version and rows."""
    if store.exists(FACT):
        refresh_order_fact(store, src, as_of)
    else:
        build_order_fact(store, src)
    fact = store.read(FACT)
    history = reload_device_history(store, src)
    base = reload_installed_base(store, src)
    loyal = reload_shop_loyalty(store, fact, base, _date(as_of).year)
    if store.exists(TRAINING):
        refresh_monthly(store, fact, loyal, as_of)
    else:
        build_monthly(store, fact, loyal, as_of)
    backfill_update_features(store, fact, history)
    names = [FACT, HISTORY, BASE, LOYALTY, TRAINING, SPEND, HEADCOUNT, UPDATES]
    summary = None
    for name in names:
        part = store.read(name).agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(store.version(name)).alias("version"), "rows")
        summary = part if summary is None else summary.unionByName(part)
    return summary
