"""Runnable jobs: each takes a session and the folder holding the raw extracts
(``<folder>/<table>.parquet``) and returns a DataFrame.

Jobs that write tables put them in a fresh warehouse folder under the session's
shared checkpoint folder (``spark.checkpoint.dir``) unless a warehouse root is
given, and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rebuy.operators.relational import materialize
from rebuy.plans import devices, fact as fact_plan, loyalty as loyalty_plan, monthly, pipelines, reports, yearly
from rebuy.plans import model, prospects, validation
from rebuy.session import shared_dir
from rebuy.sources.raw import load_sources
from rebuy.sources.store import TableStore


BACKTEST_DAYS = ("2021-01-15", "2022-01-15", "2023-01-15")


def _store(spark: SparkSession, root: str | None) -> TableStore:
    return TableStore(spark, root or shared_dir(spark, "warehouse"))


def _fact(spark, folder):
    """The fact without ids, for jobs that read it several times."""
    return fact_plan.stored_fact_rows(load_sources(spark, folder))


def _fact_rows(spark, folder):
    """The fact without ids, for reports that read it once: nothing is sorted or staged."""
    return fact_plan.fact_rows(load_sources(spark, folder))


def _snapshots(spark, folder, as_of=monthly.DEFAULT_AS_OF):
    f = _fact(spark, folder)
    return f, monthly.monthly_snapshots(f, as_of)


# ---- order fact and its parts ----------------------------------------------

def sale_lines_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Valid completed sale lines joined to order, line type, buyer, shop, address, item and franchise."""
    return fact_plan.sale_lines_valid(load_sources(spark, folder))


def clean_serials(spark: SparkSession, folder: str) -> DataFrame:
    """Raw, cut and adjusted forms of every order line's typed serial."""
    return reports.clean_serials(load_sources(spark, folder).order_details)


def customer_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's effective customer GUID, shop GUID and shop-owner flag."""
    return reports.customer_roles(load_sources(spark, folder).accounts)


def age_at_order(spark: SparkSession, folder: str) -> DataFrame:
    """Buyer age in whole years at each order (-1 for non-persons, 0 when out of range or unknown)."""
    src = load_sources(spark, folder)
    return reports.age_at_order(src.order_headers, src.accounts)


def product_code_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Family, major and minor codes of each catalogue item."""
    return reports.product_code_parts(load_sources(spark, folder).item_catalog)


def first_purchase_year(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest web-store purchase year per user."""
    return fact_plan.first_purchase_year(load_sources(spark, folder).purchase_log)


def resolve_parties(spark: SparkSession, folder: str) -> DataFrame:
    """Party ids of each fact row's customer and shop from the identity map."""
    return fact_plan.order_fact(load_sources(spark, folder)).select("idx", "bpn", "guid", "shopguid", "partyid", "shoppartyid")


def order_fact_build(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Build and store the order-line fact; returns the stored table."""
    return pipelines.build_order_fact(_store(spark, root), load_sources(spark, folder))


# ---- monthly snapshots and features ------------------------------------------

def month_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Month starts from 2013 to the run month, with distinct orders completed in each."""
    return monthly.month_calendar_orders(spark, load_sources(spark, folder).order_headers)


def monthly_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """One snapshot per device owner and month: last device, its age, purchases to date, labels."""
    return _snapshots(spark, folder)[1]


def snapshot_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot ids, parties, dates and first device purchase."""
    return monthly.snapshot_spine(_snapshots(spark, folder)[1])


def horizon_labels(spark: SparkSession, folder: str) -> DataFrame:
    """3/6/12-month repurchase labels and purchases to date per snapshot."""
    return monthly.horizon_labels(_snapshots(spark, folder)[1])


def spend_by_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Non-device spend per snapshot, family, major and 90-day bucket (long form)."""
    f, s = _snapshots(spark, folder)
    return monthly.spend_by_bucket(s, f)


def spend_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Wide spend: one column per family_major_bucket, one row per snapshot with spend."""
    f, s = _snapshots(spark, folder)
    return monthly.spend_matrix(monthly.spend_by_bucket(s, f))


def shop_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buyers at each snapshot's shop in four 90-day buckets."""
    f, s = _snapshots(spark, folder)
    return monthly.shop_headcount(s, f)


def shop_headcount_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based estimate of shop_headcount for very large shops."""
    f, s = _snapshots(spark, folder)
    return monthly.shop_headcount_approx(s, f)


def monthly_features_build(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rebuild the monthly training, spend and headcount tables; returns training."""
    src = load_sources(spark, folder)
    store = _store(spark, root)
    f = fact_plan.stored_fact_rows(src)
    loyal = loyalty_plan.shop_loyalty(f, devices.installed_base(src.opportunity_list))
    return pipelines.build_monthly(store, f, loyal)


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots and positives per label and snapshot year."""
    return reports.label_distribution(_snapshots(spark, folder)[1])


def repurchase_rate_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """12-month repurchase rate by last device model and device age band."""
    return reports.repurchase_rate_by_model(_snapshots(spark, folder)[1])


def gap_day_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of device age at snapshot, per model."""
    return reports.gap_day_quantiles_approx(_snapshots(spark, folder)[1])


def tied_purchase_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Device purchases of one party at the same instant."""
    return reports.tied_purchase_groups(_fact(spark, folder))


# ---- devices, installed base, loyalty, update features -----------------------

def decode_device_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Hex device ids decoded to 12-character serials, NULL when invalid."""
    return devices.decode_device_ids(load_sources(spark, folder).device_status)


def device_history_reload(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Replace the device history table (latest status per device and release)."""
    return pipelines.reload_device_history(_store(spark, root), load_sources(spark, folder))


def classify_platforms(spark: SparkSession, folder: str) -> DataFrame:
    """Model and tier of each distinct installed-base platform text."""
    return devices.classify_platforms(load_sources(spark, folder).opportunity_list)


def installed_base_reload(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Replace the installed-base table (model, tier, decoded serial, cleaned phone)."""
    return pipelines.reload_installed_base(_store(spark, root), load_sources(spark, folder))


def shop_loyalty_reload(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Replace the loyal-shop table for the default year."""
    src = load_sources(spark, folder)
    f = fact_plan.stored_fact_rows(src)
    return pipelines.reload_shop_loyalty(_store(spark, root), f, devices.installed_base(src.opportunity_list))


def shop_loyalty_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Loyalty flags per shop for every year from 2015 to 2024."""
    src = load_sources(spark, folder)
    return loyalty_plan.shop_loyalty_by_year(fact_plan.stored_fact_rows(src), devices.installed_base(src.opportunity_list))


def release_updates_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Timely software updates per device serial, releases as year.minor."""
    return devices.release_updates(devices.device_history(load_sources(spark, folder).device_status))


def snapshot_serials(spark: SparkSession, folder: str) -> DataFrame:
    """Each snapshot's earliest serial-bearing purchase before its date."""
    f, s = _snapshots(spark, folder)
    return devices.snapshot_serials(s, f)


def update_features(spark: SparkSession, folder: str) -> DataFrame:
    """Update count, recency and span for the device behind each snapshot."""
    src = load_sources(spark, folder)
    f = fact_plan.stored_fact_rows(src)
    s = monthly.monthly_snapshots(f)
    return devices.update_features(devices.snapshot_serials(s, f),
                                   devices.release_updates(devices.device_history(src.device_status)))


def update_features_backfill(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Store update features and write them into the training table; returns its key and feature columns."""
    src = load_sources(spark, folder)
    store = _store(spark, root)
    f = fact_plan.stored_fact_rows(src)
    loyal = loyalty_plan.shop_loyalty(f, devices.installed_base(src.opportunity_list))
    pipelines.build_monthly(store, f, loyal)
    out = pipelines.backfill_update_features(store, f, devices.device_history(src.device_status))
    return out.select("idx", "partyid", "date_predict", *monthly.UPDATE_FEATURE_COLUMNS)


def coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows whose shop, loyalty or update lookups missed."""
    src = load_sources(spark, folder)
    f = fact_plan.stored_fact_rows(src)
    s = monthly.monthly_snapshots(f)
    loyal = loyalty_plan.shop_loyalty(f, devices.installed_base(src.opportunity_list))
    feats = devices.update_features(devices.snapshot_serials(s, f),
                                    devices.release_updates(devices.device_history(src.device_status)))
    return reports.coverage_audit(monthly.with_loyalty(s, loyal), loyal, feats)


# ---- reports -----------------------------------------------------------------

def device_sales_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Device lines, buyers and revenue per month, model and country."""
    return reports.device_sales_monthly(_fact_rows(spark, folder))


def franchise_revenue_yearly(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, revenue, discounts, trade-ins and customers per franchise and year."""
    return reports.franchise_revenue_yearly(_fact_rows(spark, folder))


def shop_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers, lines, devices and spend per shop over the 365 days before the run date."""
    return reports.shop_activity_summary(_fact_rows(spark, folder))


def customer_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """First and last order, lines, devices and active years per party."""
    return reports.customer_tenure(_fact_rows(spark, folder))


def serial_match_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, device lines with a usable serial and how many device history and installed base know."""
    src = load_sources(spark, folder)
    return reports.serial_match_rates(fact_plan.stored_fact_rows(src), devices.device_history(src.device_status),
                                      devices.installed_base(src.opportunity_list))


def release_adoption(spark: SparkSession, folder: str) -> DataFrame:
    """Devices per release, first installation, installs within 90 days and median delay."""
    return reports.release_adoption(release_updates_clean(spark, folder))


def device_update_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Per serial, the releases installed in order and the gaps over a year."""
    return reports.device_update_timeline(release_updates_clean(spark, folder))


def installed_base_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Installed devices per model, tier and upgrade year."""
    return reports.installed_base_by_model(devices.installed_base(load_sources(spark, folder).opportunity_list))


def late_status_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Status reports stored more than 30 days after their update, per release."""
    return reports.late_status_reports(load_sources(spark, folder).device_status)


def identity_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Account keys the identity map resolves to more than one party."""
    return reports.identity_conflicts(load_sources(spark, folder).identity_map)


def orphan_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines missing their order, line type or catalogue item, per franchise."""
    src = load_sources(spark, folder)
    return reports.orphan_order_lines(src.order_details, src.order_headers, src.line_types, src.item_catalog)


def source_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, exact repeats, NULL and distinct first-column values per raw table."""
    return reports.source_quality_report(load_sources(spark, folder))


def sources_load_validated(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load raw tables with their schemas, quarantine rule breakers, report counts."""
    return validation.load_validated(_store(spark, root), load_sources(spark, folder))


def cash_customer_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales on cash and walk-in placeholder customers per franchise, which the strict address filter would drop."""
    return reports.cash_customer_sales(fact_plan.sale_lines_valid(load_sources(spark, folder), keep=("placeholder",)))


def device_replacement_curves(spark: SparkSession, folder: str) -> DataFrame:
    """How long owners keep each device model before they buy another device."""
    return reports.device_replacement_curves(_fact_rows(spark, folder))


def serial_corrections_propose(spark: SparkSession, folder: str) -> DataFrame:
    """A correction for each mistyped device serial that nearly equals one known device of its franchise."""
    src = load_sources(spark, folder)
    return devices.propose_serials(materialize(fact_plan.fact_rows(src)), materialize(devices.device_history(src.device_status)))


# ---- yearly examples ---------------------------------------------------------

def upgrade_positives(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat device purchases from 2014 on as positive yearly examples."""
    return yearly.upgrade_positives(_fact(spark, folder))


def carried_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Active owners without a device purchase, carried forward every year."""
    return yearly.carried_negatives(_fact(spark, folder))


def yearly_examples(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly training table: one example per party and year with its prior device."""
    src = load_sources(spark, folder)
    f = fact_plan.stored_fact_rows(src)
    loyal = loyalty_plan.shop_loyalty(f, devices.installed_base(src.opportunity_list))
    return yearly.yearly_training(yearly.yearly_candidates(f), f, loyal)


def yearly_label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Positive and negative yearly examples per year."""
    f = _fact(spark, folder)
    return reports.yearly_label_distribution(yearly.yearly_examples(yearly.yearly_candidates(f), f))


def yearly_spend_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Wide non-device spend per yearly candidate (party, ordinal, label)."""
    f = _fact(spark, folder)
    return yearly.yearly_spend(yearly.yearly_candidates(f), f)


def yearly_shop_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buyers at each yearly example's shop in four 90-day buckets."""
    src = load_sources(spark, folder)
    f = fact_plan.stored_fact_rows(src)
    loyal = loyalty_plan.shop_loyalty(f, devices.installed_base(src.opportunity_list))
    return yearly.yearly_headcount(yearly.yearly_training(yearly.yearly_candidates(f), f, loyal), f)


def yearly_features_build(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rebuild the yearly training, spend and headcount tables; returns training."""
    src = load_sources(spark, folder)
    f = fact_plan.stored_fact_rows(src)
    loyal = loyalty_plan.shop_loyalty(f, devices.installed_base(src.opportunity_list))
    return yearly.build_yearly(_store(spark, root), f, loyal)


def _yearly_with_updates(spark: SparkSession, folder: str, root: str | None) -> tuple[DataFrame, DataFrame]:
    """The stored yearly training table with its update features filled in, and the loyalty it was built with."""
    src = load_sources(spark, folder)
    store = _store(spark, root)
    f = fact_plan.stored_fact_rows(src)
    loyal = materialize(loyalty_plan.shop_loyalty(f, devices.installed_base(src.opportunity_list)))
    yearly.build_yearly(store, f, loyal)
    history = devices.device_history(src.device_status)
    return pipelines.backfill_update_features(store, f, history, yearly.TRAINING, yearly.UPDATES), loyal


def yearly_update_features_backfill(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write software-update features into the yearly training table; returns its keys and feature columns."""
    training, _ = _yearly_with_updates(spark, folder, root)
    return training.select("partyid", "year_predict", "date_predict", *monthly.UPDATE_FEATURE_COLUMNS)


def yearly_coverage_audit(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Yearly examples whose shop, loyalty, serial or update lookups missed, per label."""
    return reports.yearly_coverage_audit(*_yearly_with_updates(spark, folder, root))


def monthly_loyalty_backfill(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Give each stored monthly snapshot the shop loyalty known at the start of its own year."""
    src = load_sources(spark, folder)
    store = _store(spark, root)
    f, base = fact_plan.stored_fact_rows(src), materialize(devices.installed_base(src.opportunity_list))
    pipelines.build_monthly(store, f, loyalty_plan.shop_loyalty(f, base))
    return pipelines.backfill_loyalty(store, f, base).select("idx", "partyid", "shoppartyid", "date_predict", "year_predict", "loyalty")


# ---- repurchase model --------------------------------------------------------

def repurchase_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on earlier monthly snapshots, hold out a year, score all. Each snapshot has its own year's loyalty."""
    src = load_sources(spark, folder)
    f, base = fact_plan.stored_fact_rows(src), materialize(devices.installed_base(src.opportunity_list))
    known = loyalty_plan.shop_loyalty_as_known(f, base)
    training, spend, headcount = monthly.monthly_tables(f, known.where("loyalty_year IS NULL"))
    feats = devices.update_features(devices.snapshot_serials(training, f),
                                    devices.release_updates(devices.device_history(src.device_status)))
    training = monthly.with_loyalty_of_year(pipelines.update_training_features(training, feats), known)
    activity = prospects.known_features(f, monthly.DEFAULT_AS_OF)
    table, columns = model.feature_table(training, spend, headcount, activity, prospects.FEATURES)
    return model.train_and_score(table, columns)


def repurchase_prospects(spark: SparkSession, folder: str, as_of: str = monthly.DEFAULT_AS_OF) -> DataFrame:
    """This month's device owners, ranked per franchise by their chance to buy another device within 12 months."""
    return prospects.repurchase_prospects(materialize(_fact_rows(spark, folder)), as_of)


def repurchase_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the buyers of past years stood in each tenth of that year's list of prospects."""
    return prospects.repurchase_backtest(materialize(_fact_rows(spark, folder)), BACKTEST_DAYS)


# ---- the daily run -------------------------------------------------------------

def daily_refresh_run(spark: SparkSession, folder: str, root: str | None = None,
                      as_of: str = monthly.DEFAULT_AS_OF) -> DataFrame:
    """Refresh every table in dependency order; returns each table's version and row count."""
    return pipelines.daily_refresh(_store(spark, root), load_sources(spark, folder), as_of)
