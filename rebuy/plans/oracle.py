"""Reference SQL for the jobs, in plain join-then-filter form, for checking the
Spark plans against an independent engine (DuckDB) over the same Parquet tables.

Each ``<name>.sql`` beside this module holds one SELECT; it may read the raw
tables by name and the results of the fragments it depends on (listed in
``DEPENDS``), which ``compose`` prepends as common table expressions.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

HERE = Path(__file__).parent

# Fragment -> fragments it reads, in dependency order.
DEPENDS: dict[str, list[str]] = {
    "sale_lines_valid": [],
    "serial_forms": [],
    "clean_serials": ["serial_forms"],
    "order_fact": ["sale_lines_valid", "serial_forms"],
    "monthly_snapshots": ["order_fact"],
    "spend_by_bucket": ["order_fact", "monthly_snapshots"],
    "shop_headcount": ["order_fact", "monthly_snapshots"],
    "device_history": [],
    "decode_device_ids": [],
    "classify_platforms": [],
    "installed_base": [],
    "release_updates_clean": ["device_history"],
    "snapshot_serials": ["order_fact", "monthly_snapshots"],
    "update_features": ["snapshot_serials", "release_updates_clean"],
    "shop_loyalty": ["order_fact", "installed_base"],
    "device_sales_monthly": ["order_fact"],
    "franchise_revenue_yearly": ["order_fact"],
    "shop_activity_summary": ["order_fact"],
    "customer_tenure": ["order_fact"],
    "tied_purchase_groups": ["order_fact"],
    "serial_match_rates": ["order_fact", "device_history", "installed_base"],
    "label_distribution": ["order_fact", "monthly_snapshots"],
    "repurchase_rate_by_model": ["order_fact", "monthly_snapshots"],
    "release_adoption": ["device_history", "release_updates_clean"],
    "device_update_timeline": ["device_history", "release_updates_clean"],
    "installed_base_by_model": ["installed_base"],
    "upgrade_positives": ["order_fact"],
    "carried_negatives": ["order_fact"],
    "shop_loyalty_by_year": ["order_fact", "installed_base"],
    "yearly_examples": ["order_fact", "installed_base", "shop_loyalty", "carried_negatives"],
    "coverage_audit": ["order_fact", "monthly_snapshots", "installed_base", "shop_loyalty", "device_history",
                       "release_updates_clean", "snapshot_serials", "update_features"],
    "monthly_training": ["order_fact", "monthly_snapshots", "installed_base", "shop_loyalty"],
    "yearly_shop_headcount": ["order_fact", "installed_base", "shop_loyalty", "carried_negatives",
                              "yearly_examples"],
}

# Query name -> (fragment, final SELECT over the fragment, or None for the fragment itself).
QUERIES: dict[str, tuple[str, str | None]] = {
    "sale_lines_valid": ("sale_lines_valid", None),
    "order_fact_build": ("order_fact", None),
    "resolve_parties": ("order_fact", "SELECT idx, bpn, guid, shopguid, partyid, shoppartyid FROM order_fact"),
    "clean_serials": ("clean_serials", None),
    "customer_roles": ("customer_roles", None),
    "age_at_order": ("age_at_order", None),
    "product_code_parts": ("product_code_parts", None),
    "first_purchase_year": ("first_purchase_year", None),
    "month_calendar": ("month_calendar", None),
    "monthly_snapshots": ("monthly_snapshots", None),
    "snapshot_spine": ("monthly_snapshots",
                       "SELECT idx, partyid, date_predict, first_di_purchase FROM monthly_snapshots"),
    "horizon_labels": ("monthly_snapshots",
                       "SELECT idx, partyid, date_predict, di_purchased, label1, label2, label3 FROM monthly_snapshots"),
    "spend_by_bucket": ("spend_by_bucket", None),
    "shop_headcount": ("shop_headcount", None),
    "label_distribution": ("label_distribution", None),
    "repurchase_rate_by_model": ("repurchase_rate_by_model", None),
    "tied_purchase_groups": ("tied_purchase_groups", None),
    "decode_device_ids": ("decode_device_ids", None),
    "device_history_reload": ("device_history", None),
    "classify_platforms": ("classify_platforms", None),
    "installed_base_reload": ("installed_base", None),
    "shop_loyalty_reload": ("shop_loyalty", None),
    "release_updates_clean": ("release_updates_clean", None),
    "snapshot_serials": ("snapshot_serials", None),
    "update_features": ("update_features", None),
    "device_sales_monthly": ("device_sales_monthly", None),
    "franchise_revenue_yearly": ("franchise_revenue_yearly", None),
    "shop_activity_summary": ("shop_activity_summary", None),
    "customer_tenure": ("customer_tenure", None),
    "serial_match_rates": ("serial_match_rates", None),
    "release_adoption": ("release_adoption", None),
    "device_update_timeline": ("device_update_timeline", None),
    "installed_base_by_model": ("installed_base_by_model", None),
    "late_status_reports": ("late_status_reports", None),
    "identity_conflicts": ("identity_conflicts", None),
    "orphan_order_lines": ("orphan_order_lines", None),
    "source_quality_report": ("source_quality_report", None),
    "sources_load_validated": ("sources_load_validated", None),
    "upgrade_positives": ("upgrade_positives", None),
    "carried_negatives": ("carried_negatives", None),
    "shop_loyalty_by_year": ("shop_loyalty_by_year", None),
    "yearly_examples": ("yearly_examples", None),
    "coverage_audit": ("coverage_audit", None),
    "monthly_features_build": ("monthly_training", None),
    "update_features_backfill": ("update_features", """
SELECT s.idx, s.partyid, s.date_predict, u.serialnumber_fuzzy, u.update_count, u.last_update_distance,
       u.update_frequency, u.has_serial
FROM monthly_snapshots s JOIN update_features u ON u.idx = s.idx
"""),
    "yearly_label_distribution": ("yearly_examples", """
SELECT year_predict, count(*) AS examples, count(*) FILTER (WHERE label = 1) AS positives,
       count(*) FILTER (WHERE label = 0) AS negatives
FROM yearly_examples GROUP BY year_predict
"""),
    "yearly_shop_headcount": ("yearly_shop_headcount", None),
}


def query_sql(query: str) -> str:
    """Reference SQL of a registered query."""
    frag, final = QUERIES[query]
    return compose(frag, final)


@cache
def fragment(name: str) -> str:
    return (HERE / f"{name}.sql").read_text().strip().rstrip(";")


def _closure(name: str, seen: list[str]) -> list[str]:
    for dep in DEPENDS.get(name, []):
        if dep not in seen:
            _closure(dep, seen)
            seen.append(dep)
    return seen


def compose(name: str, final_sql: str | None = None) -> str:
    """Full SQL of ``name`` (or of ``final_sql`` reading ``name``'s closure)."""
    deps = _closure(name, [])
    body = final_sql if final_sql is not None else fragment(name)
    if final_sql is not None:
        deps = deps + [name]
    if not deps:
        return body
    body = f"SELECT * FROM (\n{body}\n)"
    ctes = ",\n".join(f"{d} AS (\n{fragment(d)}\n)" for d in deps)
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))
