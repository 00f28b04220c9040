"""Ready-to-run queries over a folder of snapshot tables.

Each function takes ``(spark, path)``, scans the tables it needs from
``path`` with their declared schemas, applies the operators with their
default parameters and returns a lazy DataFrame. Parameterised variants are
the operator functions themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listing_analytics.operators import dashboard as dash
from listing_analytics.operators import (estimates, listing_types, lists, market, models, name_index, replay, report,
                                         reporting, validation, workflow)
from listing_analytics.sources.commands import distinct_commands
from listing_analytics.plans import archive, jobs, listing_store, publish
from listing_analytics.session import new_run_id, shared_root
from listing_analytics.streaming import jobs as streams
from listing_analytics.streaming import alerts, report_log
from listing_analytics.sources.tables import read_table


def _t(spark: SparkSession, path: str, *names: str):
    out = [read_table(spark, path, n) for n in names]
    return out[0] if len(out) == 1 else out


def _report(spark: SparkSession, path: str) -> DataFrame:
    prop, offer = _t(spark, path, "property", "offer")
    return report.property_report(prop, offer)


# --- report and joins -------------------------------------------------------

def property_report(spark: SparkSession, path: str) -> DataFrame:
    return _report(spark, path)


def property_offer_join(spark: SparkSession, path: str) -> DataFrame:
    prop, offer = _t(spark, path, "property", "offer")
    return report.property_offer_join(prop, offer)


def with_labels(spark: SparkSession, path: str) -> DataFrame:
    offer, prop, partner, ptype = _t(spark, path, "offer", "property", "partner", "property_type")
    return report.with_labels(offer, prop, partner, ptype)


def nest_offers(spark: SparkSession, path: str) -> DataFrame:
    prop, offer = _t(spark, path, "property", "offer")
    return report.nest_offers(prop, offer)


def nest_properties(spark: SparkSession, path: str) -> DataFrame:
    ptype, prop = _t(spark, path, "property_type", "property")
    return report.nest_properties(ptype, prop)


def listing_detail(spark: SparkSession, path: str) -> DataFrame:
    prop, offer, ptype, partner = _t(spark, path, "property", "offer", "property_type", "partner")
    return report.listing_detail(prop, offer, ptype, partner)


# --- dashboard --------------------------------------------------------------

def search_count(spark: SparkSession, path: str) -> DataFrame:
    return dash.search_count(_t(spark, path, "property"), dash.sold_this_month_conditions())


def avg_selling_price(spark: SparkSession, path: str) -> DataFrame:
    return dash.avg_selling_price(_t(spark, path, "property"))


def dashboard_kpis(spark: SparkSession, path: str) -> DataFrame:
    return dash.dashboard_kpis(_t(spark, path, "property"))


def offers_per_property(spark: SparkSession, path: str) -> DataFrame:
    return dash.offers_per_property(_t(spark, path, "offer"))


def offers_by_type(spark: SparkSession, path: str) -> DataFrame:
    offer, prop, ptype = _t(spark, path, "offer", "property", "property_type")
    return dash.offers_by_type(offer, prop, ptype)


def sold_invoices(spark: SparkSession, path: str) -> DataFrame:
    prop, inv = _t(spark, path, "property", "invoice")
    return dash.sold_invoices(prop, inv)


def invoice_revenue_by_month(spark: SparkSession, path: str) -> DataFrame:
    prop, inv = _t(spark, path, "property", "invoice")
    return dash.invoice_revenue_by_month(prop, inv).select("month", "revenue")


def selling_revenue_by_month(spark: SparkSession, path: str) -> DataFrame:
    return dash.selling_revenue_by_month(_t(spark, path, "property")).select("month", "revenue")


def monthly_revenue(spark: SparkSession, path: str) -> DataFrame:
    prop, inv = _t(spark, path, "property", "invoice")
    return dash.monthly_revenue(prop, inv)


# --- reporting --------------------------------------------------------------

def report_pivot(spark: SparkSession, path: str) -> DataFrame:
    return reporting.report_pivot(_report(spark, path))


def report_pivot_wide(spark: SparkSession, path: str) -> DataFrame:
    return reporting.report_pivot_wide(_report(spark, path))


def report_trend(spark: SparkSession, path: str) -> DataFrame:
    return reporting.report_trend(_report(spark, path))


def report_grouped(spark: SparkSession, path: str) -> DataFrame:
    return reporting.report_grouped(_report(spark, path))


def properties_grouped(spark: SparkSession, path: str) -> DataFrame:
    return reporting.properties_grouped(_t(spark, path, "property"))


def read_group(spark: SparkSession, path: str) -> DataFrame:
    return reporting.read_group(
        _t(spark, path, "property"), [("state", "=", "sold"), ("selling_price", ">", 0)],
        ["property_type_id"], [("count", None, "count"), ("avg", "selling_price", "avg_selling_price")])


def offer_funnel(spark: SparkSession, path: str) -> DataFrame:
    return reporting.offer_funnel(_t(spark, path, "offer"))


def buyer_summary(spark: SparkSession, path: str) -> DataFrame:
    offer, inv, partner = _t(spark, path, "offer", "invoice", "partner")
    return reporting.buyer_summary(offer, inv, partner)


# --- market -----------------------------------------------------------------

def offer_response_time(spark: SparkSession, path: str) -> DataFrame:
    offer, prop = _t(spark, path, "offer", "property")
    return market.offer_response_time(offer, prop)


def monthly_inventory(spark: SparkSession, path: str) -> DataFrame:
    return market.monthly_inventory(_t(spark, path, "property"))


def time_to_sell_curve(spark: SparkSession, path: str) -> DataFrame:
    return market.time_to_sell_curve(_t(spark, path, "property"))


def price_trend(spark: SparkSession, path: str) -> DataFrame:
    return market.price_trend(_t(spark, path, "property"))


def leads_for_refused_buyers(spark: SparkSession, path: str) -> DataFrame:
    return market.leads_for_refused_buyers(*_t(spark, path, "offer", "property"))


def comparable_sales(spark: SparkSession, path: str) -> DataFrame:
    return market.comparable_sales(_t(spark, path, "property"))


# --- lists and work queues --------------------------------------------------

def property_list(spark: SparkSession, path: str) -> DataFrame:
    prop, ptype = _t(spark, path, "property", "property_type")
    return lists.property_list(prop, ptype)


def offer_list(spark: SparkSession, path: str) -> DataFrame:
    offer, prop, partner = _t(spark, path, "offer", "property", "partner")
    return lists.offer_list(offer, prop, partner)


def type_list(spark: SparkSession, path: str) -> DataFrame:
    ptype, prop = _t(spark, path, "property_type", "property")
    return lists.type_list(ptype, prop)


def report_list(spark: SparkSession, path: str) -> DataFrame:
    return lists.report_list(_report(spark, path), _t(spark, path, "property_type"))


def default_order(spark: SparkSession, path: str) -> DataFrame:
    prop, offer = _t(spark, path, "property", "offer")
    return lists.default_order(prop, offer, report.property_report(prop, offer))


def filter_by_state(spark: SparkSession, path: str) -> DataFrame:
    return lists.filter_by_state(_t(spark, path, "property"))


def search_listings(spark: SparkSession, path: str) -> DataFrame:
    prop, ptype = _t(spark, path, "property", "property_type")
    return lists.search_listings(prop, ptype)


def read_by_ids(spark: SparkSession, path: str) -> DataFrame:
    prop, offer = _t(spark, path, "property", "offer")
    return lists.read_by_ids(prop, lists.accepted_listing_ids(offer))


def search_read(spark: SparkSession, path: str) -> DataFrame:
    return lists.search_read(_t(spark, path, "offer"), lists.overdue_conditions(),
                             ["id", "property_id", "deadline"])


def created_this_month(spark: SparkSession, path: str) -> DataFrame:
    return lists.created_this_month(_report(spark, path))


def actionable_offers(spark: SparkSession, path: str) -> DataFrame:
    offer, prop = _t(spark, path, "offer", "property")
    return lists.actionable_offers(offer, prop)


def acceptable_offers(spark: SparkSession, path: str) -> DataFrame:
    offer, prop = _t(spark, path, "offer", "property")
    return lists.acceptable_offers(offer, prop)


def property_action_flags(spark: SparkSession, path: str) -> DataFrame:
    return lists.property_action_flags(_t(spark, path, "property"))


def expiry_forecast(spark: SparkSession, path: str) -> DataFrame:
    offer, prop = _t(spark, path, "offer", "property")
    return lists.expiry_forecast(offer, prop)


# --- validation -------------------------------------------------------------

def price_floor_violations(spark: SparkSession, path: str) -> DataFrame:
    return validation.price_floor_violations(_t(spark, path, "property"))


def field_violations(spark: SparkSession, path: str) -> DataFrame:
    prop, offer, ptype = _t(spark, path, "property", "offer", "property_type")
    return validation.field_violations(prop, offer, ptype)


def reference_violations(spark: SparkSession, path: str) -> DataFrame:
    prop, offer, ptype, inv, partner = _t(spark, path, "property", "offer", "property_type", "invoice", "partner")
    return validation.reference_violations(prop, offer, ptype, inv, partner)


def validation_report(spark: SparkSession, path: str) -> DataFrame:
    prop, offer, ptype, inv, partner = _t(spark, path, "property", "offer", "property_type", "invoice", "partner")
    return validation.validation_report(prop, offer, ptype, inv, partner)


def sale_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    prop, inv = _t(spark, path, "property", "invoice")
    return validation.sale_reconciliation(prop, inv)


def authorize_commands(spark: SparkSession, path: str) -> DataFrame:
    cmds = distinct_commands(_t(spark, path, "user_action"))
    return validation.authorize_commands(cmds).select("seq", "action", "role", "allowed", "reason")


# --- workflow ---------------------------------------------------------------

def mark_sold(spark: SparkSession, path: str) -> DataFrame:
    prop, ua = _t(spark, path, "property", "user_action")
    return workflow.mark_sold(prop, ua).outcomes


def cancel_properties(spark: SparkSession, path: str) -> DataFrame:
    prop, ua = _t(spark, path, "property", "user_action")
    return workflow.cancel_properties(prop, ua).outcomes


def refuse_offers(spark: SparkSession, path: str) -> DataFrame:
    offer, ua = _t(spark, path, "offer", "user_action")
    return workflow.refuse_offers(offer, ua).outcomes


def delete_offers(spark: SparkSession, path: str) -> DataFrame:
    offer, ua = _t(spark, path, "offer", "user_action")
    return workflow.delete_offers(offer, ua).outcomes


def delete_properties(spark: SparkSession, path: str) -> DataFrame:
    prop, offer, ua = _t(spark, path, "property", "offer", "user_action")
    return workflow.delete_properties(prop, offer, ua).outcomes


def create_properties(spark: SparkSession, path: str) -> DataFrame:
    prop, ptype, ua = _t(spark, path, "property", "property_type", "user_action")
    return workflow.create_properties(prop, ptype, ua).outcomes


def create_offers(spark: SparkSession, path: str) -> DataFrame:
    offer, prop, partner, ua = _t(spark, path, "offer", "property", "partner", "user_action")
    return workflow.create_offers(offer, prop, partner, ua).outcomes


def update_offers(spark: SparkSession, path: str) -> DataFrame:
    offer, partner, ua = _t(spark, path, "offer", "partner", "user_action")
    return workflow.update_offers(offer, partner, ua).outcomes


def update_properties(spark: SparkSession, path: str) -> DataFrame:
    prop, ptype, ua = _t(spark, path, "property", "property_type", "user_action")
    return workflow.update_properties(prop, ptype, ua).outcomes


def accept_offers(spark: SparkSession, path: str) -> DataFrame:
    prop, offer, ua = _t(spark, path, "property", "offer", "user_action")
    return workflow.accept_offers(prop, offer, ua).outcomes


def refuse_competing(spark: SparkSession, path: str) -> DataFrame:
    return workflow.refuse_competing(_t(spark, path, "offer"))


def issue_invoices(spark: SparkSession, path: str) -> DataFrame:
    offer, prop = _t(spark, path, "offer", "property")
    return workflow.issue_invoices(offer, prop).outcomes


def compute_deadline(spark: SparkSession, path: str) -> DataFrame:
    return workflow.compute_deadline(_t(spark, path, "offer"))


def inverse_deadline(spark: SparkSession, path: str) -> DataFrame:
    return workflow.inverse_deadline(_t(spark, path, "offer"))


def duplicate_properties(spark: SparkSession, path: str) -> DataFrame:
    return workflow.duplicate_properties(_t(spark, path, "property"))


def duplicate_offers(spark: SparkSession, path: str) -> DataFrame:
    offer, prop = _t(spark, path, "offer", "property")
    return workflow.duplicate_offers(offer, prop).select("id", "property_id", "partner_id", "price", "status",
                                                         "validity", "deadline")


def _replay(spark: SparkSession, path: str):
    tables = _t(spark, path, "property", "offer", "property_type", "partner", "invoice", "invoice_line",
                "user_action")
    return replay.apply_command_log(*tables)


def apply_command_log(spark: SparkSession, path: str) -> DataFrame:
    return _replay(spark, path).outcomes


def rejection_summary(spark: SparkSession, path: str) -> DataFrame:
    return replay.rejection_summary(_replay(spark, path).outcomes)


def listing_change_feed(spark: SparkSession, path: str) -> DataFrame:
    return replay.listing_changes(_t(spark, path, "property"), _replay(spark, path).tables["property"])


def listing_price_history(spark: SparkSession, path: str) -> DataFrame:
    return _replay(spark, path).price_history


def merge_property_types(spark: SparkSession, path: str) -> DataFrame:
    return listing_types.merge_property_types(*_t(spark, path, "property_type", "property")).outcomes


# --- estimates --------------------------------------------------------------

def approx_distinct_bidders_by_type(spark: SparkSession, path: str) -> DataFrame:
    offer, prop = _t(spark, path, "offer", "property")
    return estimates.approx_distinct_bidders_by_type(offer, prop)


def approx_price_quantiles_by_type(spark: SparkSession, path: str) -> DataFrame:
    offer, prop = _t(spark, path, "offer", "property")
    return estimates.approx_price_quantiles_by_type(offer, prop)


def approx_days_to_sell_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return estimates.approx_days_to_sell_quantiles(_report(spark, path))


# --- models -----------------------------------------------------------------

def selling_price_model(spark: SparkSession, path: str) -> DataFrame:
    return models.selling_price_model(_t(spark, path, "property")).predictions


def selling_price_model_quality(spark: SparkSession, path: str) -> DataFrame:
    return models.selling_price_model(_t(spark, path, "property")).metrics


def offer_acceptance_model(spark: SparkSession, path: str) -> DataFrame:
    offer, prop = _t(spark, path, "offer", "property")
    return models.offer_acceptance_model(offer, prop).predictions


def offer_acceptance_model_quality(spark: SparkSession, path: str) -> DataFrame:
    offer, prop = _t(spark, path, "offer", "property")
    return models.offer_acceptance_model(offer, prop).metrics


# --- jobs -------------------------------------------------------------------

def _run_root(spark: SparkSession) -> str:
    """A fresh output folder for one run, under the session's shared root."""
    return f"{shared_root(spark)}/runs/{new_run_id()}"


def _snapshot(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, path, n) for n in jobs.SNAPSHOT_TABLES}


def published_report(spark: SparkSession, path: str) -> DataFrame:
    """The report, written as a named table and read back from its published version."""
    prop, offer = _t(spark, path, "property", "offer")
    return jobs.publish_report(spark, prop, offer, _run_root(spark))


def published_accept_offers(spark: SparkSession, path: str) -> DataFrame:
    return jobs.accept_offers(spark, _snapshot(spark, path), _t(spark, path, "user_action"), _run_root(spark))


def published_command_log(spark: SparkSession, path: str) -> DataFrame:
    outcomes, _ = jobs.apply_command_log(spark, _snapshot(spark, path), _t(spark, path, "user_action"),
                                         _run_root(spark))
    return outcomes


def published_atomic_calls(spark: SparkSession, path: str) -> DataFrame:
    return jobs.apply_atomic_calls(spark, _snapshot(spark, path), _t(spark, path, "user_action"), _run_root(spark))


def published_strict_uploads(spark: SparkSession, path: str) -> DataFrame:
    return jobs.apply_strict_uploads(spark, _snapshot(spark, path), _t(spark, path, "user_action"), _run_root(spark))


def published_name_index(spark: SparkSession, path: str) -> DataFrame:
    """Write the index from name pieces to listings and count the listings of each piece."""
    root = _run_root(spark)
    index = name_index.stored_order(name_index.name_pieces(_t(spark, path, "property")))
    commit = publish.publish(spark, root, "name_index", "batch", {"pieces": index})
    return name_index.piece_counts(publish.read_commit(spark, root, "name_index", commit)["pieces"])


def stored_listing_report(spark: SparkSession, path: str) -> DataFrame:
    """Store listings and offers by listing and read the report from there."""
    prop, offer = _t(spark, path, "property", "offer")
    return listing_store.stored_report(listing_store.store_by_listing(spark, prop, offer, _run_root(spark), f"by_listing_{new_run_id()}"))


def _published(spark: SparkSession, name: str, batch: workflow.Batch) -> DataFrame:
    return jobs.publish_batch(spark, batch, _run_root(spark), name)


def published_mark_sold(spark: SparkSession, path: str) -> DataFrame:
    prop, ua = _t(spark, path, "property", "user_action")
    return _published(spark, "mark_sold", workflow.mark_sold(prop, ua))


def published_cancel_properties(spark: SparkSession, path: str) -> DataFrame:
    prop, ua = _t(spark, path, "property", "user_action")
    return _published(spark, "cancel_properties", workflow.cancel_properties(prop, ua))


def published_refuse_offers(spark: SparkSession, path: str) -> DataFrame:
    offer, ua = _t(spark, path, "offer", "user_action")
    return _published(spark, "refuse_offers", workflow.refuse_offers(offer, ua))


def published_delete_offers(spark: SparkSession, path: str) -> DataFrame:
    offer, ua = _t(spark, path, "offer", "user_action")
    return _published(spark, "delete_offers", workflow.delete_offers(offer, ua))


def published_delete_properties(spark: SparkSession, path: str) -> DataFrame:
    prop, offer, ua = _t(spark, path, "property", "offer", "user_action")
    return _published(spark, "delete_properties", workflow.delete_properties(prop, offer, ua))


def published_create_properties(spark: SparkSession, path: str) -> DataFrame:
    prop, ptype, ua = _t(spark, path, "property", "property_type", "user_action")
    return _published(spark, "create_properties", workflow.create_properties(prop, ptype, ua))


def published_create_offers(spark: SparkSession, path: str) -> DataFrame:
    offer, prop, partner, ua = _t(spark, path, "offer", "property", "partner", "user_action")
    return _published(spark, "create_offers", workflow.create_offers(offer, prop, partner, ua))


def published_update_offers(spark: SparkSession, path: str) -> DataFrame:
    offer, partner, ua = _t(spark, path, "offer", "partner", "user_action")
    return _published(spark, "update_offers", workflow.update_offers(offer, partner, ua))


def published_update_properties(spark: SparkSession, path: str) -> DataFrame:
    prop, ptype, ua = _t(spark, path, "property", "property_type", "user_action")
    return _published(spark, "update_properties", workflow.update_properties(prop, ptype, ua))


def published_issue_invoices(spark: SparkSession, path: str) -> DataFrame:
    offer, prop, inv, lines = _t(spark, path, "offer", "property", "invoice", "invoice_line")
    batch = workflow.issue_invoices(offer, prop, invoice=inv, invoice_line=lines)
    root = _run_root(spark)
    tables = {**{k: batch.tables[k] for k in ("property", "invoice", "invoice_line")}, "issued": batch.outcomes}
    commit = publish.publish(spark, root, "issue_invoices", "batch", tables)
    return publish.read_commit(spark, root, "issue_invoices", commit)["issued"]


def published_merge_property_types(spark: SparkSession, path: str) -> DataFrame:
    batch = listing_types.merge_property_types(*_t(spark, path, "property_type", "property"))
    root = _run_root(spark)
    commit = publish.publish(spark, root, "merge_property_types", "batch", {**batch.tables, "merges": batch.outcomes})
    return publish.read_commit(spark, root, "merge_property_types", commit)["merges"]


def archive_closed_listings(spark: SparkSession, path: str) -> DataFrame:
    """Move listings closed before the default cutoff into the archive of a new run."""
    return archive.archive_closed_listings(spark, *_t(spark, path, "property", "offer"), _run_root(spark), "batch")


def withdraw_user_commands(spark: SparkSession, path: str) -> DataFrame:
    """Publish the tables without the busiest user's commands, and what changes for the other users."""
    log, root = _t(spark, path, "user_action"), _run_root(spark)
    batch = replay.withdraw_user_commands(_snapshot(spark, path), log, replay.busiest_user(log))
    commit = publish.publish(spark, root, "withdrawn", "batch", {**batch.tables, "changed": batch.outcomes})
    return publish.read_commit(spark, root, "withdrawn", commit)["changed"]


def published_duplicate_properties(spark: SparkSession, path: str) -> DataFrame:
    prop = _t(spark, path, "property")
    return jobs.append_rows(spark, prop, workflow.duplicate_properties(prop), _run_root(spark),
                            "duplicate_properties", "property")


def published_duplicate_offers(spark: SparkSession, path: str) -> DataFrame:
    offer, prop = _t(spark, path, "offer", "property")
    clones = jobs.append_rows(spark, offer, workflow.duplicate_offers(offer, prop), _run_root(spark),
                              "duplicate_offers", "offer")
    return clones.select("id", "property_id", "partner_id", "price", "status", "validity", "deadline")


def daily_offer_expiry(spark: SparkSession, path: str) -> DataFrame:
    return jobs.daily_offer_expiry(spark, _t(spark, path, "offer"), _run_root(spark))


def expiry_backfill(spark: SparkSession, path: str) -> DataFrame:
    return jobs.expiry_backfill(spark, _t(spark, path, "offer"), _run_root(spark))


def ingest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return jobs.ingest_snapshot(spark, path, _run_root(spark))


def dashboard_refresh(spark: SparkSession, path: str) -> DataFrame:
    prop, offer, ptype, inv = _t(spark, path, "property", "offer", "property_type", "invoice")
    return jobs.dashboard_refresh(spark, prop, offer, ptype, inv, _run_root(spark))


def nightly_batch(spark: SparkSession, path: str) -> DataFrame:
    return jobs.nightly_batch(spark, path, _run_root(spark))


# --- streaming --------------------------------------------------------------

def stream_dashboard_kpis(spark: SparkSession, path: str) -> DataFrame:
    return streams.dashboard_kpis(spark, path, _run_root(spark))


def stream_daily_new_offers(spark: SparkSession, path: str) -> DataFrame:
    return streams.daily_new_offers(spark, path, _run_root(spark))


def stream_report_update(spark: SparkSession, path: str) -> DataFrame:
    return streams.report_update(spark, path, _run_root(spark))


def stream_command_apply(spark: SparkSession, path: str) -> DataFrame:
    return streams.command_apply(spark, path, _run_root(spark))


def stream_offer_expiry(spark: SparkSession, path: str) -> DataFrame:
    return streams.offer_expiry(spark, path, _run_root(spark))


def stream_report_from_log(spark: SparkSession, path: str) -> DataFrame:
    return report_log.report_from_log(spark, path, _run_root(spark))


def outbid_alerts(spark: SparkSession, path: str) -> DataFrame:
    return alerts.outbid_alerts(spark, path, _run_root(spark))
