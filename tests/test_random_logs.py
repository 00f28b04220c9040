"""Laws of the replay on random command logs over the hand-sized snapshot.

The logs are made up by hypothesis for the tests: random actions, roles and
targets, including ids that exist nowhere and offers created in the log.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from listing_analytics.operators import dashboard, replay, workflow
from tests.compare import rows_of_spark
from tests.fixture import commands, tables

ROLES = st.sampled_from(["manager", "manager", "buyer", None])
LISTINGS = st.integers(min_value=1, max_value=6)
OFFERS = st.integers(min_value=1, max_value=8)


def _command():
    price = st.sampled_from([0.0, 80.0, 89.0, 90.0, 150.0])
    return st.one_of(
        st.fixed_dictionaries({"action": st.just("accept_offer"), "offer_id": OFFERS, "role": ROLES}),
        st.fixed_dictionaries({"action": st.just("refuse_offer"), "offer_id": OFFERS, "role": ROLES}),
        st.fixed_dictionaries({"action": st.sampled_from(["sell", "cancel"]), "property_id": LISTINGS,
                               "role": ROLES}),
        st.fixed_dictionaries({"action": st.just("create_offer"), "property_id": LISTINGS, "role": ROLES,
                               "new_offer_id": st.integers(min_value=7, max_value=8), "price": price}),
        st.fixed_dictionaries({"action": st.just("update_offer"), "offer_id": OFFERS, "role": ROLES,
                               "price": price, "set_fields": st.just(["price"])}),
        st.fixed_dictionaries({"action": st.just("update_property"), "property_id": LISTINGS, "role": ROLES,
                               "expected_price": st.sampled_from([50.0, 100.0, 400.0]),
                               "set_fields": st.just(["expected_price"])}),
    )


LOGS = st.lists(_command(), min_size=1, max_size=12)
SLOW = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _replay(snap, cmds):
    return replay.apply_command_log(snap["property"], snap["offer"], snap["property_type"], snap["partner"],
                                    snap["invoice"], snap["invoice_line"], cmds)


@SLOW
@given(log=LOGS)
def test_laws_of_a_random_log(spark, log):
    snap = tables(spark)
    cmds = commands(spark, log)
    batch = _replay(snap, cmds)
    outcomes = batch.outcomes.collect()
    assert sorted(r["seq"] for r in outcomes) == list(range(1, len(log) + 1))
    new_invoices = batch.tables["invoice"].where("id < 0")
    applied_accepts = sum(1 for r in outcomes if r["action"] == "accept_offer" and r["outcome"] == "applied")
    assert new_invoices.count() == applied_accepts
    # No deletes or creates of listings here, so a listing is sold by acceptance at most once.
    per_listing = (batch.tables["offer"].where("status = 'accepted'").join(
        new_invoices.select((-F.col("id")).alias("id")), "id").groupBy("property_id").count())
    assert per_listing.where("count > 1").count() == 0
    counts = dashboard.offers_by_type(batch.tables["offer"], batch.tables["property"], snap["property_type"])
    assert counts.agg(F.sum("offer_count")).first()[0] == batch.tables["offer"].count()


@SLOW
@given(log=st.lists(st.fixed_dictionaries({"action": st.just("accept_offer"), "offer_id": OFFERS,
                                           "role": ROLES}), min_size=1, max_size=8))
def test_random_accepts_match_set_based(spark, log):
    snap = tables(spark)
    cmds = commands(spark, log)
    folded = _replay(snap, cmds)
    direct = workflow.accept_offers(snap["property"], snap["offer"], cmds, snap["invoice"], snap["invoice_line"])
    assert rows_of_spark(folded.outcomes.select("seq", "outcome")) == rows_of_spark(
        direct.outcomes.select("seq", "outcome"))
    for name in ("property", "offer", "invoice", "invoice_line"):
        cols = folded.tables[name].columns
        assert rows_of_spark(folded.tables[name]) == rows_of_spark(direct.tables[name].select(*cols)), name


@SLOW
@given(log=st.lists(st.fixed_dictionaries({"action": st.just("update_property"), "property_id": LISTINGS,
                                           "role": ROLES,
                                           "expected_price": st.sampled_from([50.0, 100.0, 210.0, 400.0]),
                                           "set_fields": st.sampled_from([["expected_price"], ["bedrooms"]]),
                                           "bedrooms": st.sampled_from([1, 3])}),
                    min_size=1, max_size=8))
def test_random_patches_match_set_based(spark, log):
    snap = tables(spark)
    cmds = commands(spark, log)
    folded = _replay(snap, cmds)
    direct = workflow.update_properties(snap["property"], snap["property_type"], cmds)
    assert rows_of_spark(folded.outcomes.select("seq", "outcome")) == rows_of_spark(
        direct.outcomes.select("seq", "outcome"))
    cols = folded.tables["property"].columns
    assert rows_of_spark(folded.tables["property"]) == rows_of_spark(direct.tables["property"].select(*cols))
