"""Jobs publish all-or-nothing, rerun idempotently and resume where they stopped."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from listing_analytics.operators import workflow
from listing_analytics.plans import jobs
from listing_analytics.plans import publish as P
from listing_analytics.sources.tables import SchemaMismatch, read_table
from tests.compare import rows_of_spark


def test_uncommitted_attempt_is_invisible(spark, scratch):
    df = spark.range(3)
    df.write.parquet(f"{scratch}/t/v=1/attempt=abandoned/rows")
    assert P.read_latest(spark, scratch, "t") is None
    P.publish(spark, scratch, "t", "1", {"rows": df})
    assert P.read_latest(spark, scratch, "t")["rows"].count() == 3
    P.publish(spark, scratch, "t", "1", {"rows": spark.range(10)})
    assert P.read_latest(spark, scratch, "t")["rows"].count() == 3


def test_competing_writers_get_the_same_commit(spark, scratch, monkeypatch):
    first = []

    def overtaken():
        monkeypatch.undo()
        first.append(P.publish(spark, scratch, "t", "1", {"rows": spark.range(3)}))
        return "late"

    monkeypatch.setattr(P, "new_run_id", overtaken)
    assert P.publish(spark, scratch, "t", "1", {"rows": spark.range(10)}) == first[0]
    assert P.read_latest(spark, scratch, "t")["rows"].count() == 3


def test_daily_expiry_rerun_changes_nothing(spark, sf_small, scratch):
    offer = read_table(spark, sf_small, "offer")
    first = jobs.daily_offer_expiry(spark, offer, scratch, dt.date(2026, 6, 20))
    changed = first.where("status = 'expired'").count() - offer.where("status = 'expired'").count()
    assert changed == offer.where("status is null and deadline < date'2026-06-20'").count()
    assert first.count() == offer.count()
    again = jobs.daily_offer_expiry(spark, offer, scratch, dt.date(2026, 6, 20))
    earlier = jobs.daily_offer_expiry(spark, first, scratch, dt.date(2026, 6, 1))
    assert rows_of_spark(again) == rows_of_spark(first) == rows_of_spark(earlier)


def test_daily_expiry_finds_offers_made_since_the_last_run(spark, sf_small, scratch):
    offer = read_table(spark, sf_small, "offer")
    first = jobs.daily_offer_expiry(spark, offer.where("id % 3 = 0"), scratch, dt.date(2026, 6, 20))
    current = first.unionByName(offer.where("id % 3 != 0"))
    second = jobs.daily_offer_expiry(spark, current, scratch, dt.date(2026, 6, 21))
    assert second.count() == offer.count()
    assert second.where("status is null and deadline < date'2026-06-21'").isEmpty()


def test_backfill_matches_single_run_and_expiry_dates(spark, sf_small, scratch):
    offer = read_table(spark, sf_small, "offer")
    start, end = dt.date(2026, 6, 1), dt.date(2026, 6, 10)
    out = jobs.expiry_backfill(spark, offer, f"{scratch}/a", start, end)
    single = workflow.expire_offers(offer, end, dt.datetime(2026, 6, 10))
    final = P.read_latest(spark, f"{scratch}/a", "offer_expiry")["offer"]
    assert rows_of_spark(final.drop("write_date")) == rows_of_spark(single.drop("write_date"))
    want = (offer.where("status is null and deadline is not null and deadline < date'2026-06-10'")
            .select("id", "deadline", F.greatest(F.lit(start), F.date_add("deadline", 1)).alias("expired_on")))
    assert rows_of_spark(out) == rows_of_spark(want)


def test_backfill_resumes_after_a_stop(spark, sf_small, scratch):
    offer = read_table(spark, sf_small, "offer")
    jobs.expiry_backfill(spark, offer, scratch, dt.date(2026, 6, 1), dt.date(2026, 6, 4))
    resumed = jobs.expiry_backfill(spark, offer, scratch, dt.date(2026, 6, 1), dt.date(2026, 6, 8))
    fresh = jobs.expiry_backfill(spark, offer, f"{scratch}/fresh", dt.date(2026, 6, 1), dt.date(2026, 6, 8))
    assert rows_of_spark(resumed) == rows_of_spark(fresh)


def test_backfill_writes_what_a_day_changes_and_keeps_every_snapshot(spark, sf_small, scratch):
    offer = read_table(spark, sf_small, "offer").where("id % 3 = 0")
    offer = offer.unionByName(offer.where("status is null").limit(3))  # made up: some rows come twice
    jobs.expiry_backfill(spark, offer, scratch, dt.date(2026, 6, 1), dt.date(2026, 6, 5))
    runs = P.commits(spark, scratch, "offer_expiry")
    written = [sum(df.count() for df in P.read_commit(spark, scratch, "offer_expiry", c).values()) for c in runs]
    assert len(runs) == 5 and sum(written) < 2.5 * offer.count()
    want = offer
    for day in range(1, 6):
        want = workflow.expire_offers(want, dt.date(2026, 6, day), dt.datetime(2026, 6, day))
        assert rows_of_spark(jobs.offer_snapshot(spark, scratch, dt.date(2026, 6, day))) == rows_of_spark(want)


def test_ingest_counts_and_schema_check(spark, odd_dir, scratch):
    out = {r["table_name"]: r for r in jobs.ingest_snapshot(spark, odd_dir, scratch).collect()}
    assert set(out) == set(jobs.SNAPSHOT_TABLES)
    for r in out.values():
        assert r["rows_read"] == r["rows_kept"] + r["rows_quarantined"]
    assert out["partner"]["rows_quarantined"] == 0 and out["invoice"]["rows_quarantined"] == 0
    assert out["property"]["rows_quarantined"] > 0
    # Made up for the test: a copy whose offer prices are stored as text.
    drifted = f"{scratch}/drifted"
    os.mkdir(drifted)
    for name in jobs.SNAPSHOT_TABLES:
        shutil.copyfile(f"{odd_dir}/{name}.parquet", f"{drifted}/{name}.parquet")
    table = pq.read_table(f"{odd_dir}/offer.parquet")
    table = table.set_column(table.schema.get_field_index("price"), "price",
                             pa.array([str(x) for x in table.column("price").to_pylist()]))
    pq.write_table(table, f"{drifted}/offer.parquet")
    with pytest.raises(SchemaMismatch):
        jobs.ingest_snapshot(spark, drifted, f"{scratch}/drift_out")
    assert P.read_latest(spark, f"{scratch}/drift_out", "ingest") is None


def test_nightly_rerun_changes_nothing(spark, sf_small, scratch):
    first = jobs.nightly_batch(spark, sf_small, scratch)
    again = jobs.nightly_batch(spark, sf_small, scratch)
    assert rows_of_spark(first) == rows_of_spark(again)
    assert first.count() == first.select("id").distinct().count()


PUBLISHED = ["mark_sold", "cancel_properties", "refuse_offers", "delete_offers", "delete_properties",
             "create_properties", "create_offers", "update_offers", "update_properties", "issue_invoices",
             "duplicate_properties", "duplicate_offers", "accept_offers"]


@pytest.mark.parametrize("name", PUBLISHED)
def test_published_batch_equals_the_query(spark, sf_small, name):
    from listing_analytics.plans import queries
    published = getattr(queries, f"published_{name}")(spark, sf_small)
    assert rows_of_spark(published) == rows_of_spark(getattr(queries, name)(spark, sf_small))
