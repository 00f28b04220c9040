"""Scheduled jobs: ingest, replay, expiry, report and dashboard publication.

Every job reads its inputs, writes its outputs through ``publish`` (all
tables of a run become visible together, or none) and is idempotent: a run
whose version is already committed returns the committed result without
recomputing it. Jobs that iterate (the expiry backfill, the chunked replay)
read each step's input back from the previous step's published tables, which
both cuts lineage and lets a stopped job resume at the first unwritten step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.functions.dates import DEFAULT_AS_OF, DEFAULT_TZ
from listing_analytics.functions.format import format_amount
from listing_analytics.operators import calls
from listing_analytics.operators import dashboard as dash
from listing_analytics.operators import replay, report, validation, workflow
from listing_analytics.plans import publish as P
from listing_analytics.sources.tables import check_schema, load_tables, read_table

SNAPSHOT_TABLES = ("property_type", "partner", "property", "offer", "invoice", "invoice_line")
DEFAULT_RUN_DATE = dt.date(2026, 6, 20)
DEFAULT_NIGHTLY_DATE = dt.date(2026, 10, 1)


def _day(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


# --- report -----------------------------------------------------------------

def publish_report(spark: SparkSession, property_df: DataFrame, offer: DataFrame, root: str,
                   version: str | None = None) -> DataFrame:
    """Build the per-listing report and publish it as table ``report``; returns the published rows."""
    rep = report.property_report(property_df, offer)
    commit = P.publish(spark, root, "report", version or P.timestamp_version(), {"report": rep})
    return P.read_commit(spark, root, "report", commit)["report"]


# --- expiry -----------------------------------------------------------------

def offer_snapshot(spark: SparkSession, root: str, day) -> DataFrame:
    """The offers as the expiry run of ``day``, or else the last one before it, left them.

    A run publishes either the whole table (``offer``) or only the offers that it ``expired``. The
    snapshot of the latter kind is the last whole table, with the offers due since then replaced
    by those that the runs in between expired.
    """
    runs = [c for c in P.commits(spark, root, "offer_expiry") if c["version"] <= _day(day).isoformat()]
    whole = max(i for i, c in enumerate(runs) if "offer" in c["tables"])
    offer = P.read_commit(spark, root, "offer_expiry", runs[whole])["offer"]
    if whole == len(runs) - 1:
        return offer
    expired = spark.read.schema(offer.schema).parquet(*[P.table_path(root, "offer_expiry", c, "expired") for c in runs[whole + 1:]])
    return offer.where(~workflow.is_due(runs[-1]["version"])).unionByName(expired)


def daily_offer_expiry(spark: SparkSession, offer: DataFrame, root: str, run_date=DEFAULT_RUN_DATE,
                       run_time=None, whole: bool = True) -> DataFrame:
    """Expire overdue pending offers of ``offer`` and publish the next offer snapshot as version ``run_date``.

    ``offer`` is the current table, with the offers made since the last run. A date that is already
    committed is not run again: its snapshot is returned. Unless ``whole``, only the expired offers are
    written; then ``offer`` must be the snapshot of the last run (see ``offer_snapshot``).
    """
    day = _day(run_date)
    if not P.find_commit(spark, root, "offer_expiry", day.isoformat()):
        rows = {"offer": offer} if whole else {"expired": offer.where(workflow.is_due(day))}
        P.publish(spark, root, "offer_expiry", day.isoformat(), {t: workflow.expire_offers(df, day, run_time) for t, df in rows.items()})
    return offer_snapshot(spark, root, day)


def expiry_backfill(spark: SparkSession, offer: DataFrame, root: str, start=dt.date(2026, 6, 1),
                    end=dt.date(2026, 6, 30)) -> DataFrame:
    """Run the daily expiry for every date from ``start`` to ``end`` and report when each offer expired.

    Each day reads the previous day's published snapshot; a stopped backfill
    resumes at the first date with no committed snapshot. The run time of a
    date is its midnight, so an expired offer's new write_date names its run.
    The first and the last day write the whole table and the days between what
    they change, so the bytes written don't grow with the number of days.
    """
    first, last = _day(start), _day(end)
    day, final = first, offer
    while day <= last:
        final = daily_offer_expiry(spark, final, root, day, dt.datetime.combine(day, dt.time()), whole=day in (first, last))
        day += dt.timedelta(days=1)
    before = offer.where(F.col("status").isNull()).select("id")
    changed = final.join(before, "id", "left_semi").where(F.col("status") == "expired")
    return changed.select("id", "deadline", F.to_date("write_date").alias("expired_on"))


# --- ingest -----------------------------------------------------------------

def ingest_snapshot(spark: SparkSession, src: str, root: str, version: str = "ingest") -> DataFrame:
    """Read the raw snapshot with fixed schemas, quarantine rows that break a rule, publish.

    A schema mismatch in any file fails the job before anything is written.
    Returns one row per table: rows read, kept and quarantined.
    """
    for name in SNAPSHOT_TABLES:
        check_schema(spark, src, name)
    raw = load_tables(spark, src, SNAPSHOT_TABLES)
    problems = (validation.field_violations(raw["property"], raw["offer"], raw["property_type"])
                .select("table_name", "id", F.concat_ws(":", "column_name", "kind").alias("reason"))
                .unionByName(validation.reference_violations(raw["property"], raw["offer"], raw["property_type"],
                                                             raw["invoice"], raw["partner"])
                             .select("table_name", "id", F.concat_ws(":", "column_name", F.lit("missing_reference"))
                                     .alias("reason"))))
    quarantine = problems.groupBy("table_name", "id").agg(F.sort_array(F.collect_set("reason")).alias("reasons"))
    quarantine = quarantine.checkpoint()
    outputs = {"quarantine": quarantine}
    for name in SNAPSHOT_TABLES:
        bad = quarantine.where(F.col("table_name") == name).select("id")
        outputs[name] = raw[name].join(bad, "id", "left_anti")
    commit = P.publish(spark, root, "ingest", version, outputs)
    return ingest_summary(spark, raw, P.read_commit(spark, root, "ingest", commit)["quarantine"])


def ingest_summary(spark: SparkSession, raw: dict[str, DataFrame], quarantine: DataFrame) -> DataFrame:
    """Rows read, kept and quarantined per table, one aggregate pass per table."""
    parts = []
    for name in SNAPSHOT_TABLES:
        bad = quarantine.where(F.col("table_name") == name).select("id", F.lit(True).alias("_q"))
        flagged = raw[name].select("id").join(bad, "id", "left")
        parts.append(flagged.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_q")).alias("q")).select(
            F.lit(name).alias("table_name"), F.col("n").cast("bigint").alias("rows_read"),
            (F.col("n") - F.col("q")).cast("bigint").alias("rows_kept"),
            F.col("q").cast("bigint").alias("rows_quarantined")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- dashboard --------------------------------------------------------------

def dashboard_figures(property_df: DataFrame, offer: DataFrame, property_type: DataFrame, invoice: DataFrame,
                      as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ) -> dict[str, DataFrame]:
    """The three dashboard tables, each as (section, label, value, formatted)."""
    kpis = dash.dashboard_kpis(property_df, as_of, tz)
    names = ["total_properties", "for_sale", "sold_this_month", "avg_selling_price_all", "avg_selling_price_month"]
    stacked = kpis.select(F.explode(F.array(*[F.struct(F.lit(n).alias("label"), F.col(n).cast("double")
                                                       .alias("value")) for n in names])).alias("k"))
    kpi = stacked.select(F.lit("kpi").alias("section"), "k.label", "k.value")
    revenue = dash.monthly_revenue(property_df, invoice, as_of, tz).select(
        F.lit("revenue").alias("section"), F.col("month").alias("label"), F.col("revenue").alias("value"))
    by_type = dash.offers_by_type(offer, property_df, property_type).select(
        F.lit("offers_by_type").alias("section"), "label", F.col("offer_count").cast("double").alias("value"))
    return {name: df.withColumn("formatted", format_amount(F.col("value")))
            for name, df in (("kpi", kpi), ("revenue", revenue), ("offers_by_type", by_type))}


def dashboard_refresh(spark: SparkSession, property_df: DataFrame, offer: DataFrame, property_type: DataFrame,
                      invoice: DataFrame, root: str, as_of=DEFAULT_AS_OF, tz: str = DEFAULT_TZ,
                      version: str | None = None) -> DataFrame:
    """Publish the KPI, revenue and offers-by-type tables together; returns all figures."""
    figures = dashboard_figures(property_df, offer, property_type, invoice, as_of, tz)
    commit = P.publish(spark, root, "dashboard", version or P.timestamp_version(), figures)
    tables = P.read_commit(spark, root, "dashboard", commit)
    return tables["kpi"].unionByName(tables["revenue"]).unionByName(tables["offers_by_type"])


# --- command log ------------------------------------------------------------

def _seq_version(seq: int) -> str:
    return f"{seq:020d}"


def apply_command_log(spark: SparkSession, tables: dict[str, DataFrame], user_action: DataFrame, root: str,
                      chunks: int = 1) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Replay the log in ``chunks`` seq ranges, committing snapshots after each range.

    Progress is committed by seq: a restart reads the last committed batch and
    continues with the commands after its highest seq, so no seq is applied
    twice. Returns (outcomes of every seq, final snapshots).
    """
    bounds = user_action.agg(F.min("seq"), F.max("seq")).first()
    if bounds[0] is None:
        return spark.createDataFrame([], "seq bigint, action string, outcome string"), tables
    lo, hi = bounds
    step = max(1, -(-(hi - lo + 1) // chunks))
    edges = list(range(lo - 1, hi, step)) + [hi]
    for upper in edges[1:]:
        if P.find_commit(spark, root, "commands", _seq_version(upper)):
            continue
        last = P.latest_commit(spark, root, "commands")
        state = P.read_commit(spark, root, "commands", last) if last else tables
        done_seq = int(last["version"]) if last else lo - 1
        part = user_action.where((F.col("seq") > done_seq) & (F.col("seq") <= upper))
        batch = replay.apply_command_log(state["property"], state["offer"], tables["property_type"],
                                         tables["partner"], state["invoice"], state["invoice_line"], part)
        out = {**{k: batch.tables[k] for k in ("property", "offer", "invoice", "invoice_line")},
               "outcomes": batch.outcomes, "rejected": batch.rejected}
        P.publish(spark, root, "commands", _seq_version(upper), out)
    commits = P.commits(spark, root, "commands")
    outcomes = None
    for c in commits:
        o = P.read_commit(spark, root, "commands", c)["outcomes"]
        outcomes = o if outcomes is None else outcomes.unionByName(o)
    final = P.read_commit(spark, root, "commands", commits[-1])
    return outcomes, {**tables, **{k: final[k] for k in ("property", "offer", "invoice", "invoice_line")}}


def apply_atomic_calls(spark: SparkSession, tables: dict[str, DataFrame], user_action: DataFrame, root: str,
                       version: str = "batch") -> DataFrame:
    """Apply each user call all-or-nothing; publish the new tables, all outcomes and the failed calls with their reasons."""
    done = calls.apply_atomic_calls(tables, user_action)
    failed = done.outcomes.where(~F.col("outcome").isin("applied", "undone")).select("call_seq", "seq", F.col("outcome").alias("reason"))
    commit = P.publish(spark, root, "atomic_calls", version, {**done.tables, "outcomes": done.outcomes, "failed_calls": failed})
    return P.read_commit(spark, root, "atomic_calls", commit)["outcomes"]


def apply_strict_uploads(spark: SparkSession, tables: dict[str, DataFrame], user_action: DataFrame, root: str,
                         version: str = "batch") -> DataFrame:
    """Apply each user's day of commands as one upload; publish the new tables, the uploads and every rejected command."""
    done = calls.apply_strict_uploads(tables, user_action)
    commit = P.publish(spark, root, "strict_uploads", version, {**done.tables, "uploads": done.outcomes, "rejected": done.errors})
    return P.read_commit(spark, root, "strict_uploads", commit)["uploads"]


def accept_offers(spark: SparkSession, tables: dict[str, DataFrame], user_action: DataFrame, root: str,
                  version: str = "accept") -> DataFrame:
    """Apply accept commands and publish the offer, listing, invoice and rejection tables together."""
    batch = workflow.accept_offers(tables["property"], tables["offer"], user_action, tables["invoice"],
                                   tables["invoice_line"])
    out = {k: batch.tables[k] for k in ("property", "offer", "invoice", "invoice_line")}
    out.update(outcomes=batch.outcomes, rejected=batch.rejected)
    commit = P.publish(spark, root, "accept", version, out)
    return P.read_commit(spark, root, "accept", commit)["outcomes"]


def publish_batch(spark: SparkSession, batch: workflow.Batch, root: str, name: str,
                  version: str = "batch") -> DataFrame:
    """Publish a command batch's new tables, outcomes and rejected commands together.

    Returns the outcomes as published.
    """
    tables = {**batch.tables, "outcomes": batch.outcomes, "rejected": batch.rejected}
    commit = P.publish(spark, root, name, version, tables)
    return P.read_commit(spark, root, name, commit)["outcomes"]


def append_rows(spark: SparkSession, table: DataFrame, rows: DataFrame, root: str, name: str,
                table_name: str, version: str = "batch") -> DataFrame:
    """Publish ``table`` with ``rows`` appended (and the rows on their own); returns the rows."""
    commit = P.publish(spark, root, name, version, {table_name: table.unionByName(rows), "appended": rows})
    return P.read_commit(spark, root, name, commit)["appended"]


# --- nightly ----------------------------------------------------------------

def nightly_batch(spark: SparkSession, src: str, root: str, run_date=DEFAULT_NIGHTLY_DATE,
                  tz: str = DEFAULT_TZ) -> DataFrame:
    """Ingest, replay the log, expire overdue offers, republish report and dashboard.

    Each stage publishes under ``<root>/<run_date>/`` before the next starts;
    a committed stage is not run again, so a restart continues at the first
    unfinished stage and a rerun changes nothing. Returns the final report.
    """
    day = _day(run_date)
    base = f"{root}/nightly/{day.isoformat()}"
    ingest_snapshot(spark, src, base, version="done")
    clean = P.read_latest(spark, base, "ingest")
    ua = read_table(spark, src, "user_action", check=True)
    _, state = apply_command_log(spark, clean, ua, base)
    expired = daily_offer_expiry(spark, state["offer"], base, day)
    rep = publish_report(spark, state["property"], expired, base, version="done")
    as_of = dt.datetime.combine(day, dt.time())
    dashboard_refresh(spark, state["property"], expired, clean["property_type"], state["invoice"], base,
                      as_of=as_of, tz=tz, version="done")
    return rep
