"""Replay of a command log whose commands belong together in calls, each applied whole or not at all.

A call may touch many listings, while the replay works on one group of listings at a time.
So the log is folded in rounds. A round takes some calls as failed, leaves out what they do,
and finds all rejections. A call with a rejection in any group has failed, which the next round
takes into account; only groups that a changed verdict can touch are folded again. When no
verdict changes, all are right: the first call with a wrong one would have been judged on the
right state. Each round settles at least the next call in order, and as a rule most of them.

- ``apply_atomic_calls``: a user's like commands of one day; the first rejection ends the call.
- ``apply_strict_uploads``: all of a user's commands of one day; all rejections are reported.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_analytics.operators.replay import fold, new_tables, route_commands
from listing_analytics.operators.workflow import Batch


@dataclass
class AppliedCalls:
    """What became of each call: ``commands`` (with their ``call``), ``rejections`` (``call``, ``seq``, ``outcome``) and new tables."""

    commands: DataFrame
    rejections: DataFrame
    tables: dict[str, DataFrame]


def with_calls(user_action: DataFrame, *keys: Column) -> DataFrame:
    """Add ``call``, the largest seq of the commands with the same ``keys``; NULL equals NULL."""
    key = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(keys)])
    calls = user_action.groupBy(key.alias("_call")).agg(F.max("seq").alias("call"))  # partial per key, so a busy user is a few rows
    return user_action.withColumn("_key", key).join(calls, F.col("_key").eqNullSafe(F.col("_call"))).drop("_key", "_call")


def apply_calls(tables: dict[str, DataFrame], user_action: DataFrame) -> AppliedCalls:
    """Apply the calls of a log (column ``call``) in ascending order, undoing those with a rejected command.

    The commands of a call apply in seq order, each seeing the applied ones before it.
    """
    log = route_commands(tables["property"], tables["offer"], tables["property_type"], tables["partner"], user_action)
    commands, rows = log.commands, log.rows.drop("undone").checkpoint()
    decided = commands.where(F.col("outcome").isNotNull()).select("call", "seq", "outcome")
    members = commands.where(F.col("_g").isNotNull()).select("call", "_g").distinct()
    failed = decided.select("call").distinct().checkpoint()
    found, stale = None, None  # rejections by group, and the groups to fold (again)

    def marked(part: DataFrame) -> DataFrame:
        return part.join(failed.withColumn("undone", F.lit(True)), "call", "left")

    while True:
        part = rows if stale is None else rows.join(stale, "_g", "left_semi")
        new = fold(marked(part), calls=True, rejections_only=True).select("_g", "call", "seq", "outcome")
        found = new if stale is None else found.join(stale, "_g", "left_anti").unionByName(new).checkpoint()
        now = found.select("call").unionByName(decided.select("call")).distinct().checkpoint()
        changed = now.exceptAll(failed).unionByName(failed.exceptAll(now))
        # Where a call has a rejection of its own, it is undone whatever happens elsewhere.
        stale = members.join(changed, "call", "left_semi").join(found, ["call", "_g"], "left_anti").select("_g").distinct().checkpoint()
        failed = now
        if stale.isEmpty():
            break
    folded = fold(marked(rows), calls=True)
    return AppliedCalls(commands, found.select("call", "seq", "outcome").unionByName(decided),
                        new_tables(folded, tables["property"], tables["offer"], tables["invoice"], tables["invoice_line"]))


def apply_atomic_calls(tables: dict[str, DataFrame], user_action: DataFrame) -> Batch:
    """Apply each user call all-or-nothing: a user's commands of one role, action and UTC day.

    Outcomes have ``seq``, ``call_seq`` (the call's largest seq), ``action`` and ``outcome``: 'applied'; or, in
    a failed call, the reason for the command that failed first and 'undone' for the others.
    """
    done = apply_calls(tables, with_calls(user_action, F.col("actor_partner_id"), F.col("role"), F.col("action"), F.to_date("ts")))
    first = done.rejections.groupBy("call").agg(F.min(F.struct("seq", "outcome")).alias("first"))
    outcome = F.when(F.col("first").isNull(), "applied").when(F.col("first.seq") == F.col("seq"), F.col("first.outcome")).otherwise("undone")
    outcomes = done.commands.drop("outcome").join(first, "call", "left").select("seq", F.col("call").alias("call_seq"), "action", outcome.alias("outcome"))
    return Batch(outcomes, done.tables)


@dataclass
class Uploads(Batch):
    """Uploads with their new tables; ``errors`` has every rejected command with its reason."""

    errors: DataFrame | None = None


def apply_strict_uploads(tables: dict[str, DataFrame], user_action: DataFrame) -> Uploads:
    """Apply each user's commands of one UTC day as one upload, which a single rejection keeps out.

    Outcomes have a row per upload: ``actor_partner_id``, ``upload_date``, ``commands``, ``rejected`` and ``published``.
    """
    done = apply_calls(tables, with_calls(user_action, F.col("actor_partner_id"), F.to_date("ts")))
    errors = done.rejections.groupBy("call").agg(F.count("*").alias("rejected"))
    uploads = done.commands.groupBy("call").agg(F.first("actor_partner_id").alias("actor_partner_id"), F.first(F.to_date("ts")).alias("upload_date"), F.count("*").alias("commands"))
    rejected = F.coalesce("rejected", F.lit(0).cast("long"))
    outcomes = uploads.join(errors, "call", "left").select("actor_partner_id", "upload_date", "commands", rejected.alias("rejected"), (rejected == 0).alias("published"))
    return Uploads(outcomes, done.tables, done.rejections.select("seq", F.col("outcome").alias("reason")))
