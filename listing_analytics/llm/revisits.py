"""Web-archive "not modified" records resolved to the full response they stand for.

A crawler that asks for a page it already has may get "304 Not Modified" and then
stores a revisit record without a body. ``resolve_revisits`` finds, for each such
record, the latest earlier full response of the same canonical address (an as-of
join), checks that both speak of the same version of the page, and merges the
headers: those of the revisit replace the stored ones, except for headers that
describe the body or the connection.

The as-of join is one ordered scan in range partitions, so an address with a
third of all records spreads over many tasks. Bodies take no part in it; the
result names the record that holds the body.

Records need ``record_id``, ``url``, ``captured`` (timestamp), ``kind`` (``response`` or
``revisit``) and ``headers`` (a map; names in any case). A revisit without an address
or a time, or without an earlier response, is ``unresolved``; rows of other kinds are
ignored. Responses captured at the same moment as a revisit aren't earlier; of
several at one moment the one with the largest ``record_id`` counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_analytics.functions.ranking import latest_writes

#: Headers of the stored response that a "not modified" answer may not replace.
KEPT_HEADERS = [
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade",
]


def canonical_url(url: Column) -> Column:
    """Address without scheme, default port, fragment and trailing slash; host in lower case; query terms sorted."""
    text = F.trim(url.cast("string"))
    rest = F.regexp_replace(F.regexp_replace(text, r"(?s)#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^([^/?]*)", 1)), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(rest, r"(?s)^[^?]*\?(.*)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _lower_names(headers: Column) -> Column:
    """The headers with names in lower case; of a name given twice, the last value in name order counts."""
    entries = F.array_sort(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))))
    pairs = F.transform(entries, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(pairs, lambda e: e["key"]))
    return F.map_from_entries(F.transform(names, lambda n: F.struct(n, F.element_at(F.filter(pairs, lambda e: e["key"] == n), -1)["value"])))


def _same_version(new: Column, old: Column) -> Column:
    """Entity tags agree (weak comparison); without both tags, modification times agree; without those either, true."""
    def tag(headers: Column) -> Column:
        return F.regexp_replace(headers["etag"], "^W/", "")

    return F.coalesce(tag(new) == tag(old), new["last-modified"] == old["last-modified"], F.lit(True))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit: ``record_id``, ``url``, ``captured``, ``status``, ``response_id``, ``response_captured``, ``headers``.

    ``status`` is ``resolved``, ``changed`` (the earlier response is another version, so its
    body doesn't stand for this visit) or ``unresolved``. Only resolved rows have merged
    ``headers``, by names in lower case; ``changed`` rows still name the response.
    """
    kind = F.lower(F.trim("kind"))
    seen = records.where(kind.isin("response", "revisit")).select(
        "record_id", "url", "captured", canonical_url(F.col("url")).alias("_address"), (kind == "response").alias("_full"), _lower_names(F.col("headers")).alias("_headers"))
    seen = seen.withColumn("_order", F.struct("captured", "_full", "record_id"))
    usable = F.col("_full") & F.col("captured").isNotNull() & F.col("_address").isNotNull()
    response = F.struct("record_id", "captured", F.col("_headers").alias("headers"))
    found = latest_writes(seen, ["_address"], "_order", {"response": (usable, response)}, inclusive=False)
    old = F.when(F.col("captured").isNotNull() & F.col("_address").isNotNull(), F.col("_last_response")["v"])
    found = found.where(~F.col("_full")).withColumn("_old", old)

    new, stored = F.col("_headers"), F.col("_old")["headers"]
    status = F.when(F.col("_old").isNull(), "unresolved").when(_same_version(new, stored), "resolved").otherwise("changed")
    fresh = F.map_filter(new, lambda name, _: ~name.isin(KEPT_HEADERS))
    merged = F.map_concat(F.map_filter(stored, lambda name, _: ~F.coalesce(F.map_contains_key(fresh, name), F.lit(False))), fresh)
    return found.withColumn("status", status).select(
        "record_id", "url", "captured", "status", F.col("_old")["record_id"].alias("response_id"), F.col("_old")["captured"].alias("response_captured"),
        F.when(F.col("status") == "resolved", merged).alias("headers"))
