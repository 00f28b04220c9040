"""All-or-nothing publication of table batches.

A batch (one or more tables that belong together, such as the listing, offer
and invoice snapshots after a command batch) is written under
``<root>/<name>/v=<version>/attempt=<id>/<table>``. Only after every table is
written is an empty commit marker created under ``<root>/<name>/_commits/``;
readers resolve a batch through its marker, so they never see a half written
batch, and a failed attempt simply leaves an unmarked folder. Markers are
found by listing a folder through the Hadoop file-system API, which costs no
Spark job. Nothing is deleted or overwritten: each attempt has its own folder.

Versions are strings that sort in publication order (run dates, zero-padded
sequence numbers). Publishing a version that is already committed is a no-op,
which makes reruns idempotent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from listing_analytics.session import new_run_id

COMMITS = "_commits"


def _fs(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` (HDFS, object stores, local files)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def _children(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """(name, modification time) of the visible entries of a folder; empty when it is absent."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [(st.getPath().getName(), st.getModificationTime()) for st in fs.listStatus(jpath)
            if not st.getPath().getName().startswith(("_", "."))]


def _winners(spark: SparkSession, root: str, name: str) -> dict[str, str]:
    """The attempt that counts for each committed version: the one marked first."""
    found: dict[str, tuple[int, str]] = {}
    for entry, mtime in _children(spark, f"{root}/{name}/{COMMITS}"):
        if entry.startswith("v=") and "@" in entry:
            version, attempt = entry[2:].rsplit("@", 1)
            found[version] = min(found.get(version, (mtime, attempt)), (mtime, attempt))
    return {version: attempt for version, (_, attempt) in sorted(found.items())}


def _commit(spark: SparkSession, root: str, name: str, version: str, attempt: str) -> dict:
    tables = sorted(n for n, _ in _children(spark, f"{root}/{name}/v={version}/attempt={attempt}"))
    return {"version": version, "attempt": attempt, "tables": tables}


def commits(spark: SparkSession, root: str, name: str) -> list[dict]:
    """Committed versions of ``name``, oldest first. A metadata listing, no Spark job."""
    return [_commit(spark, root, name, *found) for found in _winners(spark, root, name).items()]


def latest_commit(spark: SparkSession, root: str, name: str, up_to: str | None = None) -> dict | None:
    """The last committed version, or the last one that sorts no later than ``up_to``."""
    found = [c for c in _winners(spark, root, name).items() if up_to is None or c[0] <= up_to]
    return _commit(spark, root, name, *found[-1]) if found else None


def find_commit(spark: SparkSession, root: str, name: str, version: str) -> dict | None:
    attempt = _winners(spark, root, name).get(version)
    return _commit(spark, root, name, version, attempt) if attempt else None


def table_path(root: str, name: str, commit: dict, table: str) -> str:
    return f"{root}/{name}/v={commit['version']}/attempt={commit['attempt']}/{table}"


def read_commit(spark: SparkSession, root: str, name: str, commit: dict) -> dict[str, DataFrame]:
    return {t: spark.read.parquet(table_path(root, name, commit, t)) for t in commit["tables"]}


def read_latest(spark: SparkSession, root: str, name: str) -> dict[str, DataFrame] | None:
    c = latest_commit(spark, root, name)
    return read_commit(spark, root, name, c) if c else None


def publish(spark: SparkSession, root: str, name: str, version: str, tables: dict[str, DataFrame],
            folders: dict[str, str] | None = None) -> dict:
    """Write ``tables`` as version ``version`` of ``name`` and commit them together.

    Every table is written (each write is one Spark job with its own commit
    protocol) before an empty marker ``_commits/v=<version>@<attempt>`` is
    created; readers only follow markers. Returns the commit record. An
    already committed version is left as it is, and if another writer commits
    the version while this one still writes, the other's record is returned.
    ``folders`` names for some tables the column whose values get a folder each.
    """
    if "@" in version or "/" in version:
        raise ValueError(f"version {version!r} may not contain '@' or '/'")
    done = find_commit(spark, root, name, version)
    if done:
        return done
    attempt = new_run_id()
    base = f"{root}/{name}/v={version}/attempt={attempt}"
    for table, df in tables.items():
        by = [folders[table]] if folders and table in folders else []
        df.write.mode("errorifexists").partitionBy(*by).parquet(f"{base}/{table}")
    fs, marker = _fs(spark, f"{root}/{name}/{COMMITS}/v={version}@{attempt}")
    fs.create(marker, False).close()
    return find_commit(spark, root, name, version)


def timestamp_version(now: dt.datetime | None = None) -> str:
    """A version label that sorts by publication time."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%fZ")


