"""Which captures a dated blocklist covered at the time they were fetched.

List events become intervals in which an entry was active. Each capture's URL
gives the keys that an entry could have: its host, the parent domains and the
path prefixes. An equi-join on the key with a bound on the time then finds the
entries active at the fetch. A key's intervals don't overlap, so a capture meets
an entry at most once, and the join can be split where one host has many captures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def active_intervals(events: DataFrame) -> DataFrame:
    """(entry, active_from, active_to) from events (entry, action, at).

    ``action`` is add or remove; others are ignored, as are rows with a NULL. Of
    events at the same time, a removal holds. Repeated additions change nothing.
    ``active_to`` is exclusive, and NULL while the entry is still active.
    """
    clean = events.select(
        F.lower(F.trim("entry")).alias("entry"), F.lower("action").alias("action"), F.col("at").cast("timestamp").alias("at")
    ).where("entry <> '' and at is not null and action in ('add', 'remove')")
    states = clean.groupBy("entry", "at").agg(F.min(F.col("action") == "add").alias("active"))
    order = Window.partitionBy("entry").orderBy("at")
    changes = states.withColumn("before", F.lag("active", 1, False).over(order)).where("active <> before")
    return (
        changes.withColumn("active_to", F.lead("at").over(order))
        .where("active")
        .select("entry", F.col("at").alias("active_from"), "active_to")
    )


def _keys(url: Column) -> Column:
    """Domains that hold the URL's host, and the host with each prefix of the path."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    path = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*/+([^?#]*)", 1)
    labels = F.split(F.rtrim(host, F.lit(".")), r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    steps = F.filter(F.split(F.lower(path), "/+"), lambda s: s != "")
    prefixes = F.transform(
        steps, lambda _, i: F.concat_ws("/", F.array_join(labels, "."), F.array_join(F.slice(steps, F.lit(1), i + 1), "/"))
    )
    return F.when(host != "", F.array_distinct(F.concat(domains, prefixes)))


def filter_captures(captures: DataFrame, events: DataFrame, id_col: str = "capture_id") -> DataFrame:
    """Judge every capture by the entries that were active when it was fetched.

    ``captures`` has ``id_col`` (unique), url and fetched_at. An entry is a domain,
    which covers its subdomains, or a host with a path prefix of whole segments;
    letter case doesn't matter. Returns ``id_col``, url, fetched_at, blocked,
    n_entries and entry (the longest one that applied, of equals the first).
    Captures without a host or a time are never blocked.
    """
    rows = captures.select(F.col(id_col).alias("id"), "url", F.col("fetched_at").cast("timestamp").alias("fetched_at"))
    keyed = rows.where("fetched_at is not null").select("id", "fetched_at", F.explode(_keys(F.col("url"))).alias("entry"))
    active = (F.col("fetched_at") >= F.col("active_from")) & (
        F.col("active_to").isNull() | (F.col("fetched_at") < F.col("active_to"))
    )
    hits = (
        keyed.join(active_intervals(events), "entry")
        .where(active)
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n_entries"), F.min(F.struct(-F.length("entry"), "entry")).alias("best"))
    )
    return rows.join(hits, "id", "left").select(
        F.col("id").alias(id_col), "url", "fetched_at",
        F.col("best").isNotNull().alias("blocked"),
        F.coalesce("n_entries", F.lit(0)).alias("n_entries"),
        F.col("best.entry").alias("entry"),
    )
