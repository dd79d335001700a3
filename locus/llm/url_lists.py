"""URL filtering by lists as they stood when a page was fetched.

List changes are dated: an entry is blocked, allowed or removed from some time on. Each
change holds until the next one for the same entry, which gives validity intervals.
Every capture is joined as of its fetch time with the intervals of its host, the
domains above it and the folders of its path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def url_keys(url: Column) -> Column:
    """Entries that could cover a URL: its host, each domain above it, and host with each leading part of the path."""
    rest = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    place = F.regexp_extract(rest, r"^([^?#]*)", 1)
    host = F.lower(F.regexp_replace(F.regexp_extract(place, r"^([^/]*)", 1), r"^.*@|:\d*$|\.(?=:\d*$|$)", ""))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    folders = F.filter(F.split(F.regexp_extract(place, r"^[^/]*/?(.*)$", 1), "/"), lambda x: x != "")
    paths = F.transform(folders, lambda _, i: F.concat(host, F.lit("/"), F.array_join(F.slice(folders, F.lit(1), i + 1), "/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths))).otherwise(F.array().cast("array<string>"))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """From dated changes (entry, action, changed_at), when each entry was blocked or allowed.

    Actions are `block`, `allow` and `remove`. Of changes at one time, `allow` counts
    before `block`, and both before `remove`. Changes with a null or another action are
    ignored. Returns entry, action, valid_from and valid_until (null: still valid).
    """
    rank = F.when(F.col("action") == "allow", 3).when(F.col("action") == "block", 2).when(F.col("action") == "remove", 1)
    known = changes.select(F.lower(F.regexp_replace("entry", "/+$", "")).alias("entry"), "changed_at", rank.alias("rank")).dropna()
    known = known.groupBy("entry", "changed_at").agg(F.max("rank").alias("rank"))
    until = F.lead("changed_at").over(W.partitionBy("entry").orderBy("changed_at"))
    action = F.when(F.col("rank") == 3, "allow").otherwise("block")
    return known.select("entry", "rank", F.col("changed_at").alias("valid_from"), until.alias("valid_until")).where("rank > 1").select("entry", action.alias("action"), "valid_from", "valid_until")


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Decide for every capture whether the lists blocked it when it was fetched.

    `captures` has page_id (unique), url and fetched_at. The longest entry that was
    valid at that time decides. Returns page_id, url, fetched_at, blocked, and the
    deciding entry with the start of its validity, null if there was none. A null or
    broken URL and a null fetch time match no entry and aren't blocked. Host names and
    entries are compared in lower case. Rows that repeat whole give one row.
    """
    captures = captures.select("page_id", "url", "fetched_at")
    keys = captures.select("page_id", "fetched_at", F.explode(url_keys(F.lower("url"))).alias("entry"))
    valid = (F.col("valid_from") <= F.col("fetched_at")) & (F.col("valid_until").isNull() | (F.col("fetched_at") < F.col("valid_until")))
    found = keys.join(validity_intervals(changes), "entry").where(valid)
    deciding = F.max(F.struct(F.length("entry").alias("length"), "entry", "action", "valid_from")).alias("by")
    decided = found.groupBy("page_id").agg(deciding)
    joined = captures.distinct().join(decided, "page_id", "left")
    return joined.select("page_id", "url", "fetched_at", F.coalesce(F.col("by.action") == "block", F.lit(False)).alias("blocked"), F.col("by.entry").alias("entry"), F.col("by.valid_from").alias("listed_since"))
