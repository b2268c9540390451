"""URL filtering by lists as they stood when a page was fetched.

A list is a log of dated entries that add or remove a host. Each addition
holds until the next removal, so the log becomes validity intervals, and a
capture is judged by the entries that were active at its fetch time, not by
today's list.

All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shipwise.llm.work import small_side, stored


def host_of(url: Column) -> Column:
    """The lower-case host of a URL, without port, user or final dot; null if there is none."""
    host = F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1)
    return F.nullif(F.rtrim(F.lower(host), F.lit(".")), F.lit(""))


def entry_intervals(entries: DataFrame) -> DataFrame:
    """Validity intervals (list, host, valid_from, valid_to) of a log of
    entries (list, host, action "add" or "remove", listed_at).

    ``valid_to`` is excluded, and null while the entry still stands. Of
    entries at the same time the removal counts. Repeated additions continue
    the interval; rows with a null are ignored."""
    log = entries.select("list", F.lower("host").alias("host"), "listed_at", (F.col("action") == "add").alias("added")).dropna()
    # One state per moment and only its changes; a host has few entries in a list, however many captures it has.
    log = log.groupBy("list", "host", "listed_at").agg(F.min("added").alias("added"))
    in_time = Window.partitionBy("list", "host").orderBy("listed_at")
    changes = log.withColumn("was", F.coalesce(F.lag("added").over(in_time), F.lit(False))).filter("added <> was")
    spans = changes.withColumn("valid_to", F.lead("listed_at").over(in_time)).filter("added")
    return spans.select("list", "host", F.col("listed_at").alias("valid_from"), "valid_to")


def judge_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """``captures`` with ``lists``, the sorted names of the lists on which its
    host or a parent domain stood at fetch time, and ``blocked``.

    A capture without host or fetch time is on no list."""
    intervals = stored(entry_intervals(entries), "list-intervals")
    # The lists of a host and moment are found once, whatever the number of captures that share them.
    visits = captures.select(host_of(F.col(url)).alias("visited"), F.col(fetched_at).alias("at")).dropna().distinct()
    labels = F.split("visited", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    active = F.col("at") >= F.col("valid_from")
    active &= F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to"))
    found = visits.select("visited", "at", F.explode(parents).alias("host")).join(small_side(intervals), "host").filter(active)
    found = stored(found.groupBy("visited", "at").agg(F.sort_array(F.collect_set("list")).alias("lists")), "listed-visits")

    same = host_of(captures[url]).eqNullSafe(found["visited"]) & (captures[fetched_at] == found["at"])
    lists = F.coalesce(found["lists"], F.array().cast("array<string>"))
    kept = [captures[c] for c in captures.columns if c not in ("lists", "blocked")]
    return captures.join(small_side(found), same, "left").select(*kept, lists.alias("lists"), (F.size(lists) > 0).alias("blocked"))
