"""Filtering captures by dated URL lists.

A list is a log of dated changes: at some time an entry is added to or removed from it. The
changes of one entry become validity intervals, closed at the start and open at the end. A
capture is judged by the entries that were valid when it was fetched, not by today's list.

An entry is a host (``example.com`` covers its subdomains) or a host with a path
(``example.com/a`` covers ``/a`` and everything below it). The most specific valid entry
decides, a path before its host, the longer before the shorter; on a tie ``allow`` wins.
Captures without a URL, a host or a time, and those that no entry covers, pass.

Intervals are split into months and captures are joined on entry and month, so that an entry
with a long history is compared only around the capture. Every capture gives one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Intervals from changes (``list_name``, ``entry``, ``verdict``, ``action``, ``changed_at``).

    An ``add`` holds until the entry's next change in the same list, or for ever. Changes
    with a null field are no changes; of several at one instant a ``remove`` comes first.
    """
    of = Window.partitionBy("list_name", "entry").orderBy("changed_at", F.col("action") == "add", "verdict")
    return (changes.dropna(subset=["list_name", "entry", "verdict", "action", "changed_at"])
            .withColumn("entry", F.lower(F.rtrim("entry", F.lit("/"))))
            .withColumn("valid_to", F.lead("changed_at").over(of))
            .where((F.col("action") == "add") & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("changed_at"))))
            .select("list_name", "entry", "verdict", F.col("changed_at").alias("valid_from"), "valid_to"))


def with_entries(captures: DataFrame, url_col: str) -> DataFrame:
    """Add ``entries``: every list entry that could cover the URL, the host in lower case."""
    host = F.lower(F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    path = F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]+/([^?#]*)", 1)
    split = captures.withColumns({"host_parts": F.split(F.rtrim(host, F.lit(".")), r"\."), "path_parts": F.split(
        F.lower(F.rtrim(path, F.lit("/"))), "/")})
    hosts = F.transform("host_parts", lambda _, i: F.array_join(F.slice("host_parts", i + 1, F.size("host_parts")), "."))
    with_hosts = split.withColumn("hosts", hosts)
    paths = F.transform("path_parts", lambda _, i: F.concat_ws(
        "/", F.col("hosts")[0], F.array_join(F.slice("path_parts", F.lit(1), i + 1), "/")))
    return (with_hosts.withColumn("entries", F.filter(F.array_distinct(F.concat("hosts", paths)), lambda e: e != ""))
            .drop("host_parts", "path_parts", "hosts"))


def judge_captures(captures: DataFrame, changes: DataFrame, id_col: str = "page_id", url_col: str = "url",
                   time_col: str = "fetched_at") -> DataFrame:
    """Per capture its id, URL and time, the deciding entry and list, and whether it is ``blocked``."""
    month = lambda at: F.trunc(at, "month")
    slim = captures.select(id_col, url_col, time_col)
    latest = slim.agg(F.max(time_col).alias("latest"))
    end = F.coalesce(F.col("valid_to"), F.greatest("latest", "valid_from"))
    valid = (validity_intervals(changes).join(F.broadcast(latest))
             .withColumn("month", F.explode(F.sequence(month("valid_from"), F.greatest(month(end), month("valid_from")),
                                                       F.expr("interval 1 month")))))
    tried = (with_entries(slim, url_col).select(id_col, url_col, time_col, F.explode("entries").alias("entry"))
             .withColumn("month", month(time_col)))
    within = ((F.col(time_col) >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col(time_col) < F.col("valid_to"))))
    rank = F.struct(F.contains("entry", F.lit("/")).alias("with_path"), F.length("entry").alias("length"),
                    (F.col("verdict") == "allow").alias("allowed"), "entry", "list_name")
    verdicts = (tried.join(valid, ["entry", "month"]).where(within)
                .groupBy(id_col, url_col, time_col).agg(F.max(rank).alias("best")))
    # A verdict has an id, a URL and a time, so captures that lack one find none.
    return (slim.join(verdicts, [id_col, url_col, time_col], "left")
            .select(id_col, url_col, time_col, F.col("best.entry").alias("entry"),
                    F.col("best.list_name").alias("list_name"),
                    F.coalesce(~F.col("best.allowed"), F.lit(False)).alias("blocked")))
