"""Give "not modified" records of a web archive the page that they refer to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that describe one transfer, not the page: a 304 response never replaces them.
TRANSFER_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "keep-alive", "proxy-authenticate", "proxy-authorization",
    "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)

_HOUR = 3_600_000_000


def canonical_url(url: Column) -> Column:
    """One spelling for addresses of the same page: host in lower case, no default port, fragment or empty path."""
    parts = lambda k: F.regexp_extract(F.trim(url), r"^([a-zA-Z][\w+.-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?", k)
    scheme, host = F.lower(parts(1)), F.lower(parts(2))
    port = F.when(scheme == "http", ":80$").when(scheme == "https", ":443$").otherwise("$^")
    path = F.when(parts(3) == "", "/").otherwise(parts(3))
    return F.when(scheme == "", F.trim(url)).otherwise(F.concat(scheme, F.lit("://"), F.regexp_replace(host, port, F.lit("")), path, parts(4)))


def _lower_names(headers: Column) -> Column:
    """Headers by their names in lower case; of names that differ in case only, the first stays."""
    names = F.array_distinct(F.transform(F.map_keys(headers), F.lower))
    first = lambda n: F.filter(F.map_entries(headers), lambda e: F.lower(e["key"]) == n)[0]["value"]
    return F.coalesce(F.map_from_arrays(names, F.transform(names, first)), F.create_map().cast("map<string,string>"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve each revisit to the latest earlier full response for its address.

    ``records`` has ``record_id``, ``url``, ``time``, ``kind`` (``response`` or
    ``revisit``), ``status``, ``headers`` (a map) and ``payload``. A full response has
    status 200; it must be strictly earlier than the revisit, and of several at one time
    the one of the largest ``record_id`` counts. Returns a row ``(record_id, url,
    outcome, response_id, headers, payload)`` per revisit, with the canonical address:

    * ``resolved``: the response's payload, and its headers updated by the revisit's
      except those of ``TRANSFER_HEADERS``
    * ``changed``: the response's ETag or, without ETags, its Last-Modified date is not
      the revisit's; nothing is filled in
    * ``missing``: no earlier full response; nothing is filled in

    A revisit without validators takes the response as it is. Revisits without an address
    or time are ``missing``, and responses without one answer none; header names count in lower case. Revisits without an id take no part,
    and rows repeated under one id count once. Other columns are ignored.

    The search runs over hours: in the revisit's own hour by a window, before it by the
    last response of each hour. So no task sees all records of a busy address, and
    payloads only move once it is known which are needed.
    """
    known = records.select(
        "record_id", canonical_url(F.col("url")).alias("url"), F.unix_micros(F.col("time").cast("timestamp")).alias("at"), "kind",
        ((F.col("kind") == "response") & (F.col("status") == 200)).alias("full"), _lower_names(F.col("headers")).alias("headers"),
    ).withColumn("hour", F.floor(F.col("at") / _HOUR))
    placed = F.col("url").isNotNull() & F.col("at").isNotNull()
    tag = lambda h: F.regexp_replace(h["etag"], "^W/", "")
    seen = known.select(
        "record_id", "url", "at", "hour", "kind",
        F.when(F.col("full") & placed, F.struct("at", "record_id", tag(F.col("headers")).alias("etag"), F.col("headers")["last-modified"].alias("modified")))
        .alias("response"),
        tag(F.col("headers")).alias("etag"), F.col("headers")["last-modified"].alias("modified"),
        F.when(~placed, F.col("record_id")).alias("alone"),
    )
    earlier = Window.partitionBy("url", "hour", "alone").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    revisits = seen.withColumn("in_hour", F.max("response").over(earlier)).where("kind = 'revisit'").drop("response")
    hours = seen.where("url is not null and hour is not null").groupBy("url", "hour").agg(F.max("response").alias("last"))
    before = Window.partitionBy("url").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("url", "hour", F.max("last").over(before).alias("before"))
    found = revisits.join(hours, ["url", "hour"], "left").withColumn("response", F.coalesce("in_hour", "before"))
    same = F.when(F.col("etag").isNotNull() & F.col("response.etag").isNotNull(), F.col("etag") == F.col("response.etag")).otherwise(
        F.coalesce(F.col("modified") == F.col("response.modified"), F.lit(True))
    )
    outcome = F.when(F.col("response").isNull(), "missing").when(same, "resolved").otherwise("changed")
    found = found.select("record_id", "url", outcome.alias("outcome"), F.when(outcome == "resolved", F.col("response.record_id")).alias("response_id"))

    update = F.map_filter("headers", lambda name, _: ~name.isin(*TRANSFER_HEADERS))
    new = known.where("kind = 'revisit'").select("record_id", update.alias("update")).dropDuplicates(["record_id"])
    old = records.where("kind = 'response' and status = 200").select(
        F.col("record_id").alias("response_id"), _lower_names(F.col("headers")).alias("old"), "payload"
    ).dropDuplicates(["response_id"])
    merged = F.map_concat(F.map_filter("old", lambda name, _: ~F.map_contains_key(F.col("update"), name)), F.col("update"))
    return (
        found.dropDuplicates(["record_id"])
        .join(new, "record_id")
        .join(old, "response_id", "left")
        .select("record_id", "url", "outcome", "response_id", F.when(F.col("outcome") == "resolved", merged).alias("headers"), "payload")
    )
