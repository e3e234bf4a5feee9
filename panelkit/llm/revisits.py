"""Resolves "not modified" captures of a web archive to the response that they stand for.

A crawler that gets "304 Not Modified" stores a revisit record without a body. To read it,
one needs the latest earlier full response of the same address, and must check that the
validators agree, since the page may have changed in between. The headers of the two are then merged as
a cache does it: the revisit's headers update the stored ones, except those that describe the stored body.

The search is an as-of join by canonical address and time. An address may hold a third of
all captures, so the captures are range-partitioned by address and time, which splits such an
address over many tasks. Each revisit looks back within its own part; where the part has no
earlier response, it takes the last one of the parts before, of which there is one row per address and part.

Rules for odd input: captures without an address or a time resolve to nothing. At equal times a
response counts as earlier than a revisit, and the response with the greater id is the latest.
Repeated rows are each resolved. Missing headers count as none. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.storage import stored

#: Query parameters that only tell where a visitor came from.
TRACKING = r"(?:utm_[a-z]+|gclid|fbclid|ref|source)"
#: Headers that describe the stored body or one connection; a revisit must not change them.
KEPT_HEADERS = ("content-length", "content-encoding", "content-type", "content-range", "connection", "transfer-encoding", "trailer", "te", "upgrade", "keep-alive", "proxy-authenticate", "proxy-authorization")


def canonical_url(url: Column) -> Column:
    """Host in lower case without scheme, "www." and default port; path without an end slash; parameters sorted, without trackers."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"^(?i:https?://)(?i:www\.)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^([^/?]*)", 1)), r":(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~p.rlike(rf"^(?i:{TRACKING})(?:=|$)"))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(query), "&"))).otherwise(""))


def merged_headers(old: Column, new: Column) -> Column:
    """The stored headers, updated by the revisit's where that is permitted. Names are in lower case."""
    def lower(headers: Column) -> Column:
        # Of names that differ only in case the last one counts.
        entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
        named = F.transform(entries, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
        last = F.filter(named, lambda e, i: ~F.exists(F.slice(named, i + 2, F.size(named)), lambda later: later["key"] == e["key"]))
        return F.map_from_entries(last)

    update = F.map_filter(lower(new), lambda k, _: ~k.isin(*KEPT_HEADERS))
    rest = F.map_filter(lower(old), lambda k, _: ~F.map_contains_key(update, k))
    return F.map_concat(rest, update)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Each revisit with the response it stands for.

    ``captures``: ``record_id``, ``url``, ``captured_at``, ``is_revisit`` and ``headers`` (a map
    of strings). The result has ``record_id``, ``url_key``, ``response_id`` (null if there is none), ``outcome``
    ("resolved", "changed" where a validator differs, "no response") and the merged ``headers`` if resolved.
    """
    rows = captures.select("record_id", canonical_url(F.col("url")).alias("url_key"), "captured_at", F.coalesce("is_revisit", F.lit(False)).alias("is_revisit"), "headers")
    known = rows.where("url_key IS NOT NULL AND captured_at IS NOT NULL")
    ranged = known.repartitionByRange("url_key", "captured_at", "is_revisit", "record_id")
    events = stored(ranged.withColumn("part", F.spark_partition_id()), "captures")
    response = F.when(~F.col("is_revisit"), F.struct("record_id", "headers"))
    order = ["captured_at", "is_revisit", "record_id"]
    own = F.last(response, ignorenulls=True).over(Window.partitionBy("url_key", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    looked = events.withColumn("own", own).where("is_revisit")
    # The last response of each address and part, then of all parts before.
    latest = F.max_by(F.struct("record_id", "headers"), F.struct("captured_at", "record_id"))
    responses = events.where("not is_revisit").groupBy("url_key", "part").agg(latest.alias("last"))
    parts = events.select("url_key", "part").distinct().join(responses, ["url_key", "part"], "left")
    earlier = F.last("last", ignorenulls=True).over(Window.partitionBy("url_key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    carried = parts.select("url_key", "part", earlier.alias("carried")).where("carried IS NOT NULL")
    found = looked.join(carried, ["url_key", "part"], "left").withColumn("response", F.coalesce("own", "carried"))
    unknown = rows.where("is_revisit AND (url_key IS NULL OR captured_at IS NULL)")
    found = found.unionByName(unknown, allowMissingColumns=True)
    return found.select("record_id", "url_key", F.col("response.record_id").alias("response_id"), _outcome().alias("outcome"), F.when(_outcome() == "resolved", merged_headers(F.col("response.headers"), F.col("headers"))).alias("headers"))


def _header(headers: Column, name: str) -> Column:
    entries = F.filter(F.map_entries(headers), lambda e: F.lower(e["key"]) == name)
    return F.get(entries, F.lit(0))["value"]


def _outcome() -> Column:
    """Entity tags decide if both records have one (weak and strong tags compare alike), else the dates of change."""
    def tag(headers: Column) -> Column:
        return F.regexp_replace(_header(headers, "etag"), "^W/", "")

    old, new = F.col("response.headers"), F.col("headers")
    agree = F.coalesce(tag(old) == tag(new), _header(old, "last-modified") == _header(new, "last-modified"), F.lit(True))
    return F.when(F.col("response.record_id").isNull(), "no response").when(agree, "resolved").otherwise("changed")
