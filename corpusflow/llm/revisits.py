"""Web-archive revisit records resolved to the full response that they stand for.

A crawler that is told "not modified" stores a revisit record without a body. Its content is
that of the latest earlier full response for the same address, provided that the validators
agree, and its headers update the stored ones.

The as-of join must cope with an address that has a large share of all records. Records are
range-partitioned by address and time, so such an address spreads over many partitions. Each
partition resolves its own records, and a small table with one row per partition carries the
last response over to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.session import materialize

#: Headers that describe the stored body or one connection; a revisit doesn't change them.
KEPT_HEADERS = [
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authentication-info", "te", "trailer", "transfer-encoding", "upgrade",
]

#: Query parameters that only track where a visitor came from.
TRACKING = r"(?i)(?<=[?&])(utm_[a-z]+|gclid|fbclid|ref|sessionid)=[^&]*(&|$)"


def canonical_url(url: Column) -> Column:
    """The address without scheme, ``www.``, default port, fragment, tracking parameters and final slash, host in lower case."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"^(?i:https?):/*", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_replace(bare, r"^[^/?]*", ""), TRACKING, "")
    return F.concat(host, F.regexp_replace(path, r"[?&]+$|/+$|/*[?&]+$", ""))


def _lower_keys(headers: Column) -> Column:
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    last = F.filter(entries, lambda e: e["key"].isNotNull())
    names = F.array_distinct(F.transform(last, lambda e: e["key"]))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.element_at(F.filter(last, lambda e: e["key"] == n), -1)["value"]))


def _weak(etag: Column) -> Column:
    return F.regexp_replace(etag, "^W/", "")


def validators_agree(revisit: Column, response: Column) -> Column:
    """Whether a revisit's validators fit a response: entity tags if both have one, else modification dates, else yes."""
    tags = _weak(revisit["etag"]) == _weak(response["etag"])
    return F.coalesce(tags, revisit["last-modified"] == response["last-modified"], F.lit(True))


def latest_response(records: DataFrame) -> DataFrame:
    """Add ``response``: the latest full response before each record at the same ``address``, or null.

    ``records`` has ``address, visited_at, record_id, is_revisit, headers``. At equal times, full
    responses come before revisits, and a larger ``record_id`` is later.
    """
    order = ["visited_at", "is_revisit", "record_id"]
    parts = records.sparkSession.conf.get("spark.sql.shuffle.partitions")
    dealt = materialize(records.repartitionByRange(int(parts), "address", *order))
    dealt = dealt.withColumn("_part", F.spark_partition_id())
    own = F.when(~F.col("is_revisit"), F.struct("record_id", "visited_at", "headers"))
    earlier = Window.partitionBy("_part", "address").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    filled = dealt.withColumn("_near", F.last(own, ignorenulls=True).over(earlier))
    # Only an address that stands first in some partition can go on from an earlier one.
    first = materialize(dealt.groupBy("_part").agg(F.min("address").alias("address")))
    split = F.broadcast(first.select("address").distinct())
    ends = dealt.where(~F.col("is_revisit")).join(split, "address").groupBy("address", "_part")
    ends = ends.agg(F.max_by(F.struct("record_id", "visited_at", "headers"), F.struct(*order)).alias("_end"))
    before = Window.partitionBy("address").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = first.join(ends, ["address", "_part"], "full").withColumn("_far", F.last("_end", ignorenulls=True).over(before))
    carried = F.broadcast(materialize(carried.select("address", "_part", "_far").where(F.col("_far").isNotNull())))
    out = filled.join(carried, ["address", "_part"], "left")
    return out.withColumn("response", F.coalesce("_near", "_far")).drop("_near", "_far", "_part")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit record with the response it stands for.

    ``records`` has ``record_id, url, visited_at, is_revisit`` and ``headers`` (a map). The
    result has ``record_id, url, visited_at, status, response_id, response_at, headers``.
    ``status`` is ``resolved``, ``changed`` (the latest response has other validators) or
    ``missing`` (there is none). Header names are lower-cased; resolved records have the
    response's headers updated by the revisit's, except those that describe the stored body.
    Records without an address or a time resolve to nothing, null headers count as none, and
    repeated records are each resolved.
    """
    empty = F.create_map().cast("map<string,string>")
    known = records.select(
        "record_id", "url", "visited_at", F.coalesce("is_revisit", F.lit(False)).alias("is_revisit"),
        F.coalesce(_lower_keys(F.col("headers")), empty).alias("headers"), F.coalesce(canonical_url(F.col("url")), F.lit("")).alias("address"),
    )
    usable = (F.col("address") != "") & F.col("visited_at").isNotNull()
    placed = latest_response(known.where(usable)).where("is_revisit")
    none = F.lit(None).cast(placed.schema["response"].dataType)
    both = placed.unionByName(known.where(~usable & F.col("is_revisit")).withColumn("response", none))
    stored, update = F.col("response.headers"), F.map_filter("headers", lambda k, _: ~k.isin(KEPT_HEADERS))
    agree = validators_agree(F.col("headers"), stored)
    merged = F.map_concat(F.map_filter(stored, lambda k, _: ~F.map_contains_key(update, k)), update)
    status = F.when(F.col("response").isNull(), "missing").when(agree, "resolved").otherwise("changed")
    out = both.withColumn("status", status)
    resolved = F.col("status") == "resolved"
    return out.select(
        "record_id", "url", "visited_at", "status", F.when(resolved, F.col("response.record_id")).alias("response_id"),
        F.when(resolved, F.col("response.visited_at")).alias("response_at"), F.when(resolved, merged).otherwise(F.col("headers")).alias("headers"),
    )
