"""Resolution of not-modified captures in web archives.

A crawler that gets "304 Not Modified" stores a revisit record without a body. What it saw is the latest
full response of the same page before it, with the headers that a 304 may renew. The search is an as-of
join: within a day by a window, across days by each day's last full response, so a page that is captured
very often is spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that a 304 response sends anew; all others keep the values of the full response.
RENEWED = ("cache-control", "content-location", "date", "etag", "expires", "vary")
TRACKING = r"^(utm_[a-z]+|gclid|fbclid|ref)="


def canonical_url(url: Column) -> Column:
    """Host and path of a page without scheme, default port, fragment, tracking parameters or their order."""
    plain = F.regexp_replace(F.trim(url), "#.*$", "")
    place = F.regexp_replace(F.regexp_replace(plain, r"\?.*$", ""), "^(?i)https?://(?:www\\.)?", "")
    host = F.regexp_replace(F.lower(F.substring_index(place, "/", 1)), ":(80|443)$", "")
    path = F.regexp_replace(F.substring(place, F.length(F.substring_index(place, "/", 1)) + 1, F.length(place)), "/+$", "")
    query = F.regexp_extract(plain, r"\?(.*)$", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def _lower_names(headers: Column) -> Column:
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    # of a header sent twice under different capitals, the first counts
    names = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.filter(entries, lambda e: e["key"] == n)[0]["value"]))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row a revisit: record_id, page, refers_to, outcome and the merged headers.

    `captures` has record_id, url, captured_at, status, headers (a map) and digest (of the body); other
    columns are ignored. Status 200 is a full response, 304 a revisit, anything else neither. Of full
    responses at one time the largest record_id counts as the latest; one at the revisit's own time is
    not earlier. The outcome is `resolved`, `changed` (the latest full response has another ETag, date of
    change or digest), or `missing` (no earlier one, or no URL or time). Only a resolved revisit has
    refers_to and the headers of the full response; repeated rows are resolved each.
    """
    rows = captures.where("status in (200, 304)").select(
        "record_id", canonical_url(F.col("url")).alias("page"), F.col("captured_at").alias("at"), "status", "digest",
        _lower_names(F.coalesce("headers", F.create_map().cast("map<string,string>"))).alias("headers"))
    full = F.when((F.col("status") == 200) & F.col("at").isNotNull(), F.struct("at", "record_id"))
    rows = rows.withColumn("day", F.to_date("at")).withColumn("full", full)
    days = rows.where("full is not null and page is not null").groupBy("page", "day").agg(F.max("full").alias("last"))
    # Each day's first revisit looks back to the last full response of any day before.
    wanted = rows.where("status = 304 and page is not null").select("page", "day").distinct()
    before = Window.partitionBy("page").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = wanted.join(days, ["page", "day"], "full").withColumn("carried", F.last("last", True).over(before)).drop("last")
    stamped = rows.where("page is not null and at is not null").withColumn("at", F.unix_micros(F.col("at").cast("timestamp")))
    earlier = Window.partitionBy("page", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = (stamped.withColumn("own", F.max("full").over(earlier)).where("status = 304")
             .join(carried, ["page", "day"], "left")
             .withColumn("refers_to", F.coalesce("own", "carried")["record_id"]))
    lost = rows.where("status = 304 and (page is null or at is null)").select("record_id", "page", "digest", "headers")
    found = found.select("record_id", "page", "digest", "headers", "refers_to").unionByName(lost, allowMissingColumns=True)
    targets = (rows.where("status = 200").select(F.col("record_id").alias("refers_to"), F.col("headers").alias("old"), F.col("digest").alias("old_digest"))
               .dropDuplicates(["refers_to"]))
    differs = lambda a, b: F.coalesce(a != b, F.lit(False))
    tag = lambda headers: F.regexp_replace(F.col(headers)["etag"], "^\\s*W/", "")  # weak and strong tags of one version are equal here
    changed = (differs(tag("headers"), tag("old")) | differs(F.col("digest"), F.col("old_digest"))
               | differs(F.col("headers")["last-modified"], F.col("old")["last-modified"]))
    outcome = F.when(F.col("old").isNull(), "missing").when(changed, "changed").otherwise("resolved")
    renewed = F.map_filter("headers", lambda name, _: name.isin(*RENEWED))
    kept = F.map_filter("old", lambda name, _: ~F.array_contains(F.map_keys(renewed), name))
    return (found.join(targets, "refers_to", "left").withColumn("outcome", outcome)
            .select("record_id", "page", F.when(F.col("outcome") == "resolved", F.col("refers_to")).alias("refers_to"), "outcome",
                    F.when(F.col("outcome") == "resolved", F.map_concat(kept, renewed)).alias("headers")))
