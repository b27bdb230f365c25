"""Reports on the storefront's log, over all messages stored so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopcast.functions.periods import utc_date

# The end of a request's line: a blank, the status, a blank and the time it took.
DURATION = r" [0-9]{3} ([0-9]{1,9})ms\z"
# The first path segment, from the line's first slash.
PAGE = r"\A[^/]*(/[^/? ]*)"


def response_times(messages: DataFrame) -> DataFrame:
    """Requests per (page, UTC day) and the time within which half, 95 % and 99 % of them were answered.

    A page is the first segment of the path; a request without a path has page
    NULL. Messages delivered again count once. Lines that are no requests are
    dropped before that, and only the parsed values are shuffled. Requests are
    then counted per duration, so the running count that finds a percentile
    goes over different durations, not over requests: a busy page is no
    burden.
    """
    line = F.col("value").cast("string")
    page = F.regexp_extract(line, PAGE, 1)
    parsed = messages.select("topic", "partition", "offset", F.when(page != "", page).alias("page"),
                             utc_date(F.col("timestamp")).alias("day"), F.regexp_extract(line, DURATION, 1).alias("ms"))
    requests = parsed.where("ms != ''").distinct()  # copies are alike in all of these
    counts = requests.groupBy("page", "day", F.col("ms").cast("long").alias("ms")).agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("page", "day")
    up_to = group.orderBy("ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("up_to", F.sum("n").over(up_to)).withColumn("all", F.sum("n").over(group))
    within = lambda percent: F.min(F.when(F.col("up_to") * 100 >= F.col("all") * percent, F.col("ms")))
    return ranked.groupBy("page", "day").agg(
        F.sum("n").alias("requests"), within(50).alias("median_ms"), within(95).alias("p95_ms"), within(99).alias("p99_ms")
    )


# Reference SQL (DuckDB): the same figures from every single request.
RESPONSE_TIMES_SQL = """
WITH once AS (
  SELECT any_value("timestamp") AS ts, any_value(decode(value)) AS line FROM line_messages GROUP BY topic, "partition", "offset"),
requests AS (
  SELECT NULLIF(regexp_extract(line, '\\A[^/]*(/[^/? ]*)', 1), '') AS page, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
         CAST(regexp_extract(line, ' [0-9]{3} ([0-9]{1,9})ms\\z', 1) AS BIGINT) AS ms
  FROM once WHERE regexp_matches(line, ' [0-9]{3} [0-9]{1,9}ms\\z'))
SELECT page, day, count(*) AS requests, quantile_disc(ms, 0.5) AS median_ms, quantile_disc(ms, 0.95) AS p95_ms,
       quantile_disc(ms, 0.99) AS p99_ms
FROM requests GROUP BY 1, 2
"""
