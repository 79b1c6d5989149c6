"""What to do about lookups that went wrong.

``trace_bad_readings`` leads from a bad reading back to the reply it came from;
``failed_lookups`` lists the requests that are worth sending again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions.columns import normalized_mode, trim_blanks
from meteolake.operators import lookup
from meteolake.operators.quality import VALIDATE_OBSERVATIONS_SQL, observation_issues


def trace_bad_readings(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Acquired readings that break a validation rule, with their request and raw reply.

    Columns: request_id, mode, requested_at, attempt, issues, body. Replies that
    cannot be read give no reading; ``lookup.unreadable_replies`` lists them.
    """
    answered = lookup.successful_replies(requests, replies, "requested_at")
    readings = lookup.flatten_replies(answered, "requested_at", "attempt", "body")
    return (
        readings.withColumn("issues", observation_issues()).where(F.size("issues") > 0)
        .select("request_id", "mode", "requested_at", "attempt", "issues", "body")
    )


def failed_lookups(requests: DataFrame, replies: DataFrame, places: DataFrame) -> DataFrame:
    """Valid requests that failed for a passing reason and are their target's latest.

    A target is a trimmed city name or an exact pair of coordinates. Columns:
    request_id, mode, city, latitude, longitude, reason (no_reply,
    transport_error, rate_limit, server_error or unreadable_body).

    Only the latest request of a target, found by a partial aggregation, is
    joined with the replies, so a popular city brings one row to the join.
    """
    valid = requests.join(lookup.validate_requests(requests, places), "request_id", "left_anti")
    by_city = normalized_mode("mode") == "city"
    targets = valid.select(
        "request_id", "requested_at", normalized_mode("mode").alias("mode"),
        F.when(by_city, trim_blanks("city")).alias("city"),
        *[F.when(~by_city, F.col(c)).alias(c) for c in ("latitude", "longitude")],
    )
    latest = (
        targets.groupBy("mode", "city", "latitude", "longitude")
        .agg(F.max(F.struct("requested_at", "request_id")).alias("last"))
        .select("last.request_id", "mode", "city", "latitude", "longitude")
    )
    status = F.col("status")
    reason = (
        F.when(F.col("attempts") == 0, "no_reply")
        .when(status.isNull(), "transport_error")
        .when(status == 429, "rate_limit")
        .when(status >= 500, "server_error")
        .when((status == 200) & ~lookup.is_json_object(F.col("body")), "unreadable_body")
    )
    return (
        lookup.lookup_outcomes(latest, replies)
        .select("request_id", "mode", "city", "latitude", "longitude", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


# Bad readings with their request and raw reply, as DuckDB SQL.
TRACE_BAD_READINGS_SQL = f"""
WITH observations AS ({lookup.ACQUIRE_OBSERVATIONS_SQL}),
bad AS ({VALIDATE_OBSERVATIONS_SQL}),
sources AS ({lookup.USABLE_REPLIES_SQL} SELECT request_id, attempt, body FROM u)
SELECT request_id, bad.mode, requested_at, attempt, issues, body
FROM bad JOIN sources USING (request_id) JOIN lookup_requests USING (request_id)
"""

# Latest requests of each target that failed for a passing reason, as DuckDB SQL.
FAILED_LOOKUPS_SQL = f"""
WITH outcomes AS ({lookup.LOOKUP_BATCH_SQL}),
invalid AS ({lookup.VALIDATE_REQUESTS_SQL}),
targets AS (
  SELECT request_id, requested_at, lower(trim(mode, ' \t\n\r')) AS mode,
         CASE WHEN lower(trim(mode, ' \t\n\r')) = 'city' THEN trim(city, ' \t\n\r') END AS city,
         CASE WHEN lower(trim(mode, ' \t\n\r')) = 'location' THEN latitude END AS latitude,
         CASE WHEN lower(trim(mode, ' \t\n\r')) = 'location' THEN longitude END AS longitude
  FROM lookup_requests WHERE request_id NOT IN (SELECT request_id FROM invalid)),
latest AS (
  SELECT * FROM targets
  QUALIFY row_number() OVER (PARTITION BY mode, city, latitude, longitude ORDER BY requested_at DESC, request_id DESC) = 1),
reasons AS (
  SELECT request_id, latest.mode, city, latitude, longitude,
         CASE WHEN attempts = 0 THEN 'no_reply' WHEN status IS NULL THEN 'transport_error'
              WHEN status = 429 THEN 'rate_limit' WHEN status >= 500 THEN 'server_error'
              WHEN status = 200 AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END), '') <> 'OBJECT'
              THEN 'unreadable_body' END AS reason
  FROM latest JOIN outcomes USING (request_id))
SELECT * FROM reasons WHERE reason IS NOT NULL
"""
