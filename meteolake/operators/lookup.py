"""Weather-service lookups as table operations.

A lookup batch is a table of requests (``request_id``, ``mode``, ``city``,
``latitude``, ``longitude``). Sending them produces a reply log, one row per
attempt (``request_id``, ``attempt``, ``status``, ``body``, ``error``,
``received_at``), either from the live service
(:mod:`meteolake.sources.weather_service`) or from a recorded log. Everything
here works on those two tables:

* ``lookup_outcomes`` reduces the log to each request's final outcome;
* ``acquire_observations`` flattens successful replies into observations;
* ``unreadable_replies`` lists successful replies whose body is not a JSON object;
* ``build_request_urls``, ``validate_requests`` and ``requests_from_places``
  prepare batches before sending.

The reply log is grouped by ``request_id`` once; the join with the requests
reuses that partitioning, so each side is shuffled at most once. Request ids
are unique, so no key is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.functions.columns import is_blank, normalized_mode, plain_number, trim_blanks

MODES = ("city", "location")
UNKNOWN_MODE = "unknown mode"
NO_REPLY = "no reply"

# Reply fields that become an observation; ``name`` is kept as a variant so
# that only JSON strings are accepted as city names.
REPLY_DDL = (
    "dt DOUBLE, name VARIANT, "
    "main STRUCT<temp: FLOAT, temp_max: FLOAT, temp_min: FLOAT>, "
    "coord STRUCT<lat: FLOAT, lon: FLOAT>"
)


def usable(mode: Column) -> Column:
    """True when a normalised mode is one the service understands."""
    return F.coalesce(mode.isin(*MODES), F.lit(False))


def normalized_requests(requests: DataFrame, *extra: str) -> DataFrame:
    """Requests with ``mode`` trimmed and lower-cased, plus any ``extra`` columns."""
    return requests.select(
        "request_id", normalized_mode("mode").alias("mode"), "city", "latitude", "longitude", *extra
    )


def reply_outcomes(replies: DataFrame) -> DataFrame:
    """Per request: the number of distinct attempts and the highest attempt's reply.

    Identical repeated rows count once: repeats share their attempt number.
    A request's attempt numbers form a small set, so one partial aggregation
    and one shuffle suffice.
    """
    return replies.groupBy("request_id").agg(
        F.size(F.collect_set("attempt")).cast("int").alias("attempts"),
        F.max_by(F.struct("status", "body", "error"), "attempt").alias("last"),
    )


def lookup_outcomes(requests: DataFrame, replies: DataFrame, *extra: str) -> DataFrame:
    """Final outcome of every request, failures included.

    Unusable modes are rejected unsent (``unknown mode``); usable requests
    without any reply get ``no reply``. Columns: request_id, mode, city,
    latitude, longitude, status, body, error, attempts, then any ``extra``
    request columns.
    """
    req = normalized_requests(requests, *extra)
    joined = req.join(reply_outcomes(replies), "request_id", "left")
    ok = usable(F.col("mode"))
    answered = F.col("attempts").isNotNull()
    return joined.select(
        "request_id", "mode", "city", "latitude", "longitude",
        F.when(ok, F.col("last.status")).alias("status"),
        F.when(ok, F.col("last.body")).alias("body"),
        F.when(~ok, F.lit(UNKNOWN_MODE))
        .when(~answered, F.lit(NO_REPLY))
        .otherwise(F.col("last.error")).alias("error"),
        F.when(ok & answered, F.col("attempts")).otherwise(F.lit(0)).cast("int").alias("attempts"),
        *extra,
    )


def lookup_batch(requests: DataFrame, replies: DataFrame) -> DataFrame:
    return lookup_outcomes(requests, replies).select(
        "request_id", "mode", "status", "body", "error", "attempts"
    )


def lookup_by_city(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Outcomes of city-mode requests, with the requested city trimmed."""
    return (
        lookup_outcomes(requests, replies)
        .where(F.col("mode") == "city")
        .select("request_id", trim_blanks("city").alias("city"), "status", "body", "error", "attempts")
    )


def _parsed(body: Column) -> Column:
    return F.from_json(body, REPLY_DDL, {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"})


def _string_field(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def is_json_object(body: Column) -> Column:
    """Whether the whole text is one JSON object, with nothing after it.

    An object that repeats a key counts as unreadable, since nothing says which
    of the values is meant.
    """
    alone = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    first = F.variant_get(alone, "$[0]", "variant")
    return F.coalesce(
        F.startswith(F.schema_of_variant(first), F.lit("OBJECT")) & F.variant_get(alone, "$[1]", "variant").isNull(),
        F.lit(False),
    )


# A timestamp holds 64-bit microseconds, and so no more seconds than these.
_MAX_EPOCH_SECONDS = (1 << 63) // 1_000_000


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds as a timestamp; NULL for those that no timestamp can
    hold, so that they cannot fail the query."""
    return F.when(F.abs(seconds) < F.lit(_MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds))


def lookup_by_coordinates(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Outcomes of location-mode requests; the reply names the city."""
    out = lookup_outcomes(requests, replies).where(F.col("mode") == "location")
    name = _string_field(_parsed(F.col("body")).getField("name"))
    reply_city = F.when((F.col("status") == 200) & is_json_object(F.col("body")), name)
    return out.select(
        "request_id", "latitude", "longitude", reply_city.alias("reply_city"),
        "status", "body", "error", "attempts",
    )


def successful_replies(requests: DataFrame, replies: DataFrame, *extra: str) -> DataFrame:
    """Usable requests joined with their status-200 attempt (the highest, if
    several), raw body kept as received; any ``extra`` request columns come along."""
    ok = (
        replies.where(F.col("status") == 200)
        .groupBy("request_id")
        .agg(F.max_by(F.struct("attempt", "body"), "attempt").alias("r"))
        .select("request_id", F.col("r.attempt").alias("attempt"), F.col("r.body").alias("body"))
    )
    req = normalized_requests(requests, *extra).where(usable(F.col("mode"))).select("request_id", "mode", *extra)
    return req.join(ok, "request_id")


def flatten_replies(replies_with_mode: DataFrame, *extra: str) -> DataFrame:
    """Observation columns, then any ``extra`` ones, from successful replies
    whose body is a JSON object.

    Absent, null or wrongly typed fields become NULL; ``name`` must be a JSON
    string; ``dt`` is epoch seconds.
    """
    p = _parsed(F.col("body"))
    return replies_with_mode.where(is_json_object(F.col("body"))).select(
        "request_id", "mode",
        epoch_seconds_to_timestamp(p.getField("dt")).alias("timestamp"),
        p.getField("main").getField("temp").alias("temp"),
        p.getField("main").getField("temp_max").alias("temp_max"),
        p.getField("main").getField("temp_min").alias("temp_min"),
        p.getField("coord").getField("lat").alias("latitude"),
        p.getField("coord").getField("lon").alias("longitude"),
        _string_field(p.getField("name")).alias("city"),
        *extra,
    )


def acquire_observations(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """One observation per usable request with a readable status-200 reply."""
    return flatten_replies(successful_replies(requests, replies))


def unreadable_replies(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Usable requests whose status-200 body is not a JSON object, kept as
    received so they can be inspected and fetched again."""
    return (
        successful_replies(requests, replies)
        .where(~is_json_object(F.col("body")) | F.col("body").isNull())
        .select("request_id", "attempt", "body")
    )


def epoch_to_local_time(replies: DataFrame, zone: str = "UTC") -> DataFrame:
    """Reading time of each successful attempt as wall-clock text in ``zone``.

    ``dt`` must be a JSON integer; the text is ``yyyy-MM-dd HH:mm:ss``.
    Requires a UTC session, as set by the jobs.
    """
    dt = F.when(is_json_object(F.col("body")), F.from_json(F.col("body"), "dt BIGINT").getField("dt"))
    local = F.date_format(F.from_utc_timestamp(epoch_seconds_to_timestamp(F.col("dt")), zone),
                          "yyyy-MM-dd HH:mm:ss")
    return (
        replies.where(F.col("status") == 200)
        .select("request_id", "attempt", "body")
        .dropDuplicates(["request_id", "attempt"])
        .select("request_id", "attempt", dt.alias("dt"))
        .withColumn("local_time", local)
    )


def build_request_urls(requests: DataFrame) -> DataFrame:
    """Service query string per usable request; the access key is never part of it.

    City mode: ``q=<city>&units=metric`` with the trimmed city form-URL-encoded.
    Location mode: ``lat=<lat>&lon=<lon>&units=metric`` with plain decimal numbers.
    """
    req = normalized_requests(requests).where(usable(F.col("mode")))
    city_q = F.concat(F.lit("q="), F.url_encode(trim_blanks("city")), F.lit("&units=metric"))
    loc_q = F.concat(
        F.lit("lat="), plain_number(F.col("latitude")),
        F.lit("&lon="), plain_number(F.col("longitude")), F.lit("&units=metric"),
    )
    query = F.when(F.col("mode") == "city", city_q).otherwise(loc_q)
    return req.select("request_id", "mode", query.alias("query"))


def validate_requests(requests: DataFrame, places: DataFrame) -> DataFrame:
    """Requests that would fail, with the sorted names of the broken rules.

    The gazetteer's distinct names are joined on the trimmed city; Spark
    broadcasts them when their measured size is under the broadcast threshold
    and falls back to a shuffled join otherwise.
    """
    known = places.select(F.col("city").alias("known_city")).distinct()
    req = normalized_requests(requests).withColumn("trimmed", trim_blanks("city"))
    joined = req.join(known, req["trimmed"] == known["known_city"], "left")
    m, lat, lon = F.col("mode"), F.col("latitude"), F.col("longitude")
    is_city, is_loc = F.coalesce(m == "city", F.lit(False)), F.coalesce(m == "location", F.lit(False))
    # Listed in sorted order, so the compacted array stays sorted.
    rules = [
        ("bad_coordinates", is_loc & ((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180))),
        ("no_city", is_city & is_blank("city")),
        ("no_coordinates", is_loc & (lat.isNull() | lon.isNull())),
        ("unknown_city", is_city & F.col("known_city").isNull()),
        ("unknown_mode", ~usable(m)),
    ]
    issues = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules]))
    return joined.select("request_id", issues.alias("issues")).where(F.size("issues") > 0)


def requests_from_places(places: DataFrame, mode: str) -> DataFrame:
    """One lookup request per place: by distinct name (``city``) or by
    coordinates (``location``). A name's request takes the least place id."""
    if mode == "city":
        return (
            places.groupBy("city").agg(F.min("place_id").alias("request_id"))
            .select(
                "request_id", F.lit("city").alias("mode"), "city",
                F.lit(None).cast("double").alias("latitude"),
                F.lit(None).cast("double").alias("longitude"),
            )
        )
    if mode == "location":
        return places.select(
            F.col("place_id").alias("request_id"), F.lit("location").alias("mode"),
            F.lit(None).cast("string").alias("city"), "latitude", "longitude",
        )
    raise ValueError(f"mode must be one of {MODES}, got {mode!r}")


# Final outcome per request, as DuckDB SQL over lookup_requests and api_responses.
LOOKUP_BATCH_SQL = """
WITH req AS (SELECT request_id, lower(trim(mode, ' \t\n\r')) AS mode FROM lookup_requests),
d AS (SELECT DISTINCT request_id, attempt, status, body, error FROM api_responses),
agg AS (SELECT request_id, count(DISTINCT attempt) AS attempts, max(attempt) AS top FROM d GROUP BY 1),
last AS (SELECT d.* FROM d JOIN agg ON d.request_id = agg.request_id AND d.attempt = agg.top)
SELECT req.request_id, req.mode,
  CASE WHEN req.mode IN ('city', 'location') THEN last.status END AS status,
  CASE WHEN req.mode IN ('city', 'location') THEN last.body END AS body,
  CASE WHEN req.mode IS NULL OR req.mode NOT IN ('city', 'location') THEN 'unknown mode'
       WHEN agg.attempts IS NULL THEN 'no reply' ELSE last.error END AS error,
  CAST(CASE WHEN req.mode IN ('city', 'location') THEN coalesce(agg.attempts, 0) ELSE 0 END AS INTEGER)
    AS attempts
FROM req LEFT JOIN agg USING (request_id) LEFT JOIN last USING (request_id)
"""


def outcome_class() -> Column:
    """How a request ended: ``unknown mode``, ``no reply``, ``status <code>``
    or, when no reply came, ``error <kind>`` (the text before the first colon)."""
    kind = F.trim(F.substring_index(F.col("error"), ":", 1))
    return (
        F.when(F.col("error").isin(UNKNOWN_MODE, NO_REPLY), F.col("error"))
        .when(F.col("status").isNotNull(), F.concat(F.lit("status "), F.col("status").cast("string")))
        .otherwise(F.concat(F.lit("error "), F.coalesce(kind, F.lit("unknown"))))
    )


def lookup_failure_report(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Per UTC request day and final outcome: requests and attempts spent.

    Shows which failures the retries recover from and what they cost.
    Columns: day, outcome, requests, attempts.
    """
    from meteolake.functions.columns import utc_date

    out = lookup_outcomes(requests, replies, "requested_at")
    return (
        out.groupBy(utc_date("requested_at").alias("day"), outcome_class().alias("outcome"))
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("attempts").alias("attempts"))
    )


def reply_latency_report(requests: DataFrame, replies: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC request day and usable mode: requests that got a reply and the
    approximate median and 95th percentile of seconds from the request to its
    final attempt's reply, to watch the service's responsiveness.

    Columns: day, mode, requests, p50_seconds, p95_seconds.
    """
    from meteolake.functions.columns import utc_date

    final = replies.groupBy("request_id").agg(F.max_by("received_at", "attempt").alias("received_at"))
    req = requests.select("request_id", normalized_mode("mode").alias("mode"), "requested_at")
    seconds = (F.unix_micros("received_at") - F.unix_micros("requested_at")) / F.lit(1_000_000)
    q = F.percentile_approx(seconds, [0.5, 0.95], accuracy)
    return (
        req.where(usable(F.col("mode"))).join(final, "request_id")
        .groupBy(utc_date("requested_at").alias("day"), "mode")
        .agg(F.count(F.lit(1)).alias("requests"), q.alias("q"))
        .select("day", "mode", "requests", F.col("q")[0].alias("p50_seconds"), F.col("q")[1].alias("p95_seconds"))
    )


# Outcomes of city-mode requests with the trimmed city, as DuckDB SQL.
LOOKUP_BY_CITY_SQL = """
WITH b AS (""" + LOOKUP_BATCH_SQL + """)
SELECT b.request_id, trim(r.city, ' \t\n\r') AS city, b.status, b.body, b.error, b.attempts
FROM b JOIN lookup_requests r USING (request_id)
WHERE b.mode = 'city'
"""


# Outcomes of location-mode requests with the reply's city name, as DuckDB SQL.
LOOKUP_BY_COORDINATES_SQL = """
WITH b AS (""" + LOOKUP_BATCH_SQL + """)
SELECT b.request_id, r.latitude, r.longitude,
       CASE WHEN b.status = 200 AND json_valid(b.body) AND json_type(b.body) = 'OBJECT'
                 AND json_type(b.body, '$.name') = 'VARCHAR'
            THEN json_extract_string(b.body, '$.name') END AS reply_city,
       b.status, b.body, b.error, b.attempts
FROM b JOIN lookup_requests r USING (request_id)
WHERE b.mode = 'location'
"""

# Reading time of each successful attempt as UTC wall-clock text, as DuckDB SQL.
EPOCH_TO_LOCAL_TIME_SQL = """
WITH ok AS (SELECT DISTINCT request_id, attempt, body FROM api_responses WHERE status = 200),
d AS (
  SELECT request_id, attempt,
         CASE WHEN json_valid(body) AND json_type(body, '$.dt') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(body, '$.dt') AS BIGINT) END AS dt
  FROM ok)
SELECT request_id, attempt, dt,
       strftime(to_timestamp(dt) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS local_time
FROM d
"""

USABLE_REPLIES_SQL = """
WITH req AS (SELECT request_id, lower(trim(mode, ' \t\n\r')) AS mode FROM lookup_requests),
ok AS (
  SELECT request_id, max(attempt) AS attempt, arg_max(body, attempt) AS body
  FROM (SELECT DISTINCT request_id, attempt, body FROM api_responses WHERE status = 200)
  GROUP BY request_id),
u AS (SELECT ok.request_id, req.mode, ok.attempt, ok.body,
             CASE WHEN json_valid(ok.body) THEN ok.body END AS jbody
      FROM ok JOIN req USING (request_id) WHERE req.mode IN ('city', 'location'))
"""


def _json_number_sql(path: str) -> str:
    return (f"CASE WHEN json_type(jbody, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract(jbody, '{path}') AS FLOAT) END")


# One observation per usable request with a readable status-200 reply, as DuckDB SQL.
ACQUIRE_OBSERVATIONS_SQL = USABLE_REPLIES_SQL + f"""
SELECT request_id, mode,
  CASE WHEN json_type(jbody, '$.dt') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN to_timestamp(CAST(json_extract(jbody, '$.dt') AS DOUBLE)) END AS "timestamp",
  {_json_number_sql('$.main.temp')} AS temp,
  {_json_number_sql('$.main.temp_max')} AS temp_max,
  {_json_number_sql('$.main.temp_min')} AS temp_min,
  {_json_number_sql('$.coord.lat')} AS latitude,
  {_json_number_sql('$.coord.lon')} AS longitude,
  CASE WHEN json_type(jbody, '$.name') = 'VARCHAR' THEN json_extract_string(jbody, '$.name') END AS city
FROM u WHERE json_type(jbody) = 'OBJECT'
"""

# Usable requests whose status-200 body is not a JSON object, as DuckDB SQL.
QUARANTINE_BAD_REPLIES_SQL = USABLE_REPLIES_SQL + """
SELECT request_id, attempt, body FROM u
WHERE jbody IS NULL OR json_type(jbody) <> 'OBJECT'
"""


# Requests that would fail, with the sorted names of the broken rules, as DuckDB SQL.
VALIDATE_REQUESTS_SQL = """
WITH known AS (SELECT DISTINCT city AS known_city FROM places),
r AS (
  SELECT request_id, lower(trim(mode, ' \t\n\r')) AS m, city, trim(city, ' \t\n\r') AS trimmed,
         latitude, longitude
  FROM lookup_requests),
j AS (SELECT r.*, known.known_city FROM r LEFT JOIN known ON r.trimmed = known.known_city),
c AS (
  SELECT request_id, list_filter([
    CASE WHEN m = 'location' AND (latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180)
         THEN 'bad_coordinates' END,
    CASE WHEN m = 'city' AND (city IS NULL OR trimmed = '') THEN 'no_city' END,
    CASE WHEN m = 'location' AND (latitude IS NULL OR longitude IS NULL) THEN 'no_coordinates' END,
    CASE WHEN m = 'city' AND known_city IS NULL THEN 'unknown_city' END,
    CASE WHEN m IS NULL OR m NOT IN ('city', 'location') THEN 'unknown_mode' END
  ], lambda x: x IS NOT NULL) AS issues
  FROM j)
SELECT request_id, issues FROM c WHERE len(issues) > 0
"""

# Requests and attempts per request day and final outcome, as DuckDB SQL.
LOOKUP_FAILURE_REPORT_SQL = """
WITH b AS (""" + LOOKUP_BATCH_SQL + """),
o AS (
  SELECT CAST(timezone('UTC', r.requested_at) AS DATE) AS day,
         CASE WHEN b.error IN ('unknown mode', 'no reply') THEN b.error
              WHEN b.status IS NOT NULL THEN 'status ' || CAST(b.status AS VARCHAR)
              ELSE 'error ' || coalesce(trim(split_part(b.error, ':', 1)), 'unknown') END AS outcome,
         b.attempts
  FROM b JOIN lookup_requests r USING (request_id))
SELECT day, outcome, count(*) AS requests, sum(attempts) AS attempts FROM o GROUP BY day, outcome
"""


# Service query string per usable request, as DuckDB SQL; DuckDB's encoder
# differs from form encoding only in space, '*' and '~', mapped back here.
BUILD_REQUEST_URLS_SQL = """
WITH r AS (
  SELECT request_id, lower(trim(mode, ' \t\n\r')) AS mode, city, latitude, longitude
  FROM lookup_requests)
SELECT request_id, mode,
  CASE WHEN mode = 'city'
       THEN 'q=' || replace(replace(replace(url_encode(trim(city, ' \t\n\r')), '%20', '+'), '%2A', '*'),
                            '~', '%7E') || '&units=metric'
       ELSE 'lat=' || CAST(latitude AS VARCHAR) || '&lon=' || CAST(longitude AS VARCHAR) || '&units=metric'
  END AS query
FROM r WHERE mode IN ('city', 'location')
"""


# One city-mode request per distinct place name (id: the least place id), as DuckDB SQL.
REQUESTS_FROM_PLACES_SQL = """
SELECT min(place_id) AS request_id, 'city' AS mode, city,
       CAST(NULL AS DOUBLE) AS latitude, CAST(NULL AS DOUBLE) AS longitude
FROM places GROUP BY city
"""
