"""DuckDB reference SQL for the ``monitoring`` queries."""

from holdover.queries.shared_sql import (
    DAY,
    LATENESS_CTE,
    LIFETIME_CTES,
    REPLAY_CTES,
    SECOND,
    TYPED_CTES,
)

ALERT_UNMATCHED_CORES = f"""
WITH {REPLAY_CTES}
SELECT id, make_timestamp(flushed_us) AS flushed_at, count(*) AS cores,
       make_timestamp(min(event_us)) AS first_event_time, make_timestamp(max(event_us)) AS last_event_time
FROM released WHERE NOT matched GROUP BY ALL"""

HOURLY_MATCH_RATE = f"""
WITH {REPLAY_CTES}
SELECT date_trunc('hour', make_timestamp(flushed_us)) AS hour_start, count(*) AS cores, count(lookup_id) AS matched,
       count(lookup_id) / count(*) AS match_rate, max(flushed_us - event_us) AS max_wait_us
FROM released GROUP BY ALL"""

EXPIRED_KEY_NOTICES = f"""
WITH {TYPED_CTES}, {LIFETIME_CTES}
SELECT id, make_timestamp(expiry_us) AS expired_at, lookups AS erased_lookups, serial_number AS erased_serial
FROM lifetimes WHERE expiry_us < (SELECT max(event_us) FROM used)"""

COUNTS_BY_KIND = f"""
WITH {TYPED_CTES}
SELECT id, count(*) FILTER (kind = 'core') AS cores, count(*) FILTER (kind = 'lookup') AS lookups,
       make_timestamp(max(event_us)) AS last_event_time
FROM feeds WHERE id IS NOT NULL GROUP BY id"""

HOT_KEYS = f"""
WITH {TYPED_CTES},
minutes AS (
    SELECT id, date_trunc('minute', make_timestamp(event_us)) AS minute, count(*) AS all_rows,
           count(*) FILTER (kind = 'core') AS core_rows
    FROM feeds WHERE id IS NOT NULL GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY sum(all_rows) DESC, id)::INT AS position, id, sum(all_rows)::BIGINT AS elements,
       sum(core_rows)::BIGINT AS cores, elements - cores AS lookups, elements / sum(elements) OVER () AS share,
       first(minute ORDER BY all_rows DESC, minute) AS peak_minute, max(all_rows) AS peak_elements
FROM minutes GROUP BY id QUALIFY position <= 20"""

LATE_MESSAGES = f"""
WITH {TYPED_CTES}, {LATENESS_CTE}
SELECT kind, message_id, id, make_timestamp(event_us) AS event_time, make_timestamp(publish_us) AS publish_time,
       lateness_us
FROM lateness WHERE lateness_us > 30 * {SECOND}"""

PREMATURE_EXPIRIES = f"""
WITH {TYPED_CTES}
SELECT kind, message_id, id, make_timestamp(event_us + 30 * {DAY}) AS expired_at,
       make_timestamp(max(event_us) OVER arrivals + 30 * {DAY}) AS was_due_at,
       make_timestamp(lead(publish_us) OVER arrivals) AS next_publish_time
FROM (SELECT DISTINCT * FROM used)
WINDOW arrivals AS (PARTITION BY id ORDER BY publish_us, kind = 'core', message_id)
QUALIFY expired_at < next_publish_time AND next_publish_time <= was_due_at"""

CLOCK_SKEW_BY_KEY = f"""
WITH {TYPED_CTES}
SELECT id, count(*) AS messages, min(skew) AS min_skew_us,
       list(skew ORDER BY skew)[(count(*) + 1) // 2] AS median_skew_us, max(skew) AS max_skew_us,
       count(*) FILTER (kind = 'lookup' AND skew > {DAY}) AS future_lookups
FROM (SELECT DISTINCT kind, message_id, id, payload_us - event_us AS skew FROM used WHERE payload_us IS NOT NULL)
GROUP BY id"""

LOOKUP_FEED_OUTAGES = f"""
WITH {TYPED_CTES},
gaps AS (
    SELECT lag(publish_us) OVER (ORDER BY publish_us) AS start_us, publish_us AS end_us
    FROM feeds WHERE kind = 'lookup' QUALIFY end_us - start_us > 3600 * {SECOND}
)
SELECT make_timestamp(start_us) AS gap_start, make_timestamp(end_us) AS gap_end, count(DISTINCT message_id) AS cores,
       count(DISTINCT id) AS ids,
       (SELECT count(DISTINCT message_id) FROM feeds
        WHERE kind = 'lookup' AND event_us > start_us AND event_us < end_us AND publish_us >= end_us) AS held_lookups
FROM gaps JOIN feeds ON kind = 'core' AND publish_us > start_us AND publish_us < end_us
GROUP BY start_us, end_us"""
