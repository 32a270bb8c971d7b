"""DuckDB SQL equivalents of the ``sizing`` queries."""

from holdover.queries.shared_sql import (
    DAY,
    LATENESS_CTE,
    LIFETIME_CTES,
    REPLAY_CTES,
    SECOND,
    TYPED_CTES,
    latest_per_id_sql,
    build_released_ctes,
    run,
)

BUFFER_LENGTH_SWEEP = f"""
WITH RECURSIVE {TYPED_CTES},
{build_released_ctes(*[run(name=str(length), buffer_seconds=length) for length in (5, 30, 120, 600, 3600)])}
SELECT buffer_seconds, count(lookup_id) AS matched, count(id) - count(lookup_id) AS unmatched,
       count(DISTINCT (id, flushed_us)) FILTER (id IS NOT NULL) AS flushes,
       avg(flushed_us - event_us) / {SECOND} AS mean_wait_seconds
FROM unnest([5, 30, 120, 600, 3600]) AS choices(buffer_seconds) LEFT JOIN released ON run = buffer_seconds
GROUP BY buffer_seconds"""

RETENTION_LENGTH_SWEEP = f"""
WITH RECURSIVE {TYPED_CTES},
{build_released_ctes(*[run(name=str(days), retention_seconds=days * 86_400) for days in (1, 7, 30, 90)])},
gaps AS (SELECT (event_us - lag(event_us) OVER (PARTITION BY id ORDER BY event_us)) / {DAY} AS days FROM used)
SELECT retention_days, count(lookup_id) AS matched, count(id) - count(lookup_id) AS unmatched,
       (SELECT coalesce(fsum(if(days < retention_days, days, retention_days)), 0) FROM gaps) AS state_days
FROM unnest([1, 7, 30, 90]) AS choices(retention_days) LEFT JOIN released ON run = retention_days
GROUP BY retention_days"""

ALLOWED_LATENESS_SWEEP = f"""
WITH {TYPED_CTES}, {LATENESS_CTE}
SELECT kind, allowed_seconds, count(*) AS messages, count(*) FILTER (is_late) AS late_messages,
       count(DISTINCT id) FILTER (is_late) AS late_ids, late_messages / messages AS late_share
FROM (
    SELECT *, lateness_us > allowed_seconds * {SECOND} AS is_late
    FROM (SELECT *, unnest([0, 30, 600, 3600, 86400, 604800]) AS allowed_seconds FROM lateness)
)
GROUP BY kind, allowed_seconds"""

PREWARM_GAIN_BY_DAY = f"""
WITH RECURSIVE {TYPED_CTES},
prewarmed AS (FROM used UNION ALL BY NAME {latest_per_id_sql("archived")}),
{build_released_ctes(run(name="'cold'"), run("prewarmed", "'warm'"))}
SELECT make_timestamp(event_us)::DATE AS event_date, count(*) FILTER (run = 'cold') AS cores,
       count(lookup_id) FILTER (run = 'cold') AS matched_cold, count(lookup_id) FILTER (run = 'warm') AS matched_warm
FROM released GROUP BY ALL"""

KEY_IDLE_SESSIONS = f"""
WITH {TYPED_CTES}, {LIFETIME_CTES}
SELECT id, session_no, make_timestamp(first_us) AS first_event_time, make_timestamp(last_us) AS last_event_time,
       make_timestamp(expiry_us) AS expires_at, cores, lookups
FROM lifetimes"""

STATE_SIZE_BY_DAY = f"""
WITH {TYPED_CTES}, {LIFETIME_CTES},
midnights AS (
    SELECT unnest(generate_series(
        make_timestamp(min(event_us))::DATE + INTERVAL 1 DAY, make_timestamp(max(event_us)), INTERVAL 1 DAY
    )) AS at_time
    FROM used
),
live AS (
    SELECT at_time, id, session_no, count(*) FILTER (kind = 'lookup') AS stored_rows
    FROM lived JOIN lifetimes USING (id, session_no)
    JOIN midnights ON event_us < epoch_us(at_time) AND epoch_us(at_time) <= expiry_us
    GROUP BY ALL
)
SELECT at_time, count(id) AS live_ids, count(*) FILTER (stored_rows > 0) AS ids_with_lookup,
       coalesce(sum(stored_rows), 0)::BIGINT AS stored_lookups
FROM midnights LEFT JOIN live USING (at_time) GROUP BY at_time"""

PEAK_WAITING_CORES = f"""
WITH {REPLAY_CTES},
moments AS (SELECT make_timestamp(unnest(generate_series(flushed_us, event_us, -{SECOND}))) AS peak_time FROM released)
SELECT peak_time::DATE AS date, peak_time, count(*) AS waiting_cores
FROM moments GROUP BY peak_time
QUALIFY row_number() OVER (PARTITION BY date ORDER BY waiting_cores DESC, peak_time) = 1"""

EXPORT_STATE_SNAPSHOTS = f"""
WITH {REPLAY_CTES},
months AS (
    SELECT unnest(generate_series(
        date_trunc('month', make_timestamp(min(event_us))), make_timestamp(max(event_us)), INTERVAL 1 MONTH
    )) AS snapshot_time
    FROM used
),
states AS (
    FROM walk JOIN taken USING (run, id, n) JOIN months ON event_us < epoch_us(snapshot_time)
    QUALIFY row_number() OVER (PARTITION BY snapshot_time, id ORDER BY n DESC) = 1
)
SELECT snapshot_time, id, if(deadline >= epoch_us(snapshot_time), waiting, 0)::BIGINT AS waiting_cores,
       make_timestamp(if(waiting_cores > 0, states.deadline, NULL)) AS deadline,
       newest.serial_number AS current_serial, make_timestamp(expiry) AS expires_at
FROM states WHERE expiry >= epoch_us(snapshot_time)"""
