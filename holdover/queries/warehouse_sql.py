"""DuckDB SQL equivalents of the ``warehouse`` queries."""

from holdover.queries.shared_sql import (
    REPLAY_CTES,
    TYPED_CTES,
    latest_per_id_sql,
    build_released_ctes,
    run,
)

ENRICH_BACKFILL_TABLE = f"""
WITH {REPLAY_CTES}
SELECT message_id, id, color, can_dance, payload_time, matched, coalesce(current_serial, 0) AS current_serial,
       make_timestamp(flushed_us) AS flushed_at, make_timestamp(flushed_us)::DATE AS flush_date
FROM released"""

ENRICH_LATEST_SNAPSHOT = f"""
WITH {TYPED_CTES}
SELECT c.message_id, id, c.color, c.can_dance, l.serial_number AS current_serial, c.payload_time
FROM cores c JOIN {latest_per_id_sql("lookups")} l USING (id)"""

RECOVER_UNMATCHED_CORES = f"""
WITH {REPLAY_CTES}
SELECT r.message_id, r.id, make_timestamp(flushed_us) AS flushed_at, l.serial_number AS current_serial,
       make_timestamp(l.event_us) AS recovered_at
FROM (FROM released WHERE NOT matched) r
LEFT JOIN LATERAL (
    FROM lookups WHERE id = r.id AND event_us > r.flushed_us ORDER BY event_us, message_id LIMIT 1
) l ON true"""

REFRESH_ENRICHED_TABLE = f"""
WITH {TYPED_CTES}
SELECT DISTINCT c.message_id, id, c.color, c.can_dance, c.payload_time, a.serial_number AS previous_serial,
       if(l.payload_us IS NULL OR l.payload_us < a.payload_us, a.serial_number, l.serial_number) AS current_serial,
       previous_serial IS DISTINCT FROM current_serial AS changed
FROM cores c LEFT JOIN {latest_per_id_sql("archived")} a USING (id) LEFT JOIN {latest_per_id_sql("lookups")} l USING (id)"""

DAILY_COLOR_SUMMARY = f"""
WITH {REPLAY_CTES}
SELECT make_timestamp(event_us)::DATE AS event_date, grouping(color) = 1 AS is_total, color, count(*) AS cores,
       count(*) FILTER (can_dance) AS dancing, count(DISTINCT current_serial) AS serials
FROM released WHERE matched GROUP BY GROUPING SETS ((event_date, color), (event_date))"""

RESTATE_AFTER_LATE_ARRIVALS = f"""
WITH RECURSIVE {TYPED_CTES},
arrivals AS (SELECT DISTINCT *, date_trunc('month', make_timestamp(publish_us))::DATE AS month FROM used),
covered AS (FROM arrivals JOIN (SELECT DISTINCT month AS run_month FROM arrivals) ON month <= run_month),
{build_released_ctes(run("covered", name="run_month"))},
compared AS (
    SELECT *, lag((flushed_us, current_serial)) OVER (PARTITION BY message_id ORDER BY run_month) AS before
    FROM released
)
SELECT run_month, message_id, id, if(before IS NULL, 'inserted', 'restated') AS change,
       make_timestamp(flushed_us) AS flushed_at, current_serial
FROM compared WHERE before IS DISTINCT FROM (flushed_us, current_serial)"""
