"""DuckDB SQL reference implementations of the ``audits`` queries."""

from holdover.queries.shared_sql import (
    LIFETIME_CTES,
    LATEST_FIRST,
    REPLAY_CTES,
    TYPED_CTES,
    build_released_ctes,
    run,
)

CORE_HISTORY = f"""
WITH {TYPED_CTES}
SELECT message_id, id, row_number() OVER history AS position, color, can_dance,
       make_timestamp(payload_us) AS payload_ts, payload_us - lag(payload_us) OVER history AS gap_us
FROM (SELECT DISTINCT * FROM cores)
WINDOW history AS (PARTITION BY id ORDER BY payload_us NULLS LAST, event_us, message_id)"""

KEY_EVENT_TIMELINE = f"""
WITH {TYPED_CTES}, {LIFETIME_CTES}
SELECT kind, message_id, id, make_timestamp(event_us) AS event_time,
       row_number() OVER (PARTITION BY id ORDER BY event_us, kind = 'core', message_id) AS position,
       (max(struct_pack(payload_us, event_us, message_id, serial_number)) FILTER (kind = 'lookup') OVER (
           PARTITION BY id, session_no ORDER BY event_us, kind = 'core', message_id
       )).serial_number AS known_serial
FROM (SELECT DISTINCT * EXCLUDE (gap) FROM lived)"""

BUFFER_FLUSH_LOG = f"""
WITH {REPLAY_CTES}
SELECT id, make_timestamp(flushed_us) AS flushed_at, make_timestamp(min(event_us)) AS opened_at,
       list(message_id ORDER BY message_id) AS message_ids,
       flushed_at > date_trunc('second', opened_at) + INTERVAL 30 SECONDS AS extended, current_serial
FROM released GROUP BY id, flushed_us, current_serial"""

AUDIT_SERIAL_AT_CORE_TIME = f"""
WITH {REPLAY_CTES},
winners AS (FROM lookups QUALIFY row_number() OVER (PARTITION BY id, payload_us ORDER BY {LATEST_FIRST}) = 1)
SELECT r.message_id, r.id, current_serial, w.serial_number AS serial_in_force,
       current_serial IS NOT DISTINCT FROM serial_in_force AS agrees
FROM (FROM released WHERE payload_us IS NOT NULL) r ASOF LEFT JOIN winners w USING (id, payload_us)"""

LOOKUP_VERSION_USAGE = f"""
WITH {REPLAY_CTES}
SELECT l.message_id, l.id, l.serial_number, count(flushed_us) AS cores_served,
       make_timestamp(min(flushed_us)) AS first_used_at, make_timestamp(max(flushed_us)) AS last_used_at
FROM (SELECT DISTINCT * FROM lookups) l LEFT JOIN released ON lookup_id = l.message_id GROUP BY ALL"""

UNMATCHED_CORE_CAUSES = f"""
WITH {REPLAY_CTES}
SELECT event_date, cause, count(*) AS cores, count(DISTINCT id) AS ids
FROM (
    SELECT id, make_timestamp(event_us)::DATE AS event_date,
           CASE WHEN EXISTS (FROM lookups WHERE id = r.id AND event_us < r.flushed_us) THEN 'expired'
                WHEN EXISTS (FROM lookups WHERE id = r.id) THEN 'lookup_too_late' ELSE 'no_lookup' END AS cause
    FROM released r WHERE NOT matched
)
GROUP BY ALL"""

CORES_WITHOUT_ANY_LOOKUP = f"""
WITH {TYPED_CTES}
SELECT id, count(*) AS cores, make_timestamp(min(event_us)) AS first_event_time,
       make_timestamp(max(event_us)) AS last_event_time,
       (SELECT count(*) FROM lookup_updates WHERE id = c.id)
       + (SELECT count(*) FROM lookup_archive WHERE id = c.id) AS rejected_lookups
FROM cores c WHERE id NOT IN (SELECT id FROM lookups UNION SELECT id FROM archived) GROUP BY id"""

RECONCILE_LIVE_WITH_BACKFILL = f"""
WITH RECURSIVE {TYPED_CTES}, {build_released_ctes(run(name="'backfill'"), run(name="'live'", clock="publish_us"))}
SELECT message_id, id, current_serial AS live_serial, backfill_serial
FROM released
JOIN (SELECT DISTINCT message_id, current_serial AS backfill_serial FROM released WHERE run = 'backfill')
USING (message_id)
WHERE run = 'live' AND live_serial IS DISTINCT FROM backfill_serial"""
