"""DuckDB reference SQL for the ``lookups`` queries."""

from holdover.queries.shared_sql import DAY, LATEST_FIRST, TYPED_CTES, latest_per_id_sql

# Deduplicated lookup messages. ``standing`` is the version that was current when each message arrived.
_ARRIVALS = """
arrivals AS (
    SELECT *, max(struct_pack(payload_us, publish_us, message_id, serial_number)) OVER (
        PARTITION BY id ORDER BY publish_us, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS standing
    FROM (SELECT DISTINCT * FROM lookups)
)"""

LATEST_LOOKUP_PER_KEY = f"""
WITH {TYPED_CTES}
SELECT id, message_id, serial_number, payload_time, make_timestamp(payload_us) AS payload_ts
FROM {latest_per_id_sql("lookups")}"""

UPSERT_CURRENT_LOOKUPS = f"""
WITH {TYPED_CTES},
merged AS (
    SELECT id, a, l,
           CASE WHEN a.id IS NULL THEN 'inserted' WHEN l.id IS NULL OR l.payload_us < a.payload_us THEN 'kept'
                WHEN l.serial_number = a.serial_number THEN 'confirmed' ELSE 'changed' END AS outcome
    FROM {latest_per_id_sql("archived")} a FULL JOIN {latest_per_id_sql("lookups")} l USING (id)
)
SELECT id, if(outcome = 'kept', a.serial_number, l.serial_number) AS serial_number,
       if(outcome = 'kept', a.payload_time, l.payload_time) AS payload_time,
       make_timestamp(if(outcome = 'kept', a.event_us, l.event_us)) AS event_time, outcome
FROM merged"""

LOOKUP_CHANGE_FEED = f"""
WITH {TYPED_CTES}, {_ARRIVALS}
SELECT message_id, id, standing.serial_number AS old_serial, serial_number AS new_serial,
       make_timestamp(publish_us) AS publish_time
FROM arrivals WHERE standing IS NULL OR (payload_us >= standing.payload_us AND old_serial <> new_serial)"""

PUBLISH_PREWARM_MESSAGES = f"""
WITH {TYPED_CTES}
SELECT id, printf('{{"id":%d,"serial_number":%d,"timestamp":"%s"}}', id, serial_number, payload_time) AS payload,
       make_timestamp(event_us) AS event_time, row_number() OVER (ORDER BY event_us, id) AS send_order
FROM {latest_per_id_sql("archived")}"""

COMPACT_LOOKUP_ARCHIVE = f"""
WITH {TYPED_CTES}
SELECT message_id, id, serial_number, payload_time, make_timestamp(event_us) AS event_time,
       row_number() OVER (PARTITION BY id ORDER BY {LATEST_FIRST}) = 1 AS is_newest
FROM (SELECT DISTINCT * FROM archived) QUALIFY is_newest OR event_us >= max(event_us) OVER () - 30 * {DAY}"""

LOOKUP_VERSION_HISTORY = f"""
WITH {TYPED_CTES}
SELECT message_id, id, row_number() OVER versions AS version, serial_number, make_timestamp(payload_us) AS valid_from,
       make_timestamp(lead(payload_us) OVER versions) AS valid_to, valid_to IS NULL AS is_current
FROM (SELECT DISTINCT * FROM lookups) WINDOW versions AS (PARTITION BY id ORDER BY payload_us, event_us, message_id)"""

STALE_LOOKUP_ARRIVALS = f"""
WITH {TYPED_CTES}, {_ARRIVALS}
SELECT message_id, id, serial_number, standing.serial_number AS standing_serial,
       standing.payload_us - payload_us AS behind_us
FROM arrivals WHERE behind_us > 0"""

CONFLICTING_LOOKUP_VERSIONS = f"""
WITH {TYPED_CTES}
SELECT id, make_timestamp(payload_us) AS payload_ts, list_sort(list(DISTINCT serial_number)) AS serial_numbers,
       count(DISTINCT message_id) AS messages, first(serial_number ORDER BY {LATEST_FIRST}) AS winning_serial,
       payload_us = max(payload_us) OVER (PARTITION BY id) AS is_newest
FROM lookups GROUP BY id, payload_us QUALIFY count(DISTINCT serial_number) > 1"""

SERIAL_SHARING_GROUPS = f"""
WITH RECURSIVE {TYPED_CTES},
held AS (SELECT id, serial_number FROM lookups UNION SELECT id, serial_number FROM archived),
links AS (SELECT DISTINCT a.id, b.id AS other FROM held a JOIN held b USING (serial_number) WHERE serial_number <> 0),
reach AS (
    SELECT id, id AS other FROM held
    UNION
    SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other
)
SELECT id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY id"""
