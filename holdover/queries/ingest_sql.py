"""DuckDB reference SQL for the ``ingest`` queries."""

from holdover.queries.shared_sql import MESSAGE_CTES, TYPED_CTES, offset_minutes

INGEST_CORE_TOPIC = f"""
WITH {MESSAGE_CTES}
SELECT message_id, id, color, can_dance, 0::BIGINT AS current_serial, payload_time AS "timestamp",
       make_timestamp(event_us) AS event_time
FROM valid_messages WHERE source = 'core_topic'"""

INGEST_LOOKUP_TOPIC = f"""
WITH {MESSAGE_CTES}
SELECT message_id, id, serial_number, payload_time AS "timestamp", make_timestamp(payload_us) AS payload_ts,
       make_timestamp(event_us) AS event_time
FROM valid_messages WHERE source = 'lookup_topic'"""

SPLIT_MIXED_MESSAGES = f"""
WITH {MESSAGE_CTES}
SELECT message_id, kind, id, color, can_dance, serial_number, payload_time AS "timestamp",
       make_timestamp(payload_us) AS payload_ts, make_timestamp(event_us) AS event_time
FROM valid_messages WHERE source = 'mixed_messages'"""

TAP_STAGE_COUNTS = f"""
WITH {MESSAGE_CTES}
UNPIVOT (
    SELECT count(*) AS "read", count(*) FILTER (readable) AS decoded, count(*) FILTER (core_fault IS NULL) AS core,
           count(*) FILTER (lookup_fault IS NULL) AS lookup, core + lookup AS merged,
           count(*) FILTER (core_fault IS NOT NULL AND lookup_fault IS NOT NULL) AS discarded
    FROM messages WHERE source = 'mixed_messages'
) ON COLUMNS(*) INTO NAME stage VALUE elements"""

QUARANTINE_BAD_MESSAGES = f"""
WITH {MESSAGE_CTES},
faults AS (
    SELECT *, 'unknown' AS kind, NULL AS member FROM messages WHERE NOT readable
    UNION ALL
    SELECT *, 'core', core_fault FROM messages WHERE core_shaped AND source <> 'lookup_topic'
    UNION ALL
    SELECT *, 'lookup', lookup_fault FROM messages WHERE lookup_shaped AND source <> 'core_topic'
)
SELECT DISTINCT source, message_id, kind,
       CASE WHEN NOT readable THEN 'unreadable' WHEN types[member] IS NULL THEN 'missing'
            ELSE 'bad_value' END AS reason,
       member, size AS payload_bytes
FROM faults WHERE NOT readable OR member IS NOT NULL"""

AUDIT_MESSAGE_ROUTING = f"""
WITH {MESSAGE_CTES}
SELECT source, make_timestamp(publish_us)::DATE AS publish_date,
       CASE WHEN NOT readable THEN 'unreadable' WHEN core_shaped AND lookup_shaped THEN 'both'
            WHEN core_shaped THEN 'core' WHEN lookup_shaped THEN 'lookup' ELSE 'neither' END AS shape,
       count(*) AS deliveries, count(DISTINCT message_id) AS messages
FROM messages GROUP BY ALL"""

PROFILE_PAYLOAD_MEMBERS = f"""
WITH {MESSAGE_CTES}
SELECT source, member,
       CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS messages, make_timestamp(min(epoch_us(publish_time))) AS first_seen,
       make_timestamp(max(epoch_us(publish_time))) AS last_seen
FROM members GROUP BY ALL"""

PARSE_PAYLOAD_TIMES = f"""
WITH {TYPED_CTES}
SELECT kind, message_id, payload_time, payload_us IS NOT NULL AS valid, make_timestamp(payload_us) AS payload_ts,
       if(valid, {offset_minutes("payload_time")}, NULL) AS offset_minutes
FROM feeds"""

DROP_REPEATED_CORES = f"""
WITH {TYPED_CTES}
SELECT message_id, id, color, can_dance, payload_time, make_timestamp(event_us) AS event_time,
       make_timestamp(publish_us) AS publish_time
FROM feeds WHERE kind = 'core'
QUALIFY row_number() OVER (
    PARTITION BY id, color, can_dance, payload_time, event_us ORDER BY publish_us, message_id
) = 1"""

REPEAT_RATES_BY_DAY = f"""
WITH {TYPED_CTES}
SELECT kind, make_timestamp(event_us)::DATE AS event_date, count(*) AS deliveries,
       count(DISTINCT (id, color, can_dance, serial_number, payload_time, event_us)) AS events,
       count(DISTINCT message_id) - events AS retries, count(*) - count(DISTINCT message_id) AS redeliveries
FROM feeds GROUP BY kind, event_date"""
