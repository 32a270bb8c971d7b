"""Shared DuckDB SQL fragments, written for readability rather than performance. Times are in microseconds."""

SECOND = "1000000::BIGINT"
DAY = "86400000000"

# Sorts lookups from newest to oldest.
LATEST_FIRST = "payload_us DESC, event_us DESC, message_id DESC"


def offset_minutes(column: str) -> str:
    digits = rf"regexp_extract(replace({column}, ':', ''), '[+-]\d{{4}}$')"
    return f"coalesce(try_cast({digits} AS INT) // 100 * 60 + try_cast({digits} AS INT) % 100, 0)"


def payload_instant_sql(column: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:?[0-5]\d)"
    local_timestamp = (
        rf"try_cast(regexp_replace({column}, '(Z|[+-]\d\d:?\d\d)$', '') AS TIMESTAMP)"
    )
    return f"""
        CASE WHEN regexp_full_match({column}, '{pattern}') AND abs({offset_minutes(column)}) <= 18 * 60
             THEN epoch_us({local_timestamp}) - {offset_minutes(column)} * 60 * {SECOND} END"""


def latest_per_id_sql(relation: str) -> str:
    return f"(FROM {relation} QUALIFY row_number() OVER (PARTITION BY id ORDER BY {LATEST_FIRST}) = 1)"


_TIME_COLUMNS = f"epoch_us(event_time) AS event_us, {payload_instant_sql('payload_time')} AS payload_us"

# ``feeds`` contains all typed rows, ``used`` the rows valid for enrichment, and ``archived`` the valid archive rows.
TYPED_CTES = f"""
feeds AS (
    SELECT *, epoch_us(publish_time) AS publish_us, {_TIME_COLUMNS}
    FROM (SELECT 'core' AS kind, * FROM core_events UNION ALL BY NAME SELECT 'lookup' AS kind, * FROM lookup_updates)
),
used AS (FROM feeds WHERE id IS NOT NULL AND (kind = 'core' OR payload_us IS NOT NULL)),
cores AS (FROM used WHERE kind = 'core'),
lookups AS (FROM used WHERE kind = 'lookup'),
archive_rows AS (SELECT 'lookup' AS kind, *, {_TIME_COLUMNS} FROM lookup_archive),
archived AS (FROM archive_rows WHERE id IS NOT NULL AND payload_us IS NOT NULL)"""

# ``lived`` splits each id's ``used`` rows into sessions at gaps over 30 days. ``lifetimes`` has one row per session.
LIFETIME_CTES = f"""
lived AS (
    SELECT *, 1 + count(*) FILTER (gap > 30 * {DAY}) OVER (PARTITION BY id ORDER BY event_us) AS session_no
    FROM (SELECT *, event_us - lag(event_us) OVER (PARTITION BY id ORDER BY event_us) AS gap FROM used)
),
lifetimes AS (
    SELECT id, session_no, min(event_us) AS first_us, max(event_us) AS last_us, max(event_us) + 30 * {DAY} AS expiry_us,
           count(*) FILTER (kind = 'core') AS cores, count(*) FILTER (kind = 'lookup') AS lookups,
           first(serial_number ORDER BY {LATEST_FIRST}) FILTER (kind = 'lookup') AS serial_number
    FROM lived GROUP BY id, session_no
)"""

# ``lateness`` adds ``lateness_us`` to each distinct typed message: its lag behind the maximum event time seen so far.
LATENESS_CTE = """
lateness AS (
    SELECT *, greatest(
        max(event_us) OVER (ORDER BY publish_us RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - event_us, 0
    ) AS lateness_us
    FROM (SELECT DISTINCT * FROM feeds)
)"""

# ``members`` contains the top-level JSON fields of each parseable message. ``messages`` contains every raw row with
# its typed fields and, for each message kind, the first field that fails validation.
MESSAGE_CTES = rf"""
raw AS (
    SELECT *, coalesce(try(json_type(text)) = 'OBJECT', false) AS readable
    FROM (
        SELECT 'mixed_messages' AS source, message_id, payload AS text, strlen(payload) AS size,
               event_time, publish_time
        FROM mixed_messages
        UNION ALL
        SELECT source, message_id, try(decode(payload)), octet_length(payload), event_time, publish_time
        FROM (SELECT 'core_topic' AS source, * FROM core_topic UNION ALL SELECT 'lookup_topic', * FROM lookup_topic)
    )
),
members AS (
    SELECT source, message_id, publish_time, each.key AS member, each.type, each.value ->> '$' AS content
    FROM (SELECT DISTINCT * FROM raw), json_each(if(readable, text, '{{}}')) AS each
    QUALIFY row_number() OVER (PARTITION BY source, message_id, each.key ORDER BY each.id DESC) = 1
),
typed_members AS (
    SELECT source, message_id, map(list(member), list(type)) AS types, map(list(member), list(content)) AS contents,
           if(types['id'] LIKE '%BIGINT', try_cast(contents['id'] AS BIGINT), NULL) AS id,
           contents['color'] AS color, try_cast(contents['can_dance'] AS BOOLEAN) AS can_dance,
           CASE WHEN types['serial_number'] = 'DOUBLE'
                THEN try_cast(trunc(contents['serial_number']::DOUBLE) AS BIGINT)
                WHEN regexp_full_match(contents['serial_number'], ' *[+-]?\d+ *')
                THEN try_cast(contents['serial_number'] AS BIGINT) END AS serial_number,
           contents['timestamp'] AS payload_time
    FROM members GROUP BY source, message_id
),
messages AS (
    SELECT *, epoch_us(publish_time) AS publish_us, {_TIME_COLUMNS},
           types['color'] IS NOT NULL AS core_shaped, types['serial_number'] IS NOT NULL AS lookup_shaped,
           CASE WHEN id IS NULL THEN 'id'
                WHEN coalesce(types['color'], '') NOT IN ('VARCHAR', 'NULL') THEN 'color'
                WHEN coalesce(types['can_dance'], '') NOT IN ('BOOLEAN', 'NULL') THEN 'can_dance'
                WHEN coalesce(types['timestamp'], '') NOT IN ('VARCHAR', 'NULL') THEN 'timestamp' END AS core_fault,
           CASE WHEN id IS NULL THEN 'id'
                WHEN serial_number IS NULL THEN 'serial_number'
                WHEN payload_us IS NULL THEN 'timestamp' END AS lookup_fault
    FROM raw LEFT JOIN typed_members USING (source, message_id)
),
valid_messages AS (
    SELECT 'core' AS kind, * EXCLUDE (serial_number, types, contents)
    FROM messages WHERE core_fault IS NULL AND source <> 'lookup_topic'
    UNION ALL BY NAME
    SELECT 'lookup' AS kind, * EXCLUDE (color, can_dance, types, contents)
    FROM messages WHERE lookup_fault IS NULL AND source <> 'core_topic'
)"""


def run(
    relation: str = "used",
    name: str = "0",
    clock: str = "event_us",
    start: str = "epoch_us(date_trunc('second', make_timestamp(event_us)))",
    buffer_seconds: int = 30,
    retention_seconds: int = 30 * 86_400,
    retained_from: str = "event_us",
    expiry_clock: str = "clock",
    version: str = "payload_us",
) -> str:
    """Build a SELECT that adds each row's buffer deadline and state expiry, as input to ``build_released_ctes``."""
    return f"""
        SELECT {name} AS run, *, {clock} AS clock, {start} + {buffer_seconds} * {SECOND} AS own_deadline,
               {retained_from} + {retention_seconds} * {SECOND} AS own_expiry, {expiry_clock} AS expiry_clock,
               [{version}]::BIGINT[] AS newness
        FROM {relation}"""


def build_released_ctes(*runs: str, ties: str = "message_id") -> str:
    """Build the CTEs for ``released``: each core event with ``flushed_us``, ``lookup_id`` and ``current_serial``.

    The recursive ``walk`` CTE processes each id's rows in order and records the id's state after each row.
    """
    return f"""
taken AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY run, id ORDER BY clock, kind = 'core', {ties}) AS n
    FROM ({" UNION ALL BY NAME ".join(runs or [run()])})
),
walk AS (
    SELECT run, id, 0::BIGINT AS n, 0 AS buffer, 0 AS waiting, NULL::BIGINT AS deadline, NULL::BIGINT AS expiry,
           NULL::STRUCT(newness BIGINT[], message_id BIGINT, serial_number BIGINT) AS newest
    FROM taken WHERE n = 1
    UNION ALL
    SELECT run, id, n, buffer + (is_core AND found_waiting = 0)::INT, found_waiting + is_core::INT,
           if(if(is_core, found_waiting = 0, remembered IS NULL), own_deadline, deadline), own_expiry,
           if(is_core OR own.newness < remembered.newness, remembered, own)
    FROM (
        SELECT t.run, t.id, t.n, w.buffer, w.deadline, t.own_deadline, t.own_expiry, t.kind = 'core' AS is_core,
               struct_pack(t.newness, t.message_id, t.serial_number) AS own,
               if(t.clock > w.deadline OR t.expiry_clock > w.expiry, 0, w.waiting) AS found_waiting,
               if(t.expiry_clock > w.expiry, NULL, w.newest) AS remembered
        FROM walk w JOIN taken t ON t.run = w.run AND t.id = w.id AND t.n = w.n + 1
    )
),
flushes AS (
    SELECT run, id, buffer, least(deadline, expiry) AS flushed_us, newest.message_id AS lookup_id,
           newest.serial_number AS current_serial, newest.newness AS lookup_newness
    FROM walk WHERE waiting > 0 QUALIFY row_number() OVER (PARTITION BY run, id, buffer ORDER BY n DESC) = 1
),
released AS (
    SELECT taken.*, flushed_us, lookup_id, current_serial, lookup_newness, lookup_id IS NOT NULL AS matched
    FROM taken JOIN walk USING (run, id, n) JOIN flushes USING (run, id, buffer) WHERE kind = 'core'
)"""


# Replays the typed feeds with the default enrichment rules.
REPLAY_CTES = f"RECURSIVE {TYPED_CTES}, {build_released_ctes()}"
