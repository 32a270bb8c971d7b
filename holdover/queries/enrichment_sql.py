"""DuckDB reference SQL for the ``enrichment`` queries."""

from holdover.queries.shared_sql import (
    MESSAGE_CTES,
    REPLAY_CTES,
    SECOND,
    TYPED_CTES,
    latest_per_id_sql,
    build_released_ctes,
    run,
)

_CUTOVER = "epoch_us(TIMESTAMP '2025-05-01')"
_TOPICS = "(FROM valid_messages WHERE source <> 'mixed_messages')"
_ENRICHED = 'SELECT id, color, can_dance, current_serial, payload_time AS "timestamp" FROM released WHERE matched'

ENRICH_MIXED_STREAM = f"""
WITH RECURSIVE {MESSAGE_CTES}, {build_released_ctes(run("valid_messages WHERE source = 'mixed_messages'"))}
{_ENRICHED}"""

ENRICH_TWO_TOPICS = f"""
WITH RECURSIVE {MESSAGE_CTES}, {build_released_ctes(run(_TOPICS, clock="publish_us"))}
{_ENRICHED}"""

ENRICH_PREWARMED_TOPICS = f"""
WITH RECURSIVE {MESSAGE_CTES}, {TYPED_CTES},
prewarmed AS ({_TOPICS} UNION ALL BY NAME {latest_per_id_sql("archived")}),
{build_released_ctes(run("prewarmed"), ties="message_id, source NULLS FIRST")}
{_ENRICHED}"""

ENRICH_ON_ARRIVAL_CLOCK = f"""
WITH RECURSIVE {TYPED_CTES}, {build_released_ctes(run(clock="publish_us", start="publish_us"))}
SELECT message_id, id, current_serial FROM released"""

ENRICH_WITHIN_LATENESS_LIMIT = f"""
WITH RECURSIVE {TYPED_CTES}, {build_released_ctes(run(f"used WHERE publish_us - event_us <= 600 * {SECOND}"))}
SELECT message_id, id, if(matched, 'matched', 'unmatched') AS status, current_serial FROM released
UNION ALL
SELECT message_id, id, 'late', NULL FROM cores WHERE publish_us - event_us > 600 * {SECOND}"""

ENRICH_STREAM_FROM_ARCHIVE = f"""
WITH {TYPED_CTES}
SELECT c.message_id, id, color, can_dance, c.payload_time, a.message_id IS NOT NULL AS matched,
       coalesce(a.serial_number, 0) AS current_serial, make_timestamp(a.event_us) AS lookup_event_time
FROM cores c LEFT JOIN {latest_per_id_sql("archived")} a USING (id)"""

ENRICH_CLICKS_WITH_PURCHASES = f"""
WITH RECURSIVE used AS (
    SELECT if(event_type = 'click', 'core', 'lookup') AS kind, user_id AS id, event_id AS message_id, value,
           event_id AS serial_number, epoch_us(ts) AS event_us, epoch_us(ts) AS payload_us
    FROM events WHERE event_type IN ('click', 'purchase') AND user_id IS NOT NULL AND ts IS NOT NULL
),
{build_released_ctes(run(buffer_seconds=86_400, retention_seconds=259_200))}
SELECT message_id AS event_id, id AS user_id, value, lookup_id AS purchase_event_id FROM released WHERE matched"""

ENRICH_RESUME_AFTER_STOP = f"""
WITH RECURSIVE {TYPED_CTES}, {build_released_ctes(run(clock="publish_us"))}
SELECT message_id, id, current_serial FROM released"""

ENRICH_ACROSS_REDEPLOY = f"""
WITH RECURSIVE {TYPED_CTES},
successor AS (
    FROM used WHERE event_us >= {_CUTOVER} UNION ALL {latest_per_id_sql(f"lookups WHERE event_us < {_CUTOVER}")}
),
{build_released_ctes(run(f"used WHERE event_us < {_CUTOVER}", "'old'"), run("successor", "'new'"))}
SELECT message_id, id, run AS deployment, current_serial FROM released"""

BACKFILL_THEN_STREAM = f"""
WITH {REPLAY_CTES}
SELECT message_id, id, if(flushed_us < {_CUTOVER}, 'batch', 'stream') AS stage, current_serial FROM released"""

_EARLIER_ARRIVALS_WINDOW = (
    "OVER (ORDER BY publish_us RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)

ENRICH_ON_BOTH_CLOCKS = f"""
WITH RECURSIVE {MESSAGE_CTES}, {TYPED_CTES},
marked AS (
    SELECT *, publish_us AS place, max(event_us) FILTER (kind = 'core') {_EARLIER_ARRIVALS_WINDOW} AS cores_at,
           max(event_us) FILTER (kind = 'lookup') {_EARLIER_ARRIVALS_WINDOW} AS lookups_at,
           if(cores_at IS NULL OR lookups_at IS NULL, NULL, least(publish_us, cores_at, lookups_at)) AS watermark_us
    FROM {_TOPICS}
    UNION ALL BY NAME SELECT *, -(1::BIGINT << 62) AS place FROM {latest_per_id_sql("archived")}
),
{build_released_ctes(run("marked", clock="place", expiry_clock="watermark_us"))}
SELECT message_id, id, color, can_dance, current_serial, payload_time AS "timestamp",
       make_timestamp(watermark_us) AS watermark
FROM released"""

_TAKEN_SECOND = "epoch_us(date_trunc('second', make_timestamp(taken_us)))"
_VERSION_ORDER = "payload_us, event_us, message_id"

ENRICH_WITH_BOUNDED_WAIT = f"""
WITH RECURSIVE {TYPED_CTES},
retimed AS (
    SELECT *, greatest(event_us, max(least(event_us, publish_us)) {_EARLIER_ARRIVALS_WINDOW} - 60 * {SECOND}) AS taken_us
    FROM used
),
{build_released_ctes(run("retimed", clock="taken_us", start=_TAKEN_SECOND, retained_from="taken_us", version=_VERSION_ORDER))}
SELECT message_id, id, make_timestamp(taken_us) AS taken_at, make_timestamp(flushed_us) AS flushed_at, current_serial
FROM released"""

PREWARM_FROM_CURRENT_LOOKUPS = f"""
WITH RECURSIVE {TYPED_CTES},
prewarmed AS (
    SELECT *, 1 AS is_live, event_us AS original_us FROM used
    UNION ALL BY NAME
    SELECT * REPLACE (epoch_us(TIMESTAMP '2025-03-01') AS event_us), 0 AS is_live, epoch_us(event_time) AS original_us
    FROM {latest_per_id_sql("archived")}
),
{build_released_ctes(run("prewarmed", version="payload_us, is_live, original_us, message_id"))}
SELECT message_id, id, current_serial, make_timestamp(lookup_newness[3]) AS lookup_event_time FROM released"""
