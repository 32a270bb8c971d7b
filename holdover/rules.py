"""Enrichment configuration: timer settings (``Rules``) and column mapping (``Layout``)."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

from holdover.functions.times import SECOND

KIND = "kind"
CORE = "core"
LOOKUP = "lookup"


class Clock(Enum):
    """The time domain of a message timestamp: event time or arrival time."""

    EVENT = "event"
    ARRIVAL = "arrival"


@dataclass(frozen=True)
class Rules:
    """Timer settings for an enrichment.

    Per key, rows are processed in ``order`` time, lookups first on ties. Core events are buffered
    and lookups are stored in state. A core event entering an empty buffer, or a lookup arriving when
    none is stored, sets the key's flush deadline. Every row sets the key's expiry. Each timer fires
    before the first row later than it and flushes the buffered core events with the latest lookup;
    the expiry timer then evicts the lookups.

    Attributes:
        buffer_seconds: Delay between the row that sets the flush deadline and that deadline.
        retention_seconds: State TTL, measured from the row's event time.
        order: The time domain used to order rows and fire timers.
        buffer_from: The timestamp the deadline is measured from: the event time, floored to whole
            seconds, or the exact arrival time.
    """

    buffer_seconds: int = 30
    retention_seconds: int = 30 * 24 * 60 * 60
    order: Clock = Clock.EVENT
    buffer_from: Clock = Clock.EVENT

    def __post_init__(self) -> None:
        if not 0 <= self.buffer_seconds < self.retention_seconds:
            raise ValueError(
                f"the buffer ({self.buffer_seconds} s) must be at least 0 and shorter than "
                f"the retention ({self.retention_seconds} s)"
            )

    @property
    def buffer_micros(self) -> int:
        return self.buffer_seconds * SECOND

    @property
    def retention_micros(self) -> int:
        return self.retention_seconds * SECOND


@dataclass(frozen=True)
class Layout:
    """Column mapping for a union of core events and lookups, tagged by ``kind``.

    Attributes:
        key: The join key shared by core events and lookups.
        event_time: The timestamp set by the producer.
        arrival_time: When the message reached the broker.
        version: The timestamp used to select the latest lookup.
        ties: Non-null tie-breaker columns for equal versions. If still tied, the last row processed wins.
        sequence: Secondary sort columns for rows with the same kind and timestamp.
        carry: Core event columns that are passed through unchanged.
        take: Lookup columns that are added to the core events.
    """

    key: str = "id"
    event_time: str = "event_time"
    arrival_time: str = "publish_time"
    version: str = "payload_ts"
    sequence: tuple[str, ...] = ("message_id",)
    carry: tuple[str, ...] = ()
    take: tuple[str, ...] = ("serial_number",)
    ties: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        column_names = (self.key, *self.carry, *self.take)
        if len(set(column_names)) < len(column_names):
            raise ValueError(
                f"key, carried and taken columns must have different names: {column_names}"
            )

    def stamp(self, clock: Clock) -> str:
        """Return the name of the timestamp column for ``clock``."""
        return self.event_time if clock is Clock.EVENT else self.arrival_time

    def columns(self, rules: Rules) -> set[str]:
        """Return the input columns that an enrichment requires under ``rules``."""
        time_columns = (
            self.event_time,
            self.stamp(rules.order),
            self.stamp(rules.buffer_from),
            self.version,
        )
        return {
            KIND,
            self.key,
            *time_columns,
            *self.ties,
            *self.sequence,
            *self.carry,
            *self.take,
        }


# Layout for the typed feeds that passes through every core event column.
FULL_CORE_LAYOUT = Layout(
    carry=(
        "message_id",
        "color",
        "can_dance",
        "payload_time",
        "event_time",
        "publish_time",
    )
)
