"""Briefly buffer a stream of core events, then enrich each with the latest lookup for its key."""

import sys

from pyspark import cloudpickle

from holdover.operators.events import unite
from holdover.operators.replay import replay
from holdover.rules import Clock, Layout, Rules
from holdover.sinks.tables import AppendTable
from holdover.streaming.arrivals import BoundedWaitStream, TwoClockStream
from holdover.streaming.enrichment import EnrichmentStream
from holdover.streaming.ordered import ANY_ORDER, Watermark
from holdover.streaming.real_time import RealTimeEnrichment

__all__ = [
    "ANY_ORDER",
    "AppendTable",
    "BoundedWaitStream",
    "Clock",
    "EnrichmentStream",
    "Layout",
    "RealTimeEnrichment",
    "Rules",
    "TwoClockStream",
    "Watermark",
    "replay",
    "unite",
]

# Pickle the few functions that run in tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
