"""Event conflation on Apache Spark: emit one record per burst of events for each id."""

import sys

from pyspark import cloudpickle

from lull.operators.bursts import (
    ARRIVAL_TIME,
    EVENT_TIME,
    RECORD_COLUMNS,
    conflate,
    conflate_all,
    conflate_as_of,
    pending_as_of,
)
from lull.operators.timers import conflate_capped
from lull.operators.validation import dead_letters, valid_events, validate_text
from lull.plans.config import RunConfig
from lull.plans.file_runs import run
from lull.plans.follow import FeedFollower
from lull.session import build_session
from lull.settings import Settings
from lull.sinks.emitters import EnvelopeFolder, ItemTable
from lull.sinks.table import Table
from lull.sources.files import (
    judged_elements,
    read_event_files,
    read_event_lines,
    read_listed_files,
)
from lull.sources.typed import events_from
from lull.streaming.service import ConflationService
from lull.streaming.sessions import conflate_stream

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "ARRIVAL_TIME",
    "EVENT_TIME",
    "RECORD_COLUMNS",
    "ConflationService",
    "EnvelopeFolder",
    "FeedFollower",
    "ItemTable",
    "RunConfig",
    "Settings",
    "Table",
    "build_session",
    "conflate",
    "conflate_all",
    "conflate_as_of",
    "conflate_capped",
    "conflate_stream",
    "dead_letters",
    "events_from",
    "judged_elements",
    "pending_as_of",
    "read_event_files",
    "read_event_lines",
    "read_listed_files",
    "run",
    "valid_events",
    "validate_text",
]
