"""Load tables as lists of rows and simulate the idle timer in pure Python."""

from collections import defaultdict
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property
from itertools import pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force.parsing import SECOND, decode, format_iso, judge, loads, micros

MINUTE = 60 * SECOND
HOUR = 3600 * SECOND
DAY = 86400 * SECOND
IDLE = 30 * SECOND
TOLERANCE = 300 * SECOND
LIMIT = 10_000
RESTART, STOP, END_OF_TRAINING = map(
    micros, ("2025-03-03", "2025-03-07T12:00", "2025-03-08")
)
NEVER = float("inf")


def arrow_to_rows(table):
    """Convert an Arrow table to a list of dicts, with timestamps as epoch microseconds."""
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return pa.table(columns, names=table.column_names).to_pylist()


class Tables:
    """Reader for the Parquet tables in a directory."""

    def __init__(self, folder):
        self.folder = str(folder)

    def __getitem__(self, name):
        return arrow_to_rows(pq.read_table(f"{self.folder}/{name}.parquet"))

    @cached_property
    def pushed(self):
        return [
            r for r in self["object_events"] if None not in (r["id"], r["event_ts"])
        ]

    @cached_property
    def messages(self):
        return [
            {
                **m,
                **judge(loads(m["body"])),
                "seq": m["msg_no"],
                "arrived_at": m["received_at"],
            }
            for m in self["feed_messages"]
        ]

    @cached_property
    def elements(self):
        parsed_files = ((f, loads(f.pop("file_text"))) for f in self["input_files"])
        return [
            {**file, **judge(element), "pos": pos, "seq": (file["file_id"], pos)}
            for file, root in parsed_files
            if isinstance(root, list)
            for pos, element in enumerate(root)
        ]

    @cached_property
    def entries(self):
        decoded = ({**entry, **decode(entry)} for entry in self["put_item_log"])
        return [entry for entry in decoded if entry["sound"]]


def valid(rows):
    return [row for row in rows if row["outcome"] == "valid"]


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else row[key]].append(row)
    return groups


def sort_by_clock(rows, clock):
    return sorted(rows, key=itemgetter(clock, "seq"))


def floor_timestamp(timestamp, interval):
    return timestamp - timestamp % interval


def to_utc_date(timestamp):
    return date(1970, 1, 1) + timedelta(days=timestamp // DAY)


def setting(row, name, default):
    value = row.get(name)
    return value if value is not None and 0 < value < NEVER else default


def percentile(values, percent):
    return sorted(values)[-(-len(values) * percent // 100) - 1]


@dataclass
class EventGroup:
    """Events conflated into one record, with its emit time and reason."""

    rows: list
    record_no: int
    emitted_at: int
    reason: str = "idle"

    @property
    def first(self):
        return self.rows[0]

    @property
    def last(self):
        return self.rows[-1]

    def skewed(self, tolerance=TOLERANCE):
        pairs = pairwise(self.rows)
        return [
            (a, b) for a, b in pairs if abs(b["event_ts"] - a["event_ts"]) > tolerance
        ]

    def overtaken(self):
        return [(a, b) for a, b in pairwise(self.rows) if b["event_ts"] < a["event_ts"]]

    def record(self, **extra_fields):
        return {
            "id": self.first["id"],
            "record_no": self.record_no,
            "first_event_timestamp": self.first["event_ts"],
            "last_event_timestamp": self.last["event_ts"],
            "total_events": len(self.rows),
            "final_payload": self.last["payload"],
            "conflation_timestamp": self.emitted_at,
            "emit_reason": self.reason,
            "final_msg_no": self.last["seq"],
            **extra_fields,
        }

    def texts(self, **extra_fields):
        """Serialize the record to the attribute format of envelopes and keyed table items."""
        record = self.record()
        iso_times = {
            name: format_iso(value)
            for name, value in record.items()
            if name.endswith("timestamp")
        }
        payload = self.last["payload"]
        return {
            **record,
            **iso_times,
            "operation": "put_item",
            "table_name": "conflated_events",
            "event_count": str(len(self.rows)),
            "total_events": str(len(self.rows)),
            "payload": payload,
            "final_payload": "null" if payload is None else payload,
            **extra_fields,
        }


def simulate_timers(rows, clock, idle=IDLE, limit=NEVER, key="id", settings_of=None):
    """Simulate each key's idle timer and return the event groups in emission order per key."""
    emitted = []
    for key_rows in group_by(rows, key).values():
        group = None
        for row in sort_by_clock(key_rows, clock):
            idle_timeout, max_events = (
                settings_of(row) if settings_of else (idle, limit)
            )
            is_timer_active = group is not None and row[clock] <= group.emitted_at
            if is_timer_active and len(group.rows) >= max_events:
                group.emitted_at, group.reason = row[clock], "cap"
            if not is_timer_active or group.reason == "cap":
                group = EventGroup([], group.record_no + 1 if group else 1, 0)
                emitted.append(group)
            group.rows.append(row)
            group.emitted_at = row[clock] + idle_timeout
    return emitted


def gaps(rows):
    """Return ``(row, inter-arrival time)`` pairs per id, skipping each id's first row."""
    return [
        (row, row["arrived_at"] - previous["arrived_at"])
        for id_rows in group_by(rows, "id").values()
        for previous, row in pairwise(sort_by_clock(id_rows, "arrived_at"))
    ]
