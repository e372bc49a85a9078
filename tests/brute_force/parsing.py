"""Reference implementation of event validation and timestamp parsing."""

import json
import re
from datetime import UTC, datetime, timedelta
from decimal import Decimal

SECOND = 10**6
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
NOT_JSON = object()

ISO_TIMESTAMP_PATTERN = re.compile(
    r"(\d{4}-\d\d-\d\d|\d{8}|\d{4}-W\d\d(-\d)?|\d{4}W\d\d\d?)"
    r"([T ](\d\d(:\d\d(:\d\d([.,]\d+)?)?)?|\d{4}(\d\d([.,]\d+)?)?)(Z|[+-]\d\d(:?[0-5]\d)?)?)?",
    re.ASCII,
)
STORED_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{6})?[+-]\d\d:[0-5]\d", re.ASCII
)


class Json:
    """Compares equal to any JSON string that parses to the expected value."""

    def __init__(self, value):
        self.value = value

    def __eq__(self, text):
        return isinstance(text, str) and loads(text) == self.value

    def __repr__(self):
        return f"Json({self.value!r})"


def loads(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return NOT_JSON


def micros(text):
    parsed = datetime.fromisoformat(text)
    return (parsed.replace(tzinfo=parsed.tzinfo or UTC) - EPOCH) // timedelta(
        microseconds=1
    )


def format_iso(epoch_micros):
    return (EPOCH + timedelta(microseconds=epoch_micros)).isoformat()


def parse_time_if_matches(text, pattern):
    try:
        return micros(text) if text is not None and pattern.fullmatch(text) else None
    except ValueError:
        return None


def parse_unix_time(number, unit=SECOND):
    if abs(number) > 10**18:
        return None
    epoch_micros = round(
        Decimal(repr(number) if isinstance(number, float) else number) * unit
    )
    in_range = (
        micros("0001-01-01") <= epoch_micros <= micros("9999-12-31T23:59:59.999999")
    )
    return epoch_micros if in_range else None


def parse_time(value):
    """Parse a timestamp field into a status and epoch microseconds (None on failure)."""
    if isinstance(value, str):
        epoch_micros = parse_time_if_matches(value, ISO_TIMESTAMP_PATTERN)
        error_status = "invalid_iso"
    elif isinstance(value, int | float):
        epoch_micros = parse_unix_time(value)
        error_status = "out_of_range"
    else:
        epoch_micros = None
        error_status = "unsupported_type"
    return (error_status if epoch_micros is None else "ok"), epoch_micros


def judge(value):
    def reject(outcome):
        return {"outcome": outcome, "id": None, "event_ts": None, "payload": None}

    if not isinstance(value, dict):
        return reject("not_object")
    for name in ("id", "timestamp", "payload"):
        if name not in value:
            return reject(f"missing_{name}")
    raw_id = value["id"]
    is_string = isinstance(raw_id, str)
    normalized_id = (
        raw_id.strip() if is_string else json.dumps(raw_id, separators=(",", ":"))
    )
    if not (raw_id and normalized_id):
        return reject("empty_id")
    _, event_ts = parse_time(value["timestamp"])
    if event_ts is None:
        return reject("bad_timestamp")
    if not isinstance(value["payload"], dict):
        return reject("bad_payload")
    return {
        "outcome": "valid",
        "id": normalized_id,
        "event_ts": event_ts,
        "payload": Json(value["payload"]),
    }


def repair_event(value):
    def try_parse_object(text):
        parsed = loads(text) if isinstance(text, str) else None
        return parsed if isinstance(parsed, dict) else text

    value = try_parse_object(value)
    if not isinstance(value, dict):
        return value
    value = {
        name: try_parse_object(field) if name == "payload" else field
        for name, field in value.items()
    }
    if parse_time(value.get("timestamp"))[0] == "out_of_range":
        epoch_micros = parse_unix_time(value["timestamp"], unit=1000)
        value["timestamp"] = None if epoch_micros is None else format_iso(epoch_micros)
    return value


def members(payload):
    value = loads(payload)
    return value if isinstance(value, dict) else {}


def action_of(row):
    action = members(row["payload"]).get("action")
    return action if isinstance(action, str) else None


def decode(entry):
    def get_attribute(name):
        attribute = (entry["item"] or {}).get(name) or {}
        return attribute.get("s", attribute.get("n"))

    raw_count = get_attribute("event_count") or ""
    values = {
        "id": get_attribute("id"),
        "first_event_timestamp": parse_time_if_matches(
            get_attribute("first_event_timestamp"), STORED_TIMESTAMP_PATTERN
        ),
        "last_event_timestamp": parse_time_if_matches(
            get_attribute("last_event_timestamp"), STORED_TIMESTAMP_PATTERN
        ),
        "event_count": (
            (int(raw_count) or None) if re.fullmatch("[0-9]{1,9}", raw_count) else None
        ),
        "final_payload": get_attribute("final_payload"),
        "conflation_timestamp": parse_time_if_matches(
            get_attribute("conflation_timestamp"), STORED_TIMESTAMP_PATTERN
        ),
    }
    return {
        "entry_no": entry["entry_no"],
        **values,
        "sound": None not in values.values(),
    }
