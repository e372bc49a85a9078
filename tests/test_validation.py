import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lull.operators.validation import (
    ERROR_PREFIX,
    dead_letters,
    valid_events,
    validate_text,
)
from lull.session import create_small_dataframe
from lull.sources.files import judged_elements
from tests.brute_force.parsing import judge, loads
from tests.support import assert_same_rows, at, collect_dicts, collect_tuples

VALID_EVENT = {
    "id": "user",
    "timestamp": "2025-01-01T14:23:05Z",
    "payload": {"action": "login"},
}


def judged(spark, *documents, repair=False):
    bodies = [doc if isinstance(doc, str) else json.dumps(doc) for doc in documents]
    messages_df = create_small_dataframe(
        spark, list(enumerate(bodies)), "msg_no int, body string"
    )
    return validate_text(messages_df, repair=repair)


def test_routes_only_malformed_events_to_dead_letters(spark):
    result_df = judged(
        spark,
        VALID_EVENT,
        VALID_EVENT | {"id": ""},
        {"timestamp": 1, "payload": {}},
        VALID_EVENT | {"timestamp": "invalid-timestamp"},
        VALID_EVENT | {"id": 7, "payload": "{}"},
        [VALID_EVENT],
        "{",
    )
    assert collect_tuples(valid_events(result_df), "id", "event_ts", "payload") == [
        ("user", at(5), '{"action":"login"}')
    ]
    dead_letter_rows = collect_tuples(
        dead_letters(result_df), "msg_no", "error", "detail", "logged_id"
    )
    assert all(error.startswith(ERROR_PREFIX) for _, error, *_ in dead_letter_rows)
    assert [
        (error.removeprefix(ERROR_PREFIX), *rest)
        for _, error, *rest in dead_letter_rows
    ] == [
        ("Event ID cannot be empty", 'got ""', ""),
        ("Event data missing required field: 'id'", None, "unknown"),
        ("Invalid timestamp format", "invalid_iso: invalid-timestamp", "user"),
        ("Event payload must be a dictionary", "got string", "7"),
        ("Event data must be a dictionary", "got array", "unknown"),
        ("Event data must be a dictionary", "got no single JSON value", "unknown"),
    ]


def test_reports_first_failed_validation_rule(spark):
    null_event = {"id": None, "timestamp": None, "payload": None}
    documents = [
        {},
        {"id": None},
        {"id": None, "timestamp": None},
        null_event,
        null_event | {"id": "a"},
    ]
    assert [
        outcome
        for _, outcome in collect_tuples(judged(spark, *documents), "msg_no", "outcome")
    ] == [
        "missing_id",
        "missing_timestamp",
        "missing_payload",
        "empty_id",
        "bad_timestamp",
    ]


def test_ids_are_normalized_to_trimmed_strings(spark):
    raw_ids = [
        " a b\u3000",
        42,
        "42",
        2**53 + 1,
        10**50,
        42.0,
        True,
        "0",
        "null",
        "\u200ba",
    ]
    result_df = judged(spark, *(VALID_EVENT | {"id": value} for value in raw_ids))
    assert [key for _, key in collect_tuples(result_df, "msg_no", "id")] == [
        *(
            "a b",
            "42",
            "42",
            str(2**53 + 1),
            str(10**50),
            "42.0",
            "true",
            "0",
            "null",
            "\u200ba",
        )
    ]


def test_payloads_preserve_key_order_and_numeric_types(spark):
    payload = {
        "z": 7.0,
        "a": [10**50, -0.0, 0.1],
        "m": {"y": None, "b": 'quoted "\u00e9"'},
    }
    event = VALID_EVENT | {"payload": payload}
    json_options = {"separators": (",", ":"), "ensure_ascii": False}
    files_df = create_small_dataframe(
        spark, [(1, json.dumps([event]))], "file_id int, file_text string"
    )
    for result_df in (judged(spark, event), judged_elements(files_df)):
        assert collect_tuples(result_df, "payload") == [
            (json.dumps(payload, **json_options),)
        ]


def test_duplicate_json_keys_use_last_value_even_if_null(spark):
    prefix = '{"id": 1, "timestamp": 1, "payload": {"n": 1}, '
    suffixes = ('"id": null}', '"payload": null}', '"id": 2, "payload": {"n": 2}}')
    result_df = judged(spark, *(prefix + suffix for suffix in suffixes))
    assert collect_tuples(result_df, "msg_no", "outcome", "id", "payload") == [
        (0, "empty_id", None, None),
        (1, "bad_payload", None, None),
        (2, "valid", "2", '{"n":2}'),
    ]


def test_each_repair_is_applied_once(spark):
    malformed_event = VALID_EVENT | {"timestamp": 1735741385000, "payload": '{"n": 1}'}
    double_encoded = json.dumps(json.dumps(malformed_event))
    nanosecond_event = VALID_EVENT | {"timestamp": 1735741385e9}
    result_df = judged(
        spark, double_encoded, json.dumps(double_encoded), nanosecond_event, repair=True
    )
    assert collect_tuples(result_df, "msg_no", "outcome", "event_ts", "payload") == [
        (0, "valid", at(5), '{"n": 1}'),
        (1, "not_object", None, None),
        (2, "bad_timestamp", None, None),
    ]


@st.composite
def damaged(draw, document):
    """Simulate corruption by replacing a short span of the serialized document with JSON punctuation."""
    text = json.dumps(document)
    start = draw(st.sampled_from([0, len(text)]) | st.integers(0, len(text)))
    replacement = draw(st.text("[]{},:\"' \n0", max_size=4))
    return text[:start] + replacement + text[start + draw(st.integers(0, 2)) :]


FUZZ_SETTINGS = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


@FUZZ_SETTINGS
@given(st.lists(damaged(VALID_EVENT), min_size=200, max_size=200))
def test_corrupt_message_validation_matches_strict_parser(spark, bodies):
    expected = [
        {"msg_no": msg_no, **judge(loads(body))} for msg_no, body in enumerate(bodies)
    ]
    assert_same_rows(collect_dicts(judged(spark, *bodies)), expected, list(expected[0]))


@FUZZ_SETTINGS
@given(st.lists(damaged([VALID_EVENT, 1]), min_size=200, max_size=200))
def test_corrupt_file_validation_matches_strict_parser(spark, texts):
    files_df = create_small_dataframe(
        spark, list(enumerate(texts)), "file_id int, file_text string"
    )
    expected = [
        {"file_id": file_id, "pos": pos, **judge(element)}
        for file_id, parsed in enumerate(map(loads, texts))
        if isinstance(parsed, list)
        for pos, element in enumerate(parsed)
    ]
    columns = ["file_id", "pos", "outcome", "id", "event_ts", "payload"]
    assert_same_rows(collect_dicts(judged_elements(files_df)), expected, columns)
