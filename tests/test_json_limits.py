"""Test that large values, deep nesting and unusual JSON literals cause no data loss or changes."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, length, unix_seconds

from lull.functions.json_source import _JsonReader
from lull.functions.json_values import with_member_types
from lull.operators.payloads import with_string_member
from lull.operators.validation import validate_text
from lull.session import create_small_dataframe
from lull.sources.files import judged_elements
from tests.brute_force.parsing import NOT_JSON, loads
from tests.support import conf, collect_tuples

JSON_EXCEEDING_SPARK_LIMITS = [
    '{"deep":' + "[" * 30_000 + "]" * 30_000 + "}",
    '{"deep":' * 1_001 + "1" + "}" * 1_001,
    '{"digits":' + "7" * 5_000 + "}",
    '{"' + "n" * 50_001 + '":1}',
    '{"text":"' + "x" * 20_000_001 + '"}',
]
RAW_ID_LITERALS = [
    "12345678.5",
    "0.0001",
    "1e999",
    "2e999",
    "1.50",
    "[1e2,{}]",
    "9" * 1_001,
]


def body(key='"a"', payload="{}", timestamp="1"):
    return f'{{"id": {key}, "timestamp": {timestamp}, "payload": {payload}}}'


def in_feed(spark, bodies):
    return validate_text(
        create_small_dataframe(spark, list(enumerate(bodies)), "pos long, body string")
    )


def in_one_file(spark, bodies):
    file_text = f"[{', '.join(bodies)}]"
    return judged_elements(
        create_small_dataframe(spark, [(1, file_text)], "file_id int, file_text string")
    )


@pytest.fixture(params=[in_feed, in_one_file])
def judged(request, spark):
    def validate_and_collect(bodies, *columns):
        return [
            row[1:]
            for row in collect_tuples(request.param(spark, bodies), "pos", *columns)
        ]

    return validate_and_collect


def test_elements_exceeding_spark_limits_parse_without_affecting_others(judged):
    payloads = ["{}", *JSON_EXCEEDING_SPARK_LIMITS, "{}"]
    bodies = [
        *(body(payload=payload) for payload in payloads),
        "[" * 2_000 + "]" * 2_000,
        JSON_EXCEEDING_SPARK_LIMITS[0],
    ]
    expected = [("valid", len(payload)) for payload in payloads]
    expected += [("not_object", None), ("missing_id", None)]
    assert judged(bodies, "outcome", length("payload")) == expected


def test_preserves_id_and_payload_values(judged):
    escape_cases = {
        r'"\ud800"': r"\ud800",
        r'"\ud801"': r"\ud801",
        r'"😀"': "\U0001f600",
    }
    assert judged(map(body, [*RAW_ID_LITERALS, *escape_cases]), "id") == [
        (key,) for key in [*RAW_ID_LITERALS, *escape_cases.values()]
    ]
    payloads = ['{"x":1e999}', '{"x":[-1e999,"Infinity"]}', r'{"x":"\udc00 y"}']
    assert judged([body(payload=payload) for payload in payloads], "payload") == list(
        zip(payloads)
    )


def test_extreme_numbers_as_timestamps_and_ids(judged):
    timestamps = ["1e-999999999", "1e999999999", "1." + "0" * 2_000]
    bodies = [body("1.5", timestamp=timestamp) for timestamp in timestamps]
    bodies += [body("0e5"), body("-0." + "0" * 2_000)]
    assert judged(bodies, "outcome", unix_seconds("event_ts")) == [
        *(("valid", 0), ("bad_timestamp", None), ("valid", 1)),
        *[("empty_id", None)] * 2,
    ]


def test_duplicate_json_keys_do_not_require_session_config(spark):
    config_key = "spark.sql.variant.allowDuplicateKeys"
    duplicate_keys_json = (
        '{"id": 1, "id": "b", "timestamp": 1, "payload": {}, "payload": {"n": [1, 2]}}'
    )
    payloads_df = create_small_dataframe(
        spark,
        [(duplicate_keys_json,), (JSON_EXCEEDING_SPARK_LIMITS[0],)],
        "payload string",
    )
    with conf(spark, {config_key: "false"}):
        assert collect_tuples(
            in_feed(spark, [duplicate_keys_json]), "id", "payload"
        ) == [("b", '{"n":[1,2]}')]
        assert collect_tuples(with_string_member(payloads_df, "id"), "id") == [
            (None,),
            ("b",),
        ]
        types_df = with_member_types(payloads_df, "types", col("payload"))
        assert collect_tuples(types_df, explode("types")) == [
            *(
                ("deep", "array"),
                ("id", "string"),
                ("payload", "object"),
                ("timestamp", "number"),
            )
        ]
        assert spark.conf.get(config_key) == "false"


@settings(max_examples=2_000, deadline=None)
@given(
    st.lists(st.sampled_from([*"[[]]{},, 1", '"a"', '"a":', '{"a":', "null", "NaN"]))
)
def test_json_reader_matches_strict_parser(tokens):
    class StepwiseJsonReader(_JsonReader):
        def _end_of_value(self, source, at, whole):
            return super()._end_of_value(source, at, whole=False)

    for text in ("".join(tokens), f"[{''.join(tokens)}]"):
        expected = loads(text)
        actual = _JsonReader().split(text.encode())
        assert actual == StepwiseJsonReader().split(text.encode())
        assert (actual is None) == (expected is NOT_JSON)
        if isinstance(expected, list):
            assert list(map(json.loads, actual["elements"])) == expected
