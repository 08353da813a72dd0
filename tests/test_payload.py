"""Tests for strict JSON parsing. All malformed payloads are synthetic."""

import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from listinglake.functions import payload
from tests.support import evaluate

INVALID_JSON = [
    "",
    " ",
    "ping",
    '{"a": 1',
    "{'a': 1}",
    "{a: 1}",
    '{"a": 1,}',
    '{"a": 01}',
    '{"a": NaN}',
    '{"a": "tab\there"}',
    '{"a": "x\\q}',
    '{"_id": "x\t, "a": 1}',
    '{"a": [1,]}',
    '{"a": 1} x',
    '{"a": 1}]',
    '{"a": 1}{"a": 2}',
    '{"a": 1}, {"a": 2}',
    '\ufeff{"a": 1}',
    "17 18",
    '{"_id":"b"},{"_id":"listinglake_payload_mark"}]} junk',
    f'{{"a": 0{"1" * 1200}}}',
    f'{{{"1" * 1200}: 1}}',
]
NON_OBJECT_JSON = ["null", "17", '""', '"{}"', "true", "[]", '[{"a": 1}]']
JSON_OBJECTS = ["{}", ' {"a": 1}\r\n', '{"a": {"b": [1, {"c": null}]}}']
JSON_OBJECTS += ['{"a": -N.5, "b": [2, 0.N], "c": "\\" N,"}'.replace("N", "7" * 1200)]

PARSERS = (
    payload.parse_payload,
    payload.parse_typed_payload,
    payload.parse_id,
    lambda text: payload.parse_members(text, ["a"], verbatim=["a"]),
    lambda text: payload.parse_members(payload.quote_numbers(text), ["a"]),
)


def get_parse_success_flags(spark, parser, texts):
    return evaluate(spark, lambda text: parser(text).isNotNull(), texts)


def is_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_parsers_accept_only_a_single_valid_json_object(spark):
    texts = [*INVALID_JSON, *NON_OBJECT_JSON, *JSON_OBJECTS, None]
    for parser in PARSERS:
        assert get_parse_success_flags(spark, parser, texts) == [
            text in JSON_OBJECTS for text in texts
        ]


def test_is_json_accepts_any_single_valid_json_value(spark):
    texts = [*INVALID_JSON, *NON_OBJECT_JSON, *JSON_OBJECTS]
    assert evaluate(spark, payload.is_json, texts) == [
        text not in INVALID_JSON for text in texts
    ]


def test_parsers_agree_with_stdlib_json_on_fuzzed_payloads(spark):
    rng = random.Random(1)
    valid_json = (
        '{"_id": "7", "a": -1.50e2, "b": ["x\\u00e9\\n", {"a": null}], "c": true}'
    )
    fuzzed = [valid_json[:end] for end in range(len(valid_json))]
    for _ in range(3000):
        index = rng.randrange(len(valid_json))
        fuzzed.append(
            valid_json[:index]
            + rng.choice([*'"\\{}[],: 0.\t', ""])
            + valid_json[index + 1 :]
        )
    for parser in PARSERS:
        assert get_parse_success_flags(spark, parser, fuzzed) == list(
            map(is_object, fuzzed)
        )


def test_numeric_literals_are_preserved_verbatim(spark):
    numbers = [
        "1.50",
        "1e3",
        "-0",
        "0",
        "0.00001",
        "12345678.5",
        "1" * 30,
        "2.0",
        "-2.5E+3",
    ]
    texts = [
        f'{{"note": ":1.50,", "a" : {number} , "q\\"": 1.0}}' for number in numbers
    ]
    for parser in (
        lambda text: payload.parse_payload(text, verbatim=["a"]),
        *PARSERS[-2:],
    ):
        assert [document["a"] for document in evaluate(spark, parser, texts)] == numbers
    notes = evaluate(
        spark, lambda text: payload.parse_payload(text, ["a"])["note"], texts
    )
    assert set(notes) == {":1.50,"}


def test_has_field_matches_exact_top_level_key_even_when_value_is_null(spark):
    texts_with_field = ['{"é": null}', '{"\\u00e9": ""}']
    texts = [*texts_with_field, '{"É": 1}', '{"e\\u0301": 1}', '{"x": {"é": 1}}', "{"]
    actual = evaluate(
        spark, lambda text: payload.has_field(payload.parse_payload(text), "é"), texts
    )
    assert actual == [text in texts_with_field for text in texts]


def test_json_types(spark):
    cases = {
        '"1"': "string",
        "1": "number",
        "1.5": "number",
        "1e99": "number",
        "null": "null",
    }
    cases |= {"false": "boolean", "[]": "array", "{}": "object"}
    texts = [f'{{"a": {value}}}' for value in cases]
    types = evaluate(
        spark,
        lambda text: payload.json_type(payload.parse_typed_payload(text)["a"]),
        texts,
    )
    assert types == list(cases.values())


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(st.dictionaries(st.text(), st.none() | st.text()), min_size=1),
    st.booleans(),
)
def test_string_fields_round_trip_regardless_of_escaping(spark, documents, escape):
    texts = [json.dumps(document, ensure_ascii=escape) for document in documents]
    assert evaluate(spark, payload.parse_payload, texts) == documents
