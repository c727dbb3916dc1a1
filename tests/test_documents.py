"""Test JSON parsing and serialization against Python's parser. All malformed inputs are synthetic."""

import json
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from cupel.functions import documents
from cupel.operators.decoding import decode_events, has_key
from tests.brute_force import values as v

batch_settings = settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)

json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(2**70), 2**70)
    | st.floats(-1e6, 1e6)
    | st.text(max_size=4),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from(["a", "b", "é"]), children),
    max_leaves=5,
)


@st.composite
def edited_json(draw):
    text = json.dumps(draw(json_values), ensure_ascii=False)
    start = draw(st.integers(0, len(text)))
    end = draw(st.integers(start, min(start + 2, len(text))))
    return text[:start] + draw(st.text("{}[],:\"\\' \t\n1e.-", max_size=3)) + text[end:]


def evaluate(spark, texts, *columns):
    return (
        spark.createDataFrame([(text,) for text in texts], "text string")
        .coalesce(1)
        .select(*columns)
        .collect()
    )


def assert_parsing_matches_python(spark, texts):
    text_col = col("text")
    parsed_object = documents.parse_object(text_col, {"a": "string", "b": "variant"})
    actual = evaluate(
        spark,
        texts,
        documents.parse_value(text_col).isNotNull(),
        parsed_object.isNotNull(),
    )
    expected = [
        (v.parse_json(text) is not v.NOT_JSON, isinstance(v.parse_json(text), dict))
        for text in texts
    ]
    assert dict(zip(texts, map(tuple, actual), strict=True)) == dict(
        zip(texts, expected, strict=True)
    )


def test_parsing_requires_exactly_one_valid_json_value(spark):
    injections = [
        "{}]}",
        "{}],[1",
        '{}],"x":[{}',
        "{},{}",
        "1,2",
        '1,null],"x":[2',
        '{},{}],"damaged":null,"x":[1',
    ]
    nonstandard = [
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        "{a:1}",
        '{"a":"\t"}',
        '{"c":"\\x"}',
        '{"a":"\\x,"b":1}',
    ]
    valid = [
        " {}\r\n",
        "null",
        '"{}"',
        '{"a":1,"a":2}',
        '{"b":{"k":1,"k":2}}',
        '{"damaged":"x"}',
        "1e999",
    ]
    assert_parsing_matches_python(
        spark,
        [None, "", " ", "{} x", "{}\x0b", "/**/{}", *injections, *nonstandard, *valid],
    )


@batch_settings
@given(st.lists(edited_json(), min_size=100, max_size=100))
def test_parsing_mutated_json_matches_python(spark, texts):
    assert_parsing_matches_python(spark, texts)


def test_fields_are_not_coerced(spark):
    payloads = [
        '{"event_id": 17, "timestamp": 12, "data_quality_score": 0.845}',
        '{"event_id": "a", "event_id": null, "timestamp": 12.0, "data_quality_score": "0.9", "metadata": null}',
        '{"Event_Id": "a", "timestamp": "12", "data_quality_score": 1, "metadata": "{}"}',
        '{"event_id": "", "timestamp": 9223372036854775808}',
    ]
    columns = ["event_id", "timestamp_ms", "data_quality_score", "metadata"]
    events_df = decode_events(
        spark.createDataFrame([(text,) for text in payloads], "payload string"), columns
    )
    assert [
        tuple(row) for row in events_df.select(has_key("event_id"), *columns).collect()
    ] == [
        (True, "17", 12, Decimal("0.85"), "{}"),
        (True, None, None, None, "null"),
        (False, None, None, Decimal("1.00"), '"{}"'),
        (True, "", None, None, "{}"),
    ]


def test_with_members_preserves_other_members_without_duplicate_keys(spark):
    texts = [
        " {\r\n }\t",
        '{"n": null,\n "s": "a\\nb"}',
        '{"k": 0}',
        '{"k": 0, "t": 2.0, "q\\"": {"k": null}}',
    ]
    updated_texts = [
        row[0]
        for row in evaluate(
            spark, texts, documents.with_members(col("text"), {"k": lit(None)})
        )
    ]
    for original, updated in zip(texts, updated_texts, strict=True):
        expected = {**json.loads(original), "k": None}
        assert json.dumps(json.loads(updated), sort_keys=True) == json.dumps(
            expected, sort_keys=True
        )
        assert len(json.loads(updated, object_pairs_hook=list)) == len(expected)
        assert len(updated.splitlines()) == 1


NUMBERS = ["153.0", "19.90", "1e400", "-2E-7", "9" * 43, "12345678901234567890.2"]
NUMBERS += ["0.00001", "10000000.5", "-0.0", "2.5"]


def test_both_parsers_preserve_numeric_literals(spark):
    texts = [
        f'{{"s": "a\\", 1.0,", "n": {number}, "list": [7, {number}]}}'
        for number in NUMBERS
    ]
    parsed_value = documents.parse_value(col("text"))
    parsed_object = documents.parse_object(col("text"), {"n": "string"})
    number_col = documents.get_member(parsed_value, "n")
    columns = (
        parsed_object["n"],
        documents.as_text(number_col),
        documents.json_type(number_col),
        documents.is_string(number_col),
    )
    assert [
        tuple(row)
        for row in evaluate(spark, texts, *columns, documents.json_text(parsed_value))
    ] == [
        (
            number,
            number,
            "number",
            False,
            f'{{"list":[7,{number}],"n":{number},"s":"a\\", 1.0,"}}',
        )
        for number in NUMBERS
    ]
    assert_parsing_matches_python(
        spark,
        [
            "[01.0]",
            "[1.0.0]",
            "[-.10]",
            "[1.0e]",
            "{1.0}",
            "{1.0:1}",
            "[+1.0]",
            "[1.0 1.0]",
        ],
    )


def test_with_members_reserializes_only_when_top_level_key_exists(spark):
    texts = ['{"z": 1.50, "last_k": 0, "a": {"k": 1}}', '{"z": [1.50, 1e400], "k": 0}']
    assert [
        row[0]
        for row in evaluate(
            spark, texts, documents.with_members(col("text"), {"k": lit(2)})
        )
    ] == [
        '{"z": 1.50, "last_k": 0, "a": {"k": 1},"k":2}',
        '{"z":[1.50,1e400],"k":2}',
    ]
