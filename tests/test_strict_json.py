"""Tests comparing the strict JSON parser with Python's. All malformed inputs are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import array_size, col, lit

from tallywake.functions.strict_json import with_json_object
from tests.support import create_df, get_physical_plan

SPARK_SCHEMA = (
    "n bigint, s string, o struct<s: string, n: bigint>, a array<struct<s: string>>"
)
PYTHON_SCHEMA = {"n": int, "s": str, "o": {"s": str, "n": int}, "a": [{"s": str}]}

JSON_VALUES = r"""
    0 -0 7 -7 1.0 1.5 1e2 1E+2 1e999 -1e999 0.1e-400 9223372036854775807 9223372036854775808
    -9223372036854775808 -9223372036854775809 true false null "" "x" "7" "-1.5e3" "true" "null"
    "Infinity" "\"Infinity\"" "[1]" "{}" "\u00e9\n\/" "\ud83d\ude00" "é" [] [7] ["x"] [null] {}
    {"s":"x"} {"s":7,"n":7} {"s":"7","n":"7"} [{"s":"x"},7,null,{"s":7},[],"",{"S":"x"}]
    01 +1 1. .5 - NaN Infinity -Infinity 'x' "\x" "\u12" tru True [7,] {"s":"x",} /**/7 0x10
""".split()

JSON_TEXTS = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"x"',
        "{}",
        " \t\r\n{ } \n",
        '[{"n":1}]',
        "{'n':1}",
        "{n:1}",
    ),
    *(
        '{"n":1} x',
        '{"n":1}{"n":2}',
        '{"n":1}\n{"n":2}',
        '{"n":1},',
        '{"n":1}}',
        '{"n":1}]',
    ),
    *(
        '{"n":1},"end":1}',
        '{"n":1},"value":{"n":2}',
        '{"n":1},"other":2',
        '{"n":1},"fault":null',
    ),
    *(
        '{"n":1},{"n":2}',
        '{"n":1},{}]}',
        '{"n":1}],"other":[{"n":2}',
        '{"n":"x"},{}',
        '{"n":1}]}',
    ),
    *('{"n":"x"},"other":2', '{"n":1}//', '{"n":1', '{"s":"a\tb"}', '{"z":"a\tb"}'),
    *(
        '\ufeff{"n":1}',
        '\x0c{"n":1}',
        '{"n":1}\x00',
        '{"n":1}\xa0',
        '{"N":1}',
        r'{"\u006e":1}',
    ),
    *(
        '{"n":1},0',
        '{"n":1},0]',
        '{"n":1},null]',
        '{"n":1},1e999]',
        '{"n":1}],[{"n":2}',
    ),
    '{"end":1,"fault":"x","value":2,"n":3}',
    json.dumps(
        {f"{letter}{n}": n for letter in "aé\uffff😀" for n in range(100)} | {"n": 1}
    ),
    '{"z":"' + "long " * 200_000 + '","n":1}',
    '{"z":' + "[" * 500 + "]" * 500 + ',"n":1,"s":1}',
]


def parse_with_python(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return conform_to_schema(
            json.loads(text, parse_constant=reject_constant), PYTHON_SCHEMA
        )
    except (TypeError, ValueError):
        return None


def conform_to_schema(value, schema):
    if type(value) is not (schema if isinstance(schema, type) else type(schema)):
        return None
    if isinstance(schema, dict):
        return {
            name: conform_to_schema(value.get(name), field_schema)
            for name, field_schema in schema.items()
        }
    if isinstance(schema, list):
        return [conform_to_schema(element, schema[0]) for element in value]
    return value if schema is str or -(2**63) <= value < 2**63 else None


def assert_matches_python_parser(spark, texts):
    df = create_df(spark, "text string", [(text,) for text in texts])
    parsed_rows = (
        with_json_object(df, "json", col("text"), SPARK_SCHEMA).toArrow().to_pylist()
    )
    assert len(parsed_rows) == len(texts)
    assert [
        row for row in parsed_rows if row["json"] != parse_with_python(row["text"])
    ] == []


def test_accepts_only_a_single_well_formed_object(spark):
    assert_matches_python_parser(spark, JSON_TEXTS)


def test_does_not_coerce_types_in_any_position(spark):
    templates = [
        '"n":@',
        '"s":@',
        '"o":@',
        '"a":@',
        '"z":@',
        '"o":{"s":@,"n":@}',
        '"a":[@,{"s":@}]',
    ]
    assert_matches_python_parser(
        spark,
        [
            "{" + template.replace("@", value) + "}"
            for template in templates
            for value in JSON_VALUES
        ],
    )


def test_type_mismatch_does_not_affect_sibling_fields(spark):
    pairs = [(first, second) for first in JSON_VALUES for second in JSON_VALUES]
    assert_matches_python_parser(
        spark, [f'{{"o":{a},"n":{b},"a":{a},"s":{b}}}' for a, b in pairs]
    )


def test_fuzzed_inputs_match_python_parser(spark):
    rng = random.Random(3)
    valid_json = '{"n": 12, "s": "ab", "o": {"s": "c", "n": -3}, "y": [1.5, "\\n"], "a": [{"s": "d"}]}'

    def mutate_json():
        chars = list(valid_json)
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(chars) + 1)
            chars[index : index + rng.randint(0, 2)] = rng.choice(
                [*'{}[]",:\\ 0.e-', ""]
            )
        return "".join(chars)

    assert_matches_python_parser(spark, [mutate_json() for _ in range(20_000)])


def test_fallback_parse_affects_only_oversized_token(spark):
    templates = ['"n":@', '"s":@', '"o":@', '"a":[@,{"s":@}]']
    texts = [
        "{" + template.replace("@", value) + "}"
        for template in templates
        for value in JSON_VALUES
    ]
    texts += [text for text in JSON_TEXTS if text and "{" in text]
    assert_matches_python_parser(
        spark, [t.replace("{", f'{{"big":{"9" * 1_001},', 1) for t in texts]
    )


def test_long_numbers_keys_and_strings(spark):
    digits = "9" * 1_200
    long_string = r"a\"]\ud83d\ude00" * 30_000
    number_templates = [
        "@",
        "-@",
        "0.@",
        "1e-@",
        "0@",
        "@.",
        "@-1",
        "+@",
        "@x",
        '"@"',
        "@ @",
    ]
    key_templates = [
        '"@":1',
        '"@" :1,"@2":1',
        '"@"',
        '"@\t":1',
        r'"@\u12":1',
        '"@:1',
        '"@":1,"s":"@"',
    ]
    assert_matches_python_parser(
        spark,
        [
            f'{{"s":"x","n":{number.replace("@", digits)}}}'
            for number in number_templates
        ]
        + [f'{{"n":1,{key.replace("@", long_string)}}}' for key in key_templates]
        + [f'{{"s":"{"x" * 20_000_001}"}}'],
    )


@pytest.mark.parametrize("depth", [510, 511, 512, 513, 1_500])
def test_validates_deep_nesting_at_every_level(spark, depth):
    def make_nested_json(inner_value, closing=""):
        return (
            '{"n":1,"z":'
            + '[{"k":' * depth
            + inner_value
            + "}]" * (depth - 1)
            + (closing or "}]")
            + "}"
        )

    inner_values = [
        "[]",
        '"]}"',
        "7",
        "",
        "[7,]",
        "[}",
        "7}]7[{",
        "[",
        "]",
        "null null",
    ]
    assert_matches_python_parser(
        spark,
        [
            *map(make_nested_json, inner_values),
            make_nested_json("7", "]}"),
            make_nested_json("7", "}}"),
        ],
    )


def test_rejects_duplicate_keys(spark):
    df = create_df(
        spark, "text string", [('{"n":1,"n":2}',), ('{"n":1,"z":{"a":1,"a":1}}',)]
    )
    parsed_df = with_json_object(df, "json", col("text"), SPARK_SCHEMA)
    assert [row.json for row in parsed_df.collect()] == [None, None]


def test_variant_arrays_keep_elements_of_every_type(spark):
    texts = [
        '{"a":[1,null,"x",[],{}]}',
        '{"a":[1,null],"n":"x"}',
        '{"a":[]}',
        '{"a":{}}',
        "{}",
    ]
    df = create_df(spark, "text string", [(text,) for text in texts])
    parsed_df = with_json_object(df, "json", col("text"), "a array<variant>, n bigint")
    sizes = dict(parsed_df.select("text", array_size("json.a")).collect())
    assert [sizes[text] for text in texts] == [5, 2, 0, None, None]


def test_filters_do_not_reparse_json(spark):
    parsed_df = with_json_object(
        spark.range(3), "json", col("id").cast("string"), SPARK_SCHEMA
    )
    plan = get_physical_plan(
        parsed_df.filter("json.n > 0 AND json.s IS NOT NULL").select("json.o.s")
    )
    assert (plan.count("from_json("), plan.count("parseJson(concat([, cast(id#")) == (
        0,
        1,
    )


def test_rejects_schema_types_that_require_coercion(spark):
    with pytest.raises(ValueError, match="cannot be read as double"):
        with_json_object(spark.range(1), "json", lit("{}"), "x double")
