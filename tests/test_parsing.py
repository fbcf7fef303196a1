"""Test embedded JSON and CSV parsing against Python's parsers. All malformed input is synthetic."""

import csv
import io
import json
from random import Random

from pyspark.sql.functions import array_size, struct

from estate_audit.functions.blobs import blob_format, parse_blob
from estate_audit.functions.csv_text import csv_records, csv_rows
from estate_audit.functions.json_text import json_objects
from estate_audit.schemas import Export
from estate_audit.sources.records import parse_file_records
from tests.support import make_dataframe

EDGE_CASE_STRINGS = ["", "True", "it's None", 'a "b": 1', "{", "[1]"]
EDGE_CASE_STRINGS += ["\\", "é😀", "1.50", "a\nb", ":'{", ","]


def evaluate(spark, expression, texts):
    df = make_dataframe(spark, "text string", [(text,) for text in texts])
    return [row[0] for row in df.select(expression).collect()]


def parse_blobs(spark, texts):
    blob = parse_blob("text")
    return [
        tuple(row)
        for row in evaluate(spark, struct(blob_format("text", blob), blob), texts)
    ]


def generate_random_object(rng, depth=0):
    def generate_value():
        scalar = rng.choice(
            [None, True, False, 0, -7, 2.5, 1e300, 10**25, *EDGE_CASE_STRINGS]
        )
        if depth < 2 and rng.random() < 0.2:
            return rng.choice(
                [[scalar, scalar], [], generate_random_object(rng, depth + 1)]
            )
        return scalar

    return {
        rng.choice(EDGE_CASE_STRINGS): generate_value() for _ in range(rng.randrange(5))
    }


def corrupt_text(rng, text):
    offset = rng.randrange(len(text) + 1)
    inserted = rng.choice(
        ["", "", "}", "]", "{", ",", ":", '"', "1", "-", ".", "e", " ", "\\"]
    )
    mutated = text[:offset] + inserted + text[offset + rng.randrange(2) :]
    return rng.choice([text[:offset], text + text, mutated])


def parse_strict_json(text):
    try:
        return json.loads(text, parse_int=str, parse_float=str)
    except ValueError:
        return None


def to_string_map(document):
    def to_string(value):
        if isinstance(value, bool):
            return str(value).lower()
        return (
            value.encode(errors="replace").decode() if isinstance(value, str) else None
        )

    return {to_string(key): to_string(value) for key, value in document.items()}


def test_blob_formats_and_entries(spark):
    expected = {
        '{"a": 19.10, "b": 1e3, "c": -0}': (
            "json",
            {"a": "19.10", "b": "1e3", "c": "-0"},
        ),
        '{"a": 1, "b": 2, "a": null}': ("json", {"a": None, "b": "2"}),
        '{"a": "{}", "b": {}, "c": "\\u005b"}': (
            "json",
            {"a": "{}", "b": None, "c": "["},
        ),
        '{"a": "True"}': ("json", {"a": "True"}),
        " {}\n": ("json", {}),
        "{'a': True, 'b': 'None', 'c': [None]}": (
            "literal",
            {"a": "true", "b": "None", "c": None},
        ),
        '{"a": False}': ("literal", {"a": "false"}),
        **dict.fromkeys([None, "", " \t"], ("blank", None)),
        **dict.fromkeys(
            [
                "[1]",
                "42",
                "null",
                '"x"',
                '{"a": 1',
                "{}{}",
                '{},"b":{}',
                "{1: 2}",
                '{"a": NaN}',
            ],
            ("unreadable", None),
        ),
    }
    assert dict(zip(expected, parse_blobs(spark, expected))) == expected


def test_parse_blob_matches_strict_parser_on_valid_and_malformed_json(spark):
    rng = Random(1)
    valid_texts = [
        json.dumps(generate_random_object(rng), indent=rng.choice([None, 1]))
        for _ in range(400)
    ]
    texts = valid_texts + [corrupt_text(rng, text) for text in valid_texts * 5]
    for text, (actual_format, entries) in zip(texts, parse_blobs(spark, texts)):
        document = parse_strict_json(text)
        if isinstance(document, dict):
            assert (actual_format, entries) == ("json", to_string_map(document)), text
        else:
            assert entries is None, text


def test_python_literal_parses_to_same_entries_as_json(spark):
    rng = Random(2)
    documents = [generate_random_object(rng) for _ in range(400)]
    actual = parse_blobs(spark, map(repr, documents))
    expected = [
        to_string_map(parse_strict_json(json.dumps(document))) for document in documents
    ]
    assert [entries for _, entries in actual] == expected


def test_large_blobs_are_parsed_without_truncation(spark):
    document = {f"key {i}": True for i in range(20_000)} | {"last": "x'\\" * 100_000}
    [(_, entries)] = parse_blobs(spark, [repr(document)])
    assert entries == to_string_map(document)


def test_json_objects_requires_single_array_of_objects(spark):
    rng = Random(3)
    arrays = [
        [generate_random_object(rng) for _ in range(rng.randrange(3))]
        for _ in range(300)
    ]
    valid_texts = [json.dumps(array) for array in arrays]
    texts = [
        "{}",
        "[null]",
        '[""]',
        "[[]]",
        "[{},]",
        "[{'a': 1}]",
        "[] x",
        "null",
        *valid_texts,
    ]
    texts += [corrupt_text(rng, text) for text in valid_texts * 5]

    def count_records(text):
        document = parse_strict_json(text)
        is_valid = isinstance(document, list) and all(
            isinstance(item, dict) for item in document
        )
        return len(document) if is_valid else None

    actual = evaluate(spark, array_size(json_objects("text", "struct<>")), texts)
    assert dict(zip(texts, actual)) == {text: count_records(text) for text in texts}


def test_json_values_are_cast_to_schema_types(spark):
    export = Export(
        "sample", {"s": "string", "n": "bigint", "b": "boolean", "d": "double"}, (), {}
    )
    content = """[
        {"s": 19.10, "n": " 7.9", "b": true, "d": 5e-1},
        {"s": true, "n": 12345678.9, "b": "true", "d": "0.5"},
        {"s": {"x": [1.50, false, "2"]}, "n": 1e3, "b": 1, "d": true},
        {"s": "first", "S": "other", "s": "last", "n": [1], "d": 1},
        {}
    ]"""
    records_df = parse_file_records(
        make_dataframe(spark, "content string", [(content,)]), export, []
    )
    assert [tuple(row) for row in records_df.collect()] == [
        (1, "19.10", 7, True, 0.5),
        (2, "true", 12345678, None, None),
        (3, '{"x":[1.50,false,"2"]}', None, None, None),
        (4, "last", None, None, 1.0),
        (5, None, None, None, None),
    ]


def test_csv_round_trip_preserves_fields(spark):
    rng = Random(4)
    fields = [*EDGE_CASE_STRINGS, '"', '""', " padded ", "a\r\nb", "\n"]
    tables = [
        [rng.choices(fields, k=rng.randint(1, 4)) for _ in range(rng.randint(1, 4))]
        for _ in range(300)
    ]

    def to_csv(table):
        buffer = io.StringIO()
        line_ending = rng.choice(["\n", "\r\n", "\n\n"])
        csv.writer(buffer, lineterminator=line_ending).writerows(table)
        bom = rng.choice(["", "\ufeff"])
        return bom + buffer.getvalue().removesuffix(rng.choice(["", line_ending]))

    assert evaluate(spark, csv_rows("text"), map(to_csv, tables)) == tables


def test_csv_columns_are_resolved_by_header_per_document(spark):
    expected = {
        " B ,a,A,other\n1,2,3,4\n5\n,6,7,8,9": [("2", "1"), (None, "5"), ("6", None)],
        '\n"a"\n19" rack': [('19" rack', None)],
        "a": [],
        "b\n1": None,
        'a\n"left open\n': None,
        "": None,
    }
    actual = evaluate(
        spark, csv_records("text", {"one": "a", "two": "b"}, ["one"]), expected
    )
    assert dict(zip(expected, actual)) == expected


def test_parse_blob_preserves_sentinel_characters(spark):
    texts = ["\ufdd0True", "\ufdd1", "\ufdd2{", "{\ufdd3\ufdd2", "\\ufdd0", "\\\ufdd0"]
    entries = {text: text for text in texts}
    blobs = [json.dumps(entries, ensure_ascii=escaped) for escaped in (False, True)]
    assert parse_blobs(spark, blobs) == [("json", entries)] * 2
