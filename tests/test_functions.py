"""Tests for column expressions, using synthetic input that is often intentionally malformed."""

import json
from datetime import datetime, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spinledger.functions import documents, names, times
from tests.builders import make_df, utc


def applied(spark, column_fn, inputs, data_type="string"):
    """Apply a column function and return a dict mapping each input to its result."""
    input_df = make_df(spark, f"value {data_type}", [(value,) for value in inputs])
    results = input_df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()
    return dict(zip(inputs, results))


def test_parse_play_time_requires_valid_utc_timestamp(spark):
    expected = {
        "2024-03-01T10:00:00.531Z": utc("2024-03-01T10:00:00.531"),
        "2024-03-01T10:00:00Z": utc("2024-03-01T10:00"),
        "2024-03-01T10:00:00.12345678901Z": utc("2024-03-01T10:00:00.123456"),
        "2024-03-01T10:00:00": None,
        "2024-03-01T10:00:00.Z": None,
        "2024-03-01T10:00:60Z": None,
        "2024-03-01T10:00:00Z\n": None,
        "2024-3-1T10:00:00Z": None,
        "2023-02-29T10:00:00Z": None,
        "2024": None,
        None: None,
    }
    assert applied(spark, times.parse_play_time, expected) == expected


def test_parse_export_time_accepts_whole_second_timestamps_or_epoch_millis(spark):
    expected = {
        "2024-3-1T1:2:3Z": utc("2024-03-01T01:02:03"),
        "1709287260123": utc("2024-03-01T10:01:00.123"),
        "2024": utc("1970-01-01T00:00:02.024"),
        "-1": utc("1969-12-31T23:59:59.999"),
        "253402300799999": utc("9999-12-31T23:59:59.999"),
        "253402300800000": None,
        "99999999999999999999": None,
        "1709287260123.0": None,
        "2024-03-01T10:00:00.531Z": None,
        "2024-03-01T10:00:00+00:00": None,
        "": None,
    }
    assert applied(spark, times.parse_export_time, expected) == expected


def test_parse_cursor_accepts_up_to_fourteen_digits(spark):
    expected = {" 12\n": 12, "007": 7, "9" * 14: 10**14 - 1}
    expected |= dict.fromkeys(["9" * 15, "-1", "1 2"])
    assert applied(spark, times.parse_cursor, expected) == expected


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.datetimes(), min_size=20, max_size=50))
def test_compact_timestamps_and_dates_match_python(spark, timestamps):
    timestamps = [
        ts.replace(microsecond=0, fold=0, tzinfo=timezone.utc) for ts in timestamps
    ]

    def build_conversions(timestamp_col):
        formatted = times.format_compact_timestamp(timestamp_col)
        return F.struct(
            formatted,
            times.parse_compact_timestamp(formatted),
            times.utc_date(timestamp_col),
        )

    for timestamp, actual in applied(
        spark, build_conversions, timestamps, "timestamp"
    ).items():
        formatted = f"{timestamp.year:04d}{timestamp:%m%d_%H%M%S}"
        assert tuple(actual.values()) == (formatted, timestamp, timestamp.date())


def test_naive_datetimes_are_treated_as_utc():
    assert times.as_utc(datetime(2024, 1, 1, 5)) == utc("2024-01-01T05:00")


def test_id_from_uri_extracts_third_segment(spark):
    expected = {
        "music:track:T1": "T1",
        "music:local:Harbour:Coastline:Demo:90": "Harbour",
        "track:T1": None,
        "T1": "T1",
        "": "",
        None: None,
    }
    assert applied(spark, names.id_from_uri, expected) == expected


def test_extracts_id_and_fetch_time_from_object_name(spark):
    keys = [
        "track_T1_20240301_100000.json.bak",
        "track__20240230_100000.json",
        "track_T1",
    ]
    assert list(applied(spark, names.id_from_object_name, keys).values()) == [
        "T1",
        "",
        "T1",
    ]
    fetch_times = applied(spark, names.fetch_time_from_object_name, keys)
    assert list(fetch_times.values()) == [utc("2024-03-01T10:00"), None, None]


def test_decode_json_returns_null_for_invalid_documents(spark):
    invalid_documents = [
        '{"id": "x"} tail',
        '{"id": "x"}{"id": "y"}',
        '{"id": "x"}, {"id": "y"}',
        '{"id": "x"}]',
        '{"id": "x"}],"x":[1',
        '{"id": "x"}],"complete":true} junk',
        '{"id": "x"}],"values":[{"id": "y"}',
        '{"id": "x", "n": "wrong"}],"x":[',
        '{"id": "x"}],"x":[]}} junk',
        '{"id": "x"}]},"x":{"y":[1',
        '{"id": "x", "n": [1, 2',
        '{"id": "x", "n": [1,, 2]}',
        '{"id": "x", "other": tru}',
        '{"id": "x", "other": NaN}',
        '{"id": "x", "other": "\\q"}',
        '{"id": "x",}',
        "{'id': 'x'}",
        '[{"id": "x"}]',
        "null",
        "",
    ]
    schema = "struct<id string, n array<int>>"
    decoded = applied(
        spark, lambda text: documents.decode_json(text, schema), invalid_documents
    )
    assert decoded == dict.fromkeys(invalid_documents)


def test_decode_json_nulls_only_values_with_type_mismatch(spark):
    text = '{"n": [1, {"id": "inner"}, 3], "album": "none", "id": "x"}'
    schema = "struct<id string, n array<int>, album struct<id string>>"
    decoded = applied(spark, lambda value: documents.decode_json(value, schema), [text])
    assert decoded[text] == {"id": "x", "n": [1, None, 3], "album": None}


def test_decode_json_tolerates_duplicate_key_with_type_mismatch(spark):
    text = '{"x": 1, "x": 2, "items": [{"n": "long", "id": "a"}, {"n": 2, "id": "b"}]}'
    schema = "struct<items array<struct<n int, id string>>>"
    decoded = applied(
        spark, lambda value: documents.decode_json(value, schema), [text, text + "]"]
    )
    assert decoded[text] == {"items": [{"n": None, "id": "a"}, {"n": 2, "id": "b"}]}
    assert decoded[text + "]"] is None


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.none() | st.text(), min_size=20, max_size=50))
def test_encoded_json_is_compact_and_keeps_nulls(spark, texts):
    encoded = applied(
        spark, lambda value: documents.encode_json(F.struct(value)), texts
    )
    for text, actual in encoded.items():
        compact_json = json.dumps(
            {"value": text}, ensure_ascii=False, separators=(",", ":")
        )
        assert json.loads(actual) == {"value": text}
        assert len(actual.encode()) == len(compact_json.encode())
