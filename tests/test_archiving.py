"""Test archiving raw items and salvaging truncated files.

The payloads are synthetic and any truncation is intentional.
"""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from spinledger.operators.elements import elements, is_cut
from spinledger.plans import archiving, loading
from spinledger.queries import loading as loading_queries
from spinledger.sources.dataset import Dataset
from tests.builders import batch, objects, utc
from tests.compare import rows, run_statement

TIME = "2024-03-01T10:00:00Z"

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.floats(-1e30, 1e30)
    | st.text('a"\\]},é😀', max_size=4),
    lambda inner: st.lists(inner, max_size=2)
    | st.dictionaries(st.just("items"), inner),
    max_leaves=4,
)


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.fixed_dictionaries({"v": JSON_VALUES}), max_size=3), JSON_VALUES)
def test_every_body_prefix_yields_exactly_its_complete_records(records, extra_value):
    texts = [json.dumps(record, indent=1) for record in records]
    header = f'{{"x": {json.dumps(extra_value)}, "items": ['
    body = f'{header}{" ,".join(texts)}], "y": {json.dumps(extra_value)}}}'
    end_offsets = [len(header + " ,".join(texts[: n + 1])) for n in range(len(texts))]
    for length in range(len(body) + 1):
        complete_records = [
            text for text, end in zip(texts, end_offsets) if end <= length
        ]
        assert is_cut(body[:length]) == (length < len(body))
        assert elements(body[:length], "items") == complete_records


def test_other_syntax_errors_are_not_reported_as_truncation():
    malformed = [
        '[{"a": 1}] x',
        '[{"a": 1},, {',
        "[NaN, {",
        '[{"a": 01',
        '["\\q',
        '["a\n',
    ]
    assert not any(map(is_cut, [*malformed, "[tx", "{}{"]))


def test_salvages_only_complete_valid_records_from_truncated_files(spark, warehouse):
    item = batch(TIME)[len('{"items": [') : -2]
    batches = {
        "cut.json": f'{{"items": [7, {item}, {{"played_at": "}}"}}, {item}, {item[:-1]}',
        "cut_later.json": f'{{"items": [{item}], "next": "htt',
        "whole.json": batch(TIME),
        "spoiled.json": f'{{"items": [{item} {item}',
        "cut.txt": f'{{"items": [{item}',
        "empty.json": "",
    }
    record = json.dumps({"ts": TIME, "trackId": "T2", "skipped": True})
    exports = {
        "a/cut.json": f'[{{"ts": "never"}}, {record}',
        "a/no_object.json": f'[{record}, "te',
        "a/b/deep.json": f"[{record}",
    }
    archiving.salvage_truncated_files(
        warehouse, objects(spark, batches), objects(spark, exports)
    )
    polled_play = (
        1,
        utc("2024-03-01T10:00"),
        "Low Tide",
        "Harbour",
        "Coastline",
        "T1",
        None,
    )
    assert rows(warehouse.salvaged_plays.read()) == [
        ("export_files", "a/cut.json", 1, *polled_play[:2], "", "", "", "T2", True),
        ("play_batches", "cut.json", 1, *polled_play),
        ("play_batches", "cut.json", 3, *polled_play),
        ("play_batches", "cut_later.json", 0, *polled_play),
    ]


def test_salvaged_plays_come_from_unreadable_files(spark, datasets):
    file_statuses = rows(
        run_statement(datasets["rough"], "load_counts"), "file_key", "status"
    )
    salvaged_keys = rows(
        loading_queries.salvage_cut_files(spark, datasets["rough"]), "file_key"
    )
    assert salvaged_keys and {dict(file_statuses)[key] for (key,) in salvaged_keys} == {
        "unreadable"
    }
    assert rows(loading_queries.salvage_cut_files(spark, datasets["empty"])) == []


def test_archiving_preserves_raw_item_text(spark, warehouse):
    items = [
        '{"n": 1e400, "n": 0.10000000000000000001}',
        '"12"',
        "12",
        "null",
        '{"a":[{}]}',
    ]
    bodies = {
        "a.json": f'{{"items": [{" , ".join(items)}]}}',
        "a.json!.json": '{"items": [1]}',
    }
    responses = objects(spark, bodies | {"b.json": "{"})
    assert [archiving.archive_responses(warehouse, responses, 2) for _ in range(2)] == [
        5,
        0,
    ]
    assert rows(archiving.read_archived_items(warehouse)) == [
        (1, *e) for e in enumerate([*items, "1"])
    ]
    assert rows(loading.play_loader(warehouse).unreadable.read(), "object_key") == [
        ("b.json",)
    ]


def test_reloading_size_limited_batches_yields_same_plays(spark, warehouse, datasets):
    responses = Dataset(spark, datasets["rough"]).objects("play_batches")
    archiving.archive_responses(warehouse, responses, max_items=3)
    loading.reload_recent_plays(warehouse)
    expected = run_statement(datasets["rough"], "load_recent_plays")
    assert rows(warehouse.recent_plays.read(), *expected.column_names) == rows(expected)
    assert max(rows(loading.play_loader(warehouse).report.read(), "n_records")) == (3,)
