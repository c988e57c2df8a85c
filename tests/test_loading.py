"""Tests for the play, export and track loaders, using synthetic files (some intentionally corrupt)."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from spinledger import schemas
from spinledger.plans import loading
from spinledger.plans.loading import LoadSummary, UnreadableObjectError
from spinledger.sources.dataset import Dataset
from tests.builders import batch, make_df, objects, track, utc, write_files
from tests.compare import rows, run_statement
from tests.faults import stopped_before_commit

TIME = "2024-03-01T10:00:00Z"

BATCHES = {
    "7/plays_1.json": batch("2024-03-01T10:00:00.531Z", "2024-03-01T10:00:00.531Z"),
    "7/plays_2.json": {
        "items": [
            {"played_at": "yesterday", "track": None},
            {"played_at": TIME},
            {"played_at": TIME, "track": track(artists=[])},
            {"played_at": TIME, "track": {"artists": [{}], "duration_ms": "long"}},
        ]
    },
    "7/plays_3.json": batch(TIME, TIME)[:-40],
    "7/plays_4.json": {"error": "rate limited"},
    "7/plays_5.json": {"items": []},
    "7/plays_6.JSON": batch(TIME),
}


def test_every_batch_and_item_is_loaded_or_accounted_for(warehouse, tmp_path):
    summary = loading.reload_recent_plays(
        warehouse, write_files(tmp_path / "in", BATCHES)
    )
    assert summary == LoadSummary(n_objects=6, n_unreadable=2, n_loaded=3, n_rejected=3)

    loader = loading.play_loader(warehouse)
    play = (
        7,
        utc("2024-03-01T10:00:00.531"),
        "Low Tide",
        "Harbour",
        "Coastline",
        "T1",
        "A1",
        "L1",
    )
    assert rows(loader.table.read().drop("loaded_at")) == [
        (7, utc("2024-03-01T10:00"), *[None] * 7),
        (*play, 201_000),
        (*play, 201_000),
    ]
    assert rows(loader.rejected.read(), "item_index", "reason") == [
        (0, "bad_time"),
        (1, "no_track"),
        (2, "no_artist"),
    ]
    quarantined = dict(rows(loader.unreadable.read(), "object_key", "body"))
    assert quarantined["7/plays_3.json"] == BATCHES["7/plays_3.json"]
    assert [row[2:] for row in rows(loader.report.read())] == [
        ("read", 2, 2),
        ("read", 4, 1),
        ("unreadable", 0, 0),
        ("unreadable", 0, 0),
        ("empty", 0, 0),
        ("ignored", 0, 0),
    ]


@pytest.mark.parametrize(
    "reload, table, good",
    [
        (loading.reload_recent_plays, "recent_plays", batch(TIME)),
        (loading.reload_historical_plays, "historical_plays", [{"ts": TIME}]),
        (loading.reload_tracks, "all_tracks", track()),
    ],
    ids=["plays", "exports", "tracks"],
)
def test_reload_is_atomic(warehouse, tmp_path, reload, table, good):
    target_table = getattr(warehouse, table)
    input_dir = write_files(tmp_path / "in", {"track_1.json": good})
    with stopped_before_commit(table):
        reload(warehouse, input_dir)
    assert (
        reload(warehouse, input_dir, strict=True).n_loaded
        == target_table.read().count()
        == 1
    )

    write_files(tmp_path / "in", {"track_2.json": "{", "track_3.json": "{"})
    with pytest.raises(UnreadableObjectError, match="track_2.json"):
        reload(warehouse, input_dir, strict=True)
    assert target_table.read().count() == 1

    assert reload(warehouse, write_files(tmp_path / "none", {})) == LoadSummary(
        0, 0, 0, 0
    )
    assert (target_table.read().count(), target_table.read().columns) == (
        0,
        target_table.schema.names,
    )


def test_export_loader_distinguishes_missing_keys_from_nulls(warehouse, tmp_path):
    long_key = "master_metadata_album_artist_name"
    records = [
        {"ts": TIME, "artistName": "Short", long_key: "Long", "skipped": True},
        {"ts": TIME, "artistName": None, long_key: "Long", "skipped": "true"},
        {"ts": None, "trackName": "Undated"},
        {"ts": 1709287260123, long_key: "Long", "track_uri": "music:track:T1"},
        {"ts": TIME},
    ]
    loading.reload_historical_plays(
        warehouse, write_files(tmp_path / "in", {"h.json": records})
    )
    columns = ("record_index", "artist_name", "track_id", "skipped")
    assert rows(warehouse.historical_plays.read(), *columns) == [
        (0, "Short", "", True),
        (1, None, "", None),
        (3, "Long", "T1", None),
        (4, "", "", None),
    ]
    rejected_df = loading.export_loader(warehouse).rejected.read()
    assert rows(rejected_df, "record_index", "reason", "track_name") == [
        (2, "missing_ts", "Undated")
    ]


def test_service_specific_keys_are_configurable(warehouse, tmp_path):
    warehouse = replace(warehouse, uri_key="radio_track_uri", url_key="radio")
    exports = {"h.json": [{"ts": TIME, "radio_track_uri": "radio:track:T1"}]}
    documents = {
        "track_T1_1.json": track(external_urls={"radio": "https://radio.example/T1"})
    }
    loading.reload_historical_plays(
        warehouse, write_files(tmp_path / "exports", exports)
    )
    loading.reload_tracks(warehouse, write_files(tmp_path / "documents", documents))
    assert rows(warehouse.historical_plays.read(), "track_id") == [("T1",)]
    assert rows(warehouse.all_tracks.read(), "track_url") == [
        ("https://radio.example/T1",)
    ]


def test_track_deduplication_keeps_first_snapshot_intact_and_all_null_ids(
    warehouse, tmp_path
):
    documents = {
        "track_T1_20240301_000000.json": track(popularity=90, explicit=True),
        "track_T1_20240201_000000.json.bak": track(popularity=40),
        "track_X_20240201_000000.json": track(None),
        "track_Y_20240201_000000.json": track(None),
        "tmp/track_T0_20240101_000000.json": track("T0"),
    }
    loading.reload_tracks(
        warehouse, write_files(tmp_path / "in", documents), at=utc("2025-01-01")
    )
    tracks_df = warehouse.all_tracks.read()
    null_id_row = (None, None, None)
    assert rows(tracks_df, "track_id", "popularity", "explicit") == [
        ("T1", 40, None),
        *[null_id_row] * 2,
    ]
    assert set(rows(tracks_df, "last_updated")) == {(utc("2025-01-01"),)}


def test_insert_new_tracks_is_idempotent_and_preserves_existing_rows(spark, warehouse):
    first_df = objects(
        spark, {"track_T1_2.json": track(popularity=2), "track_X_1.json": track(None)}
    )
    second_df = objects(
        spark, {"track_T1_1.json": track(popularity=1), "track_Y_1.json": track(None)}
    )
    runs = [(first_df, 1), (second_df, 2), (second_df, 2)]
    assert [loading.insert_new_tracks(warehouse, *run) for run in runs] == [2, 1, 0]
    stored_rows = rows(
        warehouse.all_tracks.read(), "track_id", "popularity", "load_run"
    )
    assert stored_rows == [("T1", 2, 1), (None, None, 1), (None, None, 2)]


@pytest.mark.parametrize(
    "stop_at", ["raw/plays", "recent_plays", "reports/play_batches"]
)
def test_append_loads_each_object_exactly_once_after_interruption(
    warehouse, tmp_path, stop_at
):
    input_dir = write_files(tmp_path / "in", {"plays_1.json": batch(TIME)})
    with stopped_before_commit(stop_at):
        loading.append_recent_plays(warehouse, input_dir)
    write_files(tmp_path / "in", {"plays_1_copy.json": batch(TIME, TIME)})
    loading.append_recent_plays(warehouse, input_dir)
    assert loading.append_recent_plays(warehouse, input_dir) == LoadSummary(0, 0, 0, 0)
    assert warehouse.recent_plays.read().count() == 3


def test_zero_byte_file_is_quarantined_and_fails_strict_load(warehouse, tmp_path):
    input_dir = write_files(tmp_path / "in", {"a.json": batch(TIME), "b c.json": ""})
    with pytest.raises(UnreadableObjectError, match="b c.json"):
        loading.reload_recent_plays(warehouse, input_dir, strict=True)
    assert loading.reload_recent_plays(warehouse, input_dir) == LoadSummary(2, 1, 1, 0)


def test_unowned_files_are_quarantined_until_owner_is_known(spark, warehouse, tmp_path):
    def register_owners(*owned_objects):
        objects_df = make_df(spark, schemas.RAW_OBJECTS, owned_objects)
        loading.infer_folder_owners(shared_warehouse, objects_df, objects_df.limit(0))

    shared_warehouse = replace(warehouse, sole_listener=None)
    keys = ["ann/1.json", "both/1.json", "12/1.json", "top.json"]
    input_dir = write_files(tmp_path / "in", dict.fromkeys(keys, batch(TIME)))
    register_owners(("ann/x", 1), ("both/x", 1), ("both/y", 2), ("x", 3))
    assert loading.append_recent_plays(shared_warehouse, input_dir) == LoadSummary(
        4, 3, 1, 0
    )
    register_owners(("12/x", 5))
    assert loading.append_recent_plays(shared_warehouse, input_dir) == LoadSummary(
        1, 0, 1, 0
    )
    assert rows(shared_warehouse.recent_plays.read(), "listener_id") == [(1,), (5,)]
    assert set(
        rows(loading.play_loader(shared_warehouse).unreadable.read(), "reason")
    ) == {("unowned",)}

    loading.reload_recent_plays(warehouse)
    assert rows(warehouse.recent_plays.read(), "listener_id") == [
        (1,),
        (5,),
        (7,),
        (7,),
    ]


@pytest.mark.parametrize(
    "raw, reload, table, statement",
    [
        (
            "play_batches",
            loading.reload_recent_plays,
            "recent_plays",
            "load_recent_plays",
        ),
        (
            "export_files",
            loading.reload_historical_plays,
            "historical_plays",
            "load_historical_plays",
        ),
        ("track_documents", loading.reload_tracks, "all_tracks", "build_all_tracks"),
    ],
    ids=["plays", "exports", "tracks"],
)
def test_loading_from_files_matches_loading_from_raw_table(
    spark, warehouse, datasets, tmp_path, raw, reload, table, statement
):
    raw_table = pq.read_table(f"{datasets['typical']}/{raw}.parquet")
    bodies = dict(zip(raw_table.column(0).to_pylist(), raw_table["body"].to_pylist()))
    dataset = Dataset(spark, datasets["typical"])
    warehouse = replace(warehouse, sole_listener=None)
    loading.infer_folder_owners(
        warehouse, dataset.objects("play_batches"), dataset.objects("export_files")
    )
    table_summary = reload(warehouse, dataset.location(raw))
    assert reload(warehouse, write_files(tmp_path / "files", bodies)) == table_summary
    expected = run_statement(datasets["typical"], statement)
    assert rows(getattr(warehouse, table).read(), *expected.column_names) == rows(
        expected
    )
