"""Explicit schemas for the raw JSON, input tables and warehouse tables.

Every JSON reader uses one of these, so no job relies on schema inference.
"""

from collections.abc import Mapping, Sequence

_ARTISTS = "array<struct<id string, name string>>"

PLAYED_TRACK = f"""struct<
    id string, name string, duration_ms int, artists {_ARTISTS},
    album struct<id string, name string>>"""

PLAY_BATCH = f"struct<items array<struct<played_at string, track {PLAYED_TRACK}>>>"

# JSON keys that vary by music service: the track URI in an export, and the track page URL in a
# document's `external_urls`.
URI_KEY = "track_uri"
URL_KEY = "web"

# Account export JSON keys for each string column, short form followed by long form.
# The first key present in a record takes precedence.
EXPORT_KEYS = {
    "track_name": ("trackName", "master_metadata_track_name"),
    "artist_name": ("artistName", "master_metadata_album_artist_name"),
    "album_name": ("albumName", "master_metadata_album_album_name"),
    "track_id": ("trackId", URI_KEY),
}


def export_file_schema(keys: Mapping[str, Sequence[str]]) -> str:
    """Return the export schema. Variants distinguish a missing key (SQL null) from a JSON null."""
    text_fields = ", ".join(
        f"`{key}` variant" for aliases in keys.values() for key in aliases
    )
    return f"array<struct<ts string, skipped variant, {text_fields}>>"


def track_document_schema(url_key: str = URL_KEY) -> str:
    """Return the schema of a track lookup response."""
    return f"""struct<
        id string, name string,
        album struct<id string, name string, release_date string, total_tracks int>,
        artists {_ARTISTS}, duration_ms int, explicit boolean, popularity int, preview_url string,
        external_urls struct<`{url_key}` string>, is_local boolean, disc_number int,
        track_number int>"""


TRACK_DOCUMENT = track_document_schema()

# One row per stored file. `listener_id` is set for plays, `requested_id` for track lookups.
RAW_OBJECTS = """
    object_key string, listener_id bigint, requested_id string, landed_at timestamp,
    body string"""

RECENT_PLAYS = """
    listener_id bigint, played_at timestamp, track_name string, artist_name string,
    album_name string, track_id string, artist_id string, album_id string, duration_ms int,
    loaded_at timestamp"""

_PLAY = """
    listener_id bigint, played_at timestamp, track_name string, artist_name string,
    album_name string, track_id string, skipped boolean"""

EXPORTED_PLAYS = f"{_PLAY}, loaded_at timestamp"

HISTORICAL_PLAYS = f"file_path string, record_index int, {EXPORTED_PLAYS}"

ALL_PLAYS = f"{_PLAY}, source string"

# Catalog descriptions for the published history and its columns.
HISTORY_DESCRIPTION = "Combined view of historical and current plays"
HISTORY_COLUMN_DESCRIPTIONS = {
    "played_at": "When the track was played",
    "track_name": "Name of the track",
    "artist_name": "Name of the artist",
    "track_id": "Track ID",
}

SALVAGED_PLAYS = f"source_table string, file_key string, record_index int, {_PLAY}"

FOLDER_OWNERS = """
    folder string, listener_id bigint, status string, n_listeners bigint, n_batches bigint,
    n_exports bigint"""

ALL_TRACKS = f"""
    object_key string, load_run int, track_id string, name string, album_id string,
    album_name string, album_release_date string, album_total_tracks int, artist_id string,
    artist_name string, duration_ms int, explicit boolean, popularity int, preview_url string,
    track_url string, is_local boolean, disc_number int, track_number int,
    artists {_ARTISTS}, last_updated timestamp"""

# Minimum required feed schema. Any additional fields are archived with each item.
PLAY_FEED = (
    f"feed_id bigint, listener_id bigint, played_at string, track {PLAYED_TRACK}"
)

POLL_CURSORS = (
    "listener_id bigint, starting_ms string, current_ms string, time_zone string"
)

# Poll cursors plus the result of the most recent poll.
POLL_STATE = f"""
    {POLL_CURSORS}, polled_from_ms bigint, n_fetched bigint, saved_ms bigint,
    high_water_ms bigint, cut_short boolean"""

TRACK_CATALOG = f"track_id string, failure string, document {TRACK_DOCUMENT}"

LOOKUP_OUTCOMES = """
    track_id string, play_count bigint, outcome string, failure string, body string,
    fetched_at timestamp"""

LOOKUP_LOG = (
    "run_no int, wave int, track_id string, outcome string, fetched_at timestamp"
)

LOAD_REPORT = (
    "file_key string, n_bytes bigint, status string, n_records bigint, n_loaded bigint"
)

UNREADABLE_OBJECTS = """
    object_key string, listener_id bigint, landed_at timestamp, body string, reason string"""

REJECTED_PLAY_ITEMS = """
    object_key string, item_index int, listener_id bigint, reason string, raw_played_at string,
    track_name string"""

REJECTED_EXPORT_RECORDS = """
    file_path string, record_index int, listener_id bigint, reason string, raw_ts string,
    track_name string"""

NOT_NULL_RESULTS = "column_name string, n_rows bigint, failures bigint, passed boolean"
