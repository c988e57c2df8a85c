"""Column expressions for track ids and raw object names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spinledger.functions.times import format_compact_timestamp, parse_compact_timestamp

# Case-sensitive components of `plays_<timestamp>.json` and `track_<id>_<timestamp>.json`.
PLAYS_PREFIX = "plays_"
TRACK_PREFIX = "track_"
JSON_SUFFIX = ".json"


def is_known(column: str) -> Column:
    """Check that an id or name is neither null nor empty. Exports write missing values as ""."""
    return F.col(column).isNotNull() & (F.col(column) != "")


def null_if_empty(column: str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(F.col(column), F.lit(""))


def id_from_uri(uri: Column) -> Column:
    """The third segment of a URI like `music:track:<id>`; text without a colon is a bare id."""
    return F.when(uri.contains(":"), F.get(F.split(uri, ":"), 2)).otherwise(uri)


def primary_artist(artists: Column) -> Column:
    """Return the first credited artist, or null if there is none."""
    return F.get(artists, 0)


def is_play_batch(key: Column) -> Column:
    """Check whether the play loader reads this object."""
    return key.endswith(JSON_SUFFIX)


def is_export_file(path: Column) -> Column:
    """Check whether the export loader reads this file. It skips an upload's subdirectories."""
    return path.endswith(JSON_SUFFIX) & ~path.like("%/%/%")


def is_track_document(key: Column) -> Column:
    """Check whether the track loader reads this object. The suffix is ignored."""
    return key.startswith(TRACK_PREFIX)


def batch_name(batch_time: Column) -> Column:
    """Build the object name of the play batch for `batch_time`."""
    return F.concat(
        F.lit(PLAYS_PREFIX), format_compact_timestamp(batch_time), F.lit(JSON_SUFFIX)
    )


def document_name(track_id: Column, fetched_at: Column) -> Column:
    """Build the object name of the document fetched for `track_id` at `fetched_at`."""
    timestamp = format_compact_timestamp(fetched_at)
    return F.concat(
        F.lit(TRACK_PREFIX), track_id, F.lit("_"), timestamp, F.lit(JSON_SUFFIX)
    )


def id_from_object_name(key: Column) -> Column:
    """Extract the id, the second `_`-separated segment, from a track document's name."""
    return F.get(F.split(key, "_", 3), 1)


def fetch_time_from_object_name(key: Column) -> Column:
    """Parse the fetch timestamp that follows the id in a track document's name."""
    return parse_compact_timestamp(F.substring(F.get(F.split(key, "_", 3), 2), 1, 15))
