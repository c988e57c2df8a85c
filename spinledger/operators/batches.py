"""Flatten archived poll batches, `{"items": [...]}`, into one row per play."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger import schemas
from spinledger.functions.names import is_play_batch, primary_artist
from spinledger.functions.times import parse_play_time
from spinledger.operators.records import (
    OBJECT_COLUMNS,
    explode_records,
    rejected,
    filter_valid_records,
)

PLAY_COLUMNS = (
    "listener_id",
    "played_at",
    "track_name",
    "artist_name",
    "album_name",
    "track_id",
    "artist_id",
    "album_id",
    "duration_ms",
)


def parse_batches(objects: DataFrame) -> DataFrame:
    """Flatten each item, keeping only its first artist, and set a rejection `reason` if invalid."""
    items = explode_records(
        objects,
        is_play_batch,
        schemas.PLAY_BATCH,
        lambda body: body["items"],
        needs_owner=True,
    )
    track = F.col("record.track")
    artist = primary_artist(track["artists"])
    reason = (
        F.when(F.col("played_at").isNull(), "bad_time")
        .when(track.isNull(), "no_track")
        .when(F.zeroifnull(F.array_size(track["artists"])) == 0, "no_artist")
    )
    return items.withColumn(
        "played_at", parse_play_time(F.col("record.played_at"))
    ).select(
        *OBJECT_COLUMNS,
        reason.alias("reason"),
        F.col("record.played_at").alias("raw_played_at"),
        "played_at",
        track["name"].alias("track_name"),
        artist["name"].alias("artist_name"),
        track["album"]["name"].alias("album_name"),
        track["id"].alias("track_id"),
        artist["id"].alias("artist_id"),
        track["album"]["id"].alias("album_id"),
        track["duration_ms"].alias("duration_ms"),
    )


def recent_plays(parsed: DataFrame) -> DataFrame:
    """Return valid items, including duplicates, with their object's `landed_at` as `loaded_at`."""
    return filter_valid_records(parsed).select(
        *PLAY_COLUMNS, F.col("landed_at").alias("loaded_at")
    )


def rejected_items(parsed: DataFrame) -> DataFrame:
    """Return rejected items with their archive location and rejection reason."""
    return rejected(parsed).select(
        "object_key",
        F.col("position").alias("item_index"),
        "listener_id",
        "reason",
        "raw_played_at",
        "track_name",
    )
