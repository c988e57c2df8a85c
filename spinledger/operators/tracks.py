"""Build the track dimension from archived track documents, and the track lookup queue."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger import schemas
from spinledger.functions.names import (
    fetch_time_from_object_name,
    id_from_object_name,
    is_track_document,
    primary_artist,
)
from spinledger.functions.times import timestamp_literal
from spinledger.operators import records
from spinledger.operators.joins import skew_join
from spinledger.operators.ordering import first_per_group, add_global_row_number

TRACK_COLUMNS = (
    "track_id",
    "name",
    "album_id",
    "album_name",
    "album_release_date",
    "album_total_tracks",
    "artist_id",
    "artist_name",
    "duration_ms",
    "explicit",
    "popularity",
    "preview_url",
    "track_url",
    "is_local",
    "disc_number",
    "track_number",
)


def parse_documents(objects: DataFrame, url_key: str = schemas.URL_KEY) -> DataFrame:
    """Flatten every document into `TRACK_COLUMNS` and its full list of `artists`.

    `track_id` comes from the document and may be null or differ from the id in the object name.
    """
    documents = records.explode_records(
        objects,
        is_track_document,
        schemas.track_document_schema(url_key),
        lambda document: F.when(document.isNotNull(), F.array(document)),
    )
    document = F.col("record")
    album = document["album"]
    artist = primary_artist(document["artists"])
    field_mapping = {
        "track_id": document["id"],
        "album_id": album["id"],
        "album_name": album["name"],
        "album_release_date": album["release_date"],
        "album_total_tracks": album["total_tracks"],
        "artist_id": artist["id"],
        "artist_name": artist["name"],
        "track_url": document["external_urls"][url_key],
    }
    return documents.select(
        *records.OBJECT_COLUMNS,
        F.lit(None).cast("string").alias("reason"),
        *(
            field_mapping.get(name, document[name]).alias(name)
            for name in (*TRACK_COLUMNS, "artists")
        ),
    )


def extract_snapshots(parsed: DataFrame) -> DataFrame:
    """Return one snapshot per readable document, keyed by `object_key`."""
    return records.filter_valid_records(parsed).select(
        "object_key", *TRACK_COLUMNS, "artists"
    )


def first_snapshots(tracks: DataFrame) -> DataFrame:
    """Deduplicate by track id, keeping the oldest row (lowest `object_key`) and all null ids."""
    null_id_key = F.when(F.col("track_id").isNull(), F.col("object_key"))
    return first_per_group(tracks, ["track_id", null_id_key], ["object_key"])


def build_track_dimension(objects: DataFrame) -> DataFrame:
    """Return the first snapshot of every track in a raw archive."""
    return first_snapshots(extract_snapshots(parse_documents(objects)))


def timed_snapshots(objects: DataFrame) -> DataFrame:
    """Return one snapshot per `track_id` and `fetched_at`, dropping documents missing either."""
    snapshots = (
        extract_snapshots(parse_documents(objects))
        .withColumn("fetched_at", fetch_time_from_object_name(F.col("object_key")))
        .dropna(subset=["track_id", "fetched_at"])
    )
    return first_per_group(snapshots, ["track_id", "fetched_at"], ["object_key"])


def load_report(parsed: DataFrame) -> DataFrame:
    """Build the per-object load report, with `n_loaded` 0 for documents dropped as duplicates."""
    loaded_counts = first_snapshots(records.filter_valid_records(parsed)).select(
        F.col("object_key").alias("file_key"), F.lit(1).cast("bigint").alias("n_loaded")
    )
    report = records.load_report(parsed).drop("n_loaded")
    return report.join(loaded_counts, "file_key", "left").fillna(0, ["n_loaded"])


def add_load_metadata(
    tracks: DataFrame, load_run: int = 1, loaded_at: datetime | None = None
) -> DataFrame:
    """Add `load_run` and `last_updated`, which is `loaded_at` or else the current timestamp."""
    last_updated = timestamp_literal(loaded_at) if loaded_at else F.current_timestamp()
    return tracks.withColumns(
        {"load_run": F.lit(load_run), "last_updated": last_updated}
    )


def find_new_tracks(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the candidates not in `existing`. Rows without an id are matched on `object_key`."""

    def add_join_keys(tracks: DataFrame) -> DataFrame:
        has_id = F.col("track_id").isNotNull()
        join_key = F.coalesce("track_id", "object_key")
        return tracks.withColumns({"_identity": join_key, "_has_id": has_id})

    new_tracks = add_join_keys(candidates).join(
        add_join_keys(existing), ["_identity", "_has_id"], "left_anti"
    )
    return new_tracks.select(candidates.columns)


def drop_null_track_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null `track_id`. Empty strings are kept."""
    return df.filter(F.col("track_id").isNotNull())


def play_counts(plays: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count plays per track id and name, with `extra_aggs`. An id with two names gives two rows."""
    by_track = drop_null_track_ids(plays).groupBy("track_id", "track_name")
    return by_track.agg(F.count("*").alias("play_count"), *extra_aggs)


def most_played_order() -> list[Column]:
    """Return the sort order for `play_counts` rows, most played first."""
    return [F.desc("play_count"), F.asc("track_id"), F.asc_nulls_last("track_name")]


def prioritize(counts: DataFrame) -> DataFrame:
    """Add a 1-based `priority` to `play_counts` rows, most played first."""
    return add_global_row_number(counts, most_played_order(), "priority")


def get_fetched_ids(listing: DataFrame) -> DataFrame:
    """Return the track ids in an archive, using only its object listing.

    `requested_id` takes precedence when present, since an id that contains an underscore cannot
    be parsed from an object name.
    """
    key = F.col("object_key")
    return (
        listing.filter(is_track_document(key))
        .groupBy(F.coalesce("requested_id", id_from_object_name(key)).alias("track_id"))
        .agg(
            F.count("*").alias("n_objects"),
            F.min(key).alias("first_key"),
            F.max(key).alias("last_key"),
        )
    )


def get_pending_requests(requests: DataFrame, fetched: DataFrame) -> DataFrame:
    """Return the requests that have not been fetched. Expects one request per track id."""
    return requests.join(fetched.select("track_id"), "track_id", "left_anti")


def build_lookup_queue(counts: DataFrame, fetched: DataFrame) -> DataFrame:
    """Return the `play_counts` rows that have not been fetched, with their `priority`.

    Uses a skew join instead of a plain anti join because one id, such as the empty string, can
    have a very large number of names.
    """
    fetched_flags = fetched.selectExpr("track_id", "true AS fetched")
    joined = skew_join(counts, fetched_flags, ["track_id"], spread_by=["track_name"])
    return prioritize(joined.filter("fetched IS NULL").select(counts.columns))
