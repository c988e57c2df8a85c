"""Test analytics on small synthetic play histories against hand-computed results."""

from datetime import date, timedelta

from spinledger import schemas
from spinledger.analytics import habits, reconciliation, tracks
from spinledger.operators.batches import parse_batches
from spinledger.operators.records import filter_valid_records
from tests.builders import batch, make_df, objects, utc
from tests.compare import rows

SNAPSHOTS = "track_id string, fetched_at timestamp, name string, popularity int"
NOON = utc("2024-03-01T12:00")


def make_history_df(spark, *plays):
    """Build a plays DataFrame from (listener, time, track id, source, artist, title) tuples.

    Omitted fields are null.
    """
    columns = (
        "listener_id",
        "played_at",
        "track_id",
        "source",
        "artist_name",
        "track_name",
    )
    return make_df(
        spark, schemas.ALL_PLAYS, [dict(zip(columns, play)) for play in plays]
    )


def seconds_after_noon(seconds: float):
    return NOON + timedelta(seconds=seconds)


def test_deduplicates_plays_with_near_identical_timestamps(spark):
    plays = make_history_df(
        spark,
        (1, seconds_after_noon(0), "T1", "historical"),
        (1, seconds_after_noon(0.4), "T1", "historical"),
        (1, seconds_after_noon(0.7), "T1", "current"),
        (1, seconds_after_noon(0.8), "T2", "current"),
        (1, seconds_after_noon(1.4), "T1", "historical"),
        (2, seconds_after_noon(0.4), "T1", "current"),
        (2, seconds_after_noon(9), "My+Band", "historical", "My Band", "Demo"),
        (2, seconds_after_noon(9.5), None, "current", "My Band", "Demo"),
        (2, seconds_after_noon(20), "", "historical"),
        (2, seconds_after_noon(20.5), "", "current"),
    )
    expected = [(1, 0), (1, 0.8), (1, 1.4), (2, 0.4), (2, 9), (2, 20), (2, 20.5)]
    actual = rows(reconciliation.reconcile_history(plays), "listener_id", "played_at")
    assert actual == [
        (listener, seconds_after_noon(seconds)) for listener, seconds in expected
    ]


def test_cross_source_duplicates_do_not_count_toward_page_limit(spark):
    source_lags = [(0, "historical"), (0.3, "current")]
    duplicates = [
        (1, seconds_after_noon(60 * n + lag), "T1", source)
        for n in range(30)
        for lag, source in source_lags
    ]
    burst = [
        (2, seconds_after_noon(seconds), "T1", "current")
        for seconds in [-999, *range(0, 510, 10)]
    ]
    actual = rows(
        reconciliation.compute_safe_poll_intervals(
            make_history_df(spark, *duplicates, *burst)
        )
    )
    assert actual == [(1, 30, None, None), (2, 52, 500_000, NOON)]


def test_play_in_1970_does_not_affect_cohort_assignment(spark):
    play_dates = [
        (1, "1970-01-20"),
        (1, "2023-12-31"),
        (1, "2024-02-01"),
        (2, "2023-12-01"),
    ]
    plays = make_history_df(
        spark, *((listener, utc(day)) for listener, day in play_dates)
    )
    assert rows(habits.compute_cohort_retention(plays)) == [
        (date(2023, 12, 1), 0, 2, 2, 1.0),
        (date(2023, 12, 1), 2, 1, 1, 0.5),
        (None, None, 1, 1, None),
    ]


def test_hourly_counts_handle_dst_transitions(spark):
    timestamps = [
        "2024-03-31T00:30",
        "2024-03-31T01:30",
        "2024-10-27T00:30",
        "2024-10-27T01:30",
    ]
    plays = make_history_df(spark, *((1, utc(ts)) for ts in timestamps), (2, NOON))
    time_zones = make_df(
        spark,
        "listener_id bigint, time_zone string",
        [(1, "Europe/Berlin"), (2, "+02")],
    )
    assert rows(habits.count_plays_by_weekday_and_hour(plays, time_zones)) == [
        (1, 7, 1, 1, 0.25),
        (1, 7, 2, 2, 0.5),
        (1, 7, 3, 1, 0.25),
        (2, 5, 12, 1, 1.0),
    ]


def test_year_in_review(spark):
    plays = make_history_df(
        spark,
        (1, utc("2023-12-31T23:59:59"), "T1", None, "Zed"),
        (1, utc("2024-01-01"), "T2", None, "Zed"),
        (1, utc("2024-05-05T01:00"), "T1", None, "Amy"),
        (1, utc("2024-05-05T02:00"), "", None, "Zed"),
        (2, NOON, None, None, ""),
    )
    durations = make_df(
        spark, "track_id string, duration_ms int", [("T1", 100), ("T2", 20)]
    )
    assert rows(habits.build_year_in_review(plays, durations)) == [
        (1, 2023, 1, 1, 100, "T1", "Zed", date(2023, 12, 31), 0.0),
        (1, 2024, 3, 2, 120, "T1", "Zed", date(2024, 5, 5), 0.5),
        (2, 2024, 1, 1, 0, None, None, date(2024, 3, 1), 0.0),
    ]


def test_album_completes_when_distinct_tracks_reach_total(spark):
    album_rows = [("T1", "L1", 2), ("T2", "L1", 1), ("T3", "L1", None), ("T4", "L2", 0)]
    albums = make_df(
        spark, "track_id string, album_id string, album_total_tracks int", album_rows
    )
    play_rows = [
        (1, seconds_after_noon(n), track_id)
        for n, track_id in enumerate(["T1", "T1", "T2", "T3", "T4"])
    ]
    assert rows(
        tracks.compute_album_completion(
            make_history_df(spark, *play_rows, (2, NOON, "T3")), albums
        )
    ) == [
        (1, "L1", 3, 2, 1.0, seconds_after_noon(2)),
        (1, "L2", 1, None, None, None),
        (2, "L1", 1, 2, 0.5, None),
    ]


def test_reverting_to_previous_values_creates_new_version(spark):
    days = [NOON + timedelta(n) for n in range(4)]
    snapshot_rows = [
        ("T1", day, None, popularity) for day, popularity in zip(days, [5, 5, 9, 5])
    ]
    assert rows(
        tracks.build_track_versions(make_df(spark, SNAPSHOTS, snapshot_rows))
    ) == [
        ("T1", 1, None, 5, days[0], days[2], 2),
        ("T1", 2, None, 9, days[2], days[3], 1),
        ("T1", 3, None, 5, days[3], None, 1),
    ]


def test_track_is_stale_only_if_played_over_90_days_after_latest_snapshot(spark):
    cutoff = NOON + timedelta(days=90)
    snapshots = make_df(
        spark, SNAPSHOTS, [("T1", NOON), ("T2", NOON), ("T2", cutoff), ("T3", NOON)]
    )
    play_offsets = [("T1", 0), ("T1", 1), ("T2", 2), ("T3", 3), ("T3", 4), ("T4", 5)]
    plays = make_history_df(
        spark,
        *((1, cutoff + timedelta(days), track_id) for track_id, days in play_offsets),
    )
    assert rows(tracks.find_stale_tracks(plays, snapshots)) == [
        ("T1", NOON, 1, cutoff + timedelta(1), 2),
        ("T3", NOON, 2, cutoff + timedelta(4), 1),
    ]


def test_poll_overlap_distinguishes_new_duplicate_and_late_plays(spark):
    day1, day2, day3, day4 = (f"2024-03-0{day}T10:00:00Z" for day in range(1, 5))
    polls = objects(
        spark, {"1.json": batch(day3, day2, day2), "2.json": batch(day4, day3, day1)}
    )
    assert rows(
        reconciliation.compute_poll_overlap(filter_valid_records(parse_batches(polls)))
    ) == [
        ("1.json", 1, 3, 2, 2, 0),
        ("2.json", 1, 3, 3, 2, 1),
    ]
