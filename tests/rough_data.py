"""Generate a small synthetic dataset of edge cases. Malformed text is intentional.

The data covers skew on one listener, track and timestamp; sessions that cross midnight and gaps
of exactly 30 minutes; pre-epoch timestamps; frequent ties; and strings that sort differently in
UTF-8 and UTF-16.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from spinledger import schemas
from spinledger.sources.dataset import TABLE_SCHEMAS
from tests.builders import arrow_table, iso, utc

ALL_SCHEMAS = TABLE_SCHEMAS | {
    "play_batches": "object_key string, listener_id bigint, landed_at timestamp, body string",
    "export_files": "file_path string, listener_id bigint, landed_at timestamp, body string",
    "track_documents": "object_key string, landed_at timestamp, body string",
}

LISTENERS = [7] * 6 + [-3, 0, 1, 2, 3, 4, 5, 6, 2**62]
EDGE_CASE_TEXT = [
    None,
    "",
    " ",
    "null",
    "\uff5e",
    "\U0001f3b5",
    "e\u0301",
    "\xe9",
    'a"\\\t\x01\u2028',
]
TRACK_IDS = (
    ["T0"] * 12
    + [f"T{n}" for n in range(60)]
    + [None, "", "t1", "a_b", "a", "\U0001f3b5"]
)
ARTISTS = [f"Artist {n}" for n in range(14)] * 2 + EDGE_CASE_TEXT
STARTS = [
    utc(text)
    for text in (
        "1969-12-31T23:00",
        "2023-12-31T23:30",
        "2024-03-09T23:30",
        "2024-03-10T07:30",
        "2024-03-31T23:00",
        "2024-05-19T23:59:59",
        "2024-06-30T22:00",
        "2024-12-24T23:00",
    )
]
GAPS = [
    0,
    0,
    0.000001,
    0.25,
    0.5,
    0.5,
    1,
    45,
    200,
    200,
    200,
    200,
    1800,
    1800,
    1800.001,
    86400,
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "2024-02-30T00:00:00Z",
    "2024-03-01T24:00:00Z",
    "2024-03-01T10:00:00",
    "2024-03-01T10:00:00Z\n",
    "2024-03-01T10:00:00+01:00",
    "0000-01-01T00:00:00Z",
]


def write_dataset(output_dir: Path, tables: dict[str, list]) -> str:
    """Write all eight tables as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in ALL_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


class EdgeCaseDataGenerator:
    """Generate the edge-case tables from a random seed."""

    def __init__(self, seed: int = 1):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list]:
        plays = self.plays(60)
        items = [(play["listener_id"], self.item(play)) for play in plays]
        return {
            "polled_plays": self.stored(plays) + self.stored(plays[:1] * 400),
            "exported_plays": self.stored(plays),
            "play_feed": [
                {"feed_id": 10_000 - n, "listener_id": listener} | item
                for n, (listener, item) in enumerate(items + items[:1] * 120)
            ],
            "poll_cursors": [
                self.cursors(listener) for listener in [*set(LISTENERS) - {1}, 99]
            ],
            "play_batches": [self.batch(n, items) for n in range(80)],
            "export_files": [self.export(n, plays) for n in range(60)],
            "track_documents": self.archive(220),
            "track_catalog": list(
                map(self.listed, sorted(set(TRACK_IDS) - {None, "T58", "T59"}))
            ),
        }

    def maybe(self, value):
        return value if self.random.random() > 0.08 else None

    def plays(self, n_sessions: int) -> list[dict]:
        plays = []
        for _ in range(n_sessions):
            listener = self.pick(LISTENERS)
            played_at = self.pick(STARTS)
            track_id = self.pick(TRACK_IDS)
            for _ in range(self.random.randint(1, 45)):
                gap = self.pick(GAPS)
                played_at += timedelta(seconds=gap)
                track_id = track_id if 0 < gap <= 1 else self.pick(TRACK_IDS)
                plays.append(
                    {
                        "listener_id": listener,
                        "played_at": played_at,
                        "track_id": track_id,
                    }
                )
        return plays

    def names(self, track_id: str | None) -> dict:
        use_default_name = self.random.random() < 0.93
        return {
            "track_name": (
                f"Song {track_id}" if use_default_name else self.pick(EDGE_CASE_TEXT)
            ),
            "artist_name": self.pick(ARTISTS),
            "album_name": self.pick(EDGE_CASE_TEXT),
        }

    def stored(self, plays: list[dict]) -> list[dict]:
        return [
            play
            | self.names(play["track_id"])
            | {
                "played_at": play["played_at"] if self.random.random() > 0.02 else None,
                "skipped": self.pick([True, False, None]),
                "loaded_at": play["played_at"]
                + timedelta(hours=self.pick([-1, 0, 24, 25, 3000])),
            }
            for play in self.random.choices(plays, k=len(plays))
        ]

    def credits(self) -> list | None:
        base_id = self.random.randrange(40)
        artists = [
            {
                "id": self.maybe(f"A{base_id + self.random.randrange(3)}"),
                "name": self.pick(EDGE_CASE_TEXT),
            }
            for _ in range(self.pick([0, 1, 2, 2, 3, 5]))
        ]
        return self.maybe([self.maybe(artist) for artist in artists])

    def item(self, play: dict) -> dict:
        played_at = iso(
            play["played_at"], self.pick(["auto", "milliseconds", "microseconds"])
        )
        track = {
            "id": play["track_id"],
            "name": self.pick([*EDGE_CASE_TEXT, "long " * 400]),
            "duration_ms": self.maybe(1000),
            "artists": self.credits(),
            "album": self.maybe({"id": "L1", "name": self.pick(EDGE_CASE_TEXT)}),
        }
        return {
            "played_at": self.maybe(played_at) or self.pick(INVALID_TIMESTAMPS),
            "track": self.maybe(track),
        }

    def cursors(self, listener: int) -> tuple:
        def make_cursor(timestamps: list[datetime]) -> str | None:
            millis = str(int(self.pick(timestamps).timestamp() * 1000))
            invalid = [] if listener == 7 else [None, "None", "-5", "9" * 14, "9" * 15]
            return self.pick([millis, f" {millis}\n", f"0{millis}"] * 4 + invalid)

        time_zones = [
            "America/Chicago",
            "Asia/Kathmandu",
            "EST",
            "+02:00",
            "asia/tokyo",
            "Mars",
            None,
        ]
        return (
            listener,
            make_cursor(STARTS[1:3]),
            make_cursor(STARTS[3:]),
            self.pick(time_zones),
        )

    def body(self, document: object) -> str:
        text = json.dumps(
            document, indent=self.pick([None, 1]), ensure_ascii=self.pick([0, 1])
        )
        malformed = [
            text[:-2],
            f"{text} x",
            text + text,
            f"[{text}]",
            "",
            "null",
            '{"error": 1}',
        ]
        return self.pick([text] * 25 + [f"\n {text}\r\n"] * 5 + malformed)

    def sparse(self, record: dict) -> dict:
        return {
            key: value for key, value in record.items() if self.random.random() > 0.05
        }

    def batch(self, index: int, items: list[tuple]) -> tuple:
        listener = self.pick(LISTENERS)
        listener_items = [
            item for item_listener, item in items if item_listener == listener
        ] or [{}]
        sampled = self.random.choices(listener_items, k=self.pick([0, 1, 5, 20]))
        body = self.body(
            {"next": None, "items": [self.maybe(self.sparse(i)) for i in sampled]}
        )
        suffix = self.pick([".json"] * 8 + [".JSON", ".json.tmp"])
        return (
            f"{listener}/plays_{index}{suffix}",
            listener,
            self.pick(STARTS[-3:]),
            body,
        )

    def record(self, play: dict) -> dict:
        millis = int(play["played_at"].timestamp() * 1000)
        timestamps = [iso(play["played_at"], "seconds"), str(millis), millis]
        edge_case_timestamps = [
            *INVALID_TIMESTAMPS,
            "2024-3-1T1:2:3Z",
            "2024",
            "9" * 19,
            iso(play["played_at"]),
        ]
        record = {
            "ts": self.pick(timestamps * 15 + edge_case_timestamps),
            "skipped": self.pick([True, False, None, "true", 1]),
            "extra key": self.pick(["", None, {"a": []}]),
        }
        track_id = play["track_id"]
        uris = [
            track_id,
            f"music:track:{track_id}",
            f"track:{track_id}",
            "music:local:a_b:x:y:9",
        ]
        for column, value in (
            self.names(track_id) | {"track_id": self.pick(uris)}
        ).items():
            for key in self.random.sample(
                schemas.EXPORT_KEYS[column], self.pick([0, 1, 1, 1, 2])
            ):
                record[key] = self.maybe(value)
        return self.sparse(record)

    def export(self, index: int, plays: list[dict]) -> tuple:
        listener = self.pick(LISTENERS)
        listener_plays = [
            play for play in plays if play["listener_id"] == listener
        ] or plays
        records = [
            self.record(play)
            for play in self.random.choices(listener_plays, k=self.pick([0, 3, 25]))
        ]
        records += self.pick([[]] * 12 + [[None], [7]])
        template = self.pick(
            ["history_{}.json"] * 8 + ["old/h_{}.json", "h {} (1)%.json", "{}.txt"]
        )
        return (
            f"{listener}/{template.format(index)}",
            listener,
            STARTS[-1],
            self.body(records),
        )

    def document(self, track_id: str) -> dict:
        dates = ["1998", "2001-04", "2019-04-23", "0000", "0007", "19", None]
        album = {
            "id": self.maybe(f"L{self.random.randrange(9)}"),
            "name": self.pick(EDGE_CASE_TEXT),
            "release_date": self.pick(dates),
            "total_tracks": self.pick([None, 0, -1, 2, 3]),
        }
        return {
            "id": self.pick([track_id] * 10 + [None, "T1", ""]),
            "name": self.pick(["Song", "Song", "Song", None, "\U0001f3b5"]),
            "album": self.maybe(album),
            "artists": self.credits(),
            "duration_ms": self.maybe(self.pick([0, 200_000, 2**31 - 1])),
            "explicit": self.maybe(False),
            "popularity": self.pick([None, 10, 10, 90]),
            "external_urls": self.maybe({"web": "https://music.example/track"}),
            "track_number": 1,
        }

    def listed(self, track_id: str) -> tuple:
        failure = self.pick([None] * 6 + ["timed out", ""])
        return track_id, failure, self.maybe(self.document(track_id))

    def archive(self, n_lookups: int) -> list[tuple]:
        generated_rows = [self.archived() for _ in range(n_lookups)]
        return list({row[0]: row for row in generated_rows}.values())

    def archived(self) -> tuple:
        track_id = self.pick(TRACK_IDS[:50])
        fetched_at = self.pick(STARTS) + timedelta(
            seconds=self.pick([0, 0, 200, 1800, 90_000])
        )
        timestamp = self.pick(
            [f"{fetched_at:%Y%m%d_%H%M%S}"] * 12 + ["20240230_000000", "latest"]
        )
        prefix = self.pick(["track_"] * 12 + ["Track_", "tmp/track_"])
        key = f"{prefix}{track_id}_{timestamp}{self.pick(['.json', '.json', '.json.bak'])}"
        return (
            key,
            self.pick(STARTS[-3:]),
            self.body(self.sparse(self.document(track_id))),
        )
