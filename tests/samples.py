"""Small input tables covering the edge cases the schemas allow. All values are synthetic.

The data is skewed: one video, channel, niche, title and partition each account for about a third of the rows.
Timestamps and counts come from short lists, so ties and boundary values are common. Nearly any field can be null.
"""

import json
import os
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from trendloom.schemas import INPUT_SCHEMAS
from trendloom.settings import AS_OF, MID_MONTH, TEN_DAY_CUTOFFS

Tables = dict[str, list[dict]]

ARRIVAL_COLUMNS = {
    "search_responses": "polled_at",
    "stats_responses": "fetched_at",
    "topic_messages": "received_at",
    "video_snapshots": "received_at",
}

STOP_WORDS = ["the", "of", "a"]
WORDS = "guitar lesson pasta recipe rocket launch goal replay café москва 料理 cat dog fix build review".split()

_EDGE_CASE_TOKENS = [
    "THE",
    "of",
    "x",
    "2024",
    "#Shorts",
    "x#a#b",
    "#",
    "why?",
    "wow!",
    "(live)",
    "it's",
    "🔥",
    "café",
]
_VIDEO_IDS = [
    *(f"video{i:03}" for i in range(70)),
    "VIDEO001",
    " video002",
    "",
    "видео",
    "ｖ",
    "😀",
]
_CHANNELS = [
    *(f"Channel {i}" for i in range(12)),
    "channel 1",
    " Channel 2 ",
    "",
    " ",
    "Tab\t",
]
_NICHES = ["cooking", "Cooking", "cooking ", "space", "", "料理"]
_COUNTS = [0, 1, 99, 100, 100, 500, 9_999, 10_000, 100_000, 3_000_000_000]
_OFFSET_SECONDS = [
    0,
    0,
    0.25,
    1,
    60,
    600,
    3599,
    3600,
    3600.000001,
    7200,
    21600,
    21601,
    86400,
    259200,
    604800,
]
_INVALID_TIMESTAMPS = [
    "",
    "unknown",
    "17/01/2024 10:15",
    "2024-02-30T10:00:00Z",
    "2024-01-05 25:00:00",
    "2024-01-05",
]

# Deliberately corrupted message values.
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"not json",
    b"[]",
    b"7",
    b"null",
    b"{}",
    b"\xff\xfe",
    b'{"message": "hello"}',
]


def utc(*fields: int) -> datetime:
    """Build a UTC datetime."""
    return datetime(*fields, tzinfo=UTC)


def land(data_dir: Path, tables: Tables, part: int = 0) -> str:
    """Write one Parquet part file per input table under `data_dir`. Omitted tables get a file with no rows."""
    for name, schema in INPUT_SCHEMAS.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, table_dir / f"part-{part}.parquet")
    return str(data_dir)


def sentence_encoder() -> list[dict]:
    """Load the rows of the recorded sentence encoder table."""
    return pq.read_table(
        Path(os.environ["TEST_DATA_DIR"], "sf0.001", "sentence_encoder.parquet")
    ).to_pylist()


def make_snapshot(snapshot_id: int, video_id: str, hour: int, **fields: object) -> dict:
    """Build a valid snapshot, ingested and received `hour` hours after the start of January 2024."""
    timestamp = utc(2024, 1, 1) + timedelta(hours=hour)
    timestamps = {
        "ingestion_time": f"{timestamp:%Y-%m-%d %H:%M:%S}",
        "received_at": timestamp,
    }
    return {
        "snapshot_id": snapshot_id,
        "video_id": video_id,
        "views": 1,
        "likes": 1,
        **timestamps,
        **fields,
    }


def stored(video_id: str, **fields: object) -> dict:
    """Build a valid silver row."""
    timestamps = dict.fromkeys(
        ("published_at", "ingestion_time", "processed_time"), utc(2024, 1, 1)
    )
    return {
        "video_id": video_id,
        "title": "guitar",
        "views": 1,
        "likes": 1,
        **timestamps,
        **fields,
    }


def recorded(
    payloads: list[bytes | dict], day: int = 1, first_offset: int = 0
) -> list[dict]:
    """Build single-partition topic messages from bytes or JSON objects, received on `day` of January 2024."""
    encoded = (
        value if isinstance(value, bytes) else json.dumps(value).encode()
        for value in payloads
    )
    envelope = {"partition_no": 0, "topic": "videos", "received_at": utc(2024, 1, day)}
    return [
        {**envelope, "msg_offset": i, "msg_value": value}
        for i, value in enumerate(encoded, first_offset)
    ]


def split_by_arrival_time(tables: Tables, cutoffs: list[datetime]) -> list[Tables]:
    """Split tables into batches by arrival time. Rows exactly at a cutoff, even duplicates, can fall on either side."""
    batches: list[Tables] = [{} for _ in range(len(cutoffs) + 1)]
    for name, rows in tables.items():
        for i, row in enumerate(rows):
            arrival = row[ARRIVAL_COLUMNS[name]] if name in ARRIVAL_COLUMNS else None
            passed = [
                cutoff
                for cutoff in cutoffs
                if arrival and (cutoff < arrival or (cutoff == arrival and i % 2))
            ]
            batches[len(passed)].setdefault(name, []).append(row)
    return batches


class EdgeCaseTableGenerator(random.Random):
    """Generates a deterministic set of input tables from a seed."""

    def tables(self) -> Tables:
        """Generate rows for every input table."""
        searches = [self._search(poll_id) for poll_id in range(160)]
        return {
            "search_responses": self._with_copies(searches[8:]),
            "stats_responses": self._with_copies(
                [self._answer(search) for search in searches[:-8]]
            ),
            "topic_messages": self._messages(),
            "video_snapshots": self._with_copies(
                [self._snapshot(snapshot_id) for snapshot_id in range(900)]
            ),
            "stored_videos": [
                self._stored(video_id)
                for video_id in [*_VIDEO_IDS[::2], *(f"old{n}" for n in range(400))]
            ],
            "word_vectors": self._word_vectors(),
            "stop_words": [{"word": word} for word in STOP_WORDS],
            "sentence_encoder": sentence_encoder(),
        }

    def _skewed(self, values: list):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def _or(self, value, *alternatives):
        """Return `value`, replacing it with null or one of `alternatives` 7% of the time."""
        return self.choice([None, *alternatives]) if self.random() < 0.07 else value

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        with_duplicates = [
            *rows,
            *self.choices(rows, k=len(rows) // 5),
            *[rows[0]] * 40,
        ]
        self.shuffle(with_duplicates)
        return with_duplicates

    def _time(self) -> datetime:
        offset = timedelta(seconds=self.choice(_OFFSET_SECONDS)) * self.choice(
            [-2, -1, 1]
        )
        return self.choice([AS_OF, MID_MONTH, *TEN_DAY_CUTOFFS]) + offset

    def _time_text(self) -> str | None:
        timestamp = self._time()
        naive = timestamp.replace(tzinfo=None)
        local = timestamp.astimezone(timezone(timedelta(hours=-3, minutes=-30)))
        return self._or(
            self.choice([f"{naive.isoformat()}Z", str(naive), local.isoformat()]),
            *_INVALID_TIMESTAMPS,
        )

    def _count(self) -> int:
        return self.choice(_COUNTS) + self.choice([0, 0, self.randrange(1000)])

    def _title(self) -> str | None:
        tokens = self.choices(
            [*WORDS, *WORDS, *_EDGE_CASE_TOKENS],
            k=self.choice([0, 1, 2, 3, 3, 4, 5, 80]),
        )
        title = self.choice([" ", " ", "  ", " - "]).join(tokens)
        return self._or(
            self._skewed(["guitar lesson of the cat", *[title] * 9]),
            " Padded Title ",
            "Tab\t",
            '"a\\b"\n',
        )

    def _event(self) -> dict:
        return {
            "video_id": self._or(self._skewed(_VIDEO_IDS)),
            "title": self._title(),
            "channel": self._or(self._skewed(_CHANNELS)),
            "published_at": self._time_text(),
            "views": self._or(self._count(), -1),
            "likes": self._or(self._count() // 7, -1),
            "niche": self._or(self._skewed(_NICHES)),
            "ingestion_time": self._time_text(),
        }

    def _snapshot(self, snapshot_id: int) -> dict:
        return {
            "snapshot_id": snapshot_id,
            **self._event(),
            "received_at": self._time(),
        }

    def _stored(self, video_id: str) -> dict:
        timestamps = {
            name: self._or(self._time(), utc(1969, 12, 31, 23))
            for name in ("published_at", "ingestion_time")
        }
        counts = {
            name: self._count() - (self.random() < 0.2) for name in ("views", "likes")
        }
        return {
            **self._event(),
            "video_id": video_id,
            **timestamps,
            **counts,
            "processed_time": self._time(),
        }

    def _messages(self) -> list[dict]:
        payloads = [self._payload() for _ in range(500)]
        offsets = [*self.sample(range(900), 599), 2**40]
        return [
            {
                "msg_offset": offset,
                "partition_no": self._skewed([0, 0, 1, 7]),
                "topic": "videos",
            }
            | {"received_at": self._time(), **self.choice(payloads)}
            for offset in offsets
        ]

    def _payload(self) -> dict:
        event = self._event()
        key = event["video_id"]
        if self.random() < 0.15:
            fuzzed_field = self.choice(["views", "likes", "title", "extra"])
            event[fuzzed_field] = self.choice(
                ["7", " 8 ", 2.0, 1.5, True, 2**70, [1, 2], {"a": "b"}]
            )
        if self.random() < 0.04:
            event = {name.upper(): value for name, value in event.items()}
        value = json.dumps(event, ensure_ascii=self.random() < 0.5).encode()
        malformed = [
            value[:-9],
            value + b" x",
            value + value,
            b"[" + value + b"]",
            *_MALFORMED_PAYLOADS,
        ]
        return {
            "msg_key": key and key.encode(),
            "msg_value": self._or(value, *malformed),
        }

    def _search(self, poll_id: int) -> dict:
        video_ids = [
            self._or(self._skewed(_VIDEO_IDS[::3]), "never sent")
            for _ in range(self.randrange(7))
        ]
        return {
            "poll_id": poll_id,
            "run_id": self._skewed(list(range(30))),
            "niche": self._or(self._skewed(_NICHES)),
            "polled_at": self._time(),
            "error_text": self._or(None, "timeout", ""),
            "hits": self._or(
                [
                    self._or({"id": self._or({"kind": "video", "video_id": video_id})})
                    for video_id in video_ids
                ]
            ),
        }

    def _answer(self, search: dict) -> dict:
        video_ids = [
            hit["id"]["video_id"]
            for hit in search["hits"] or []
            if hit and hit["id"] and self.random() < 0.7
        ]
        return {
            "poll_id": search["poll_id"],
            "fetched_at": search["polled_at"]
            + timedelta(seconds=self.choice([-1, 0, 1, 1, 60, 60.000001, 1800])),
            "error_text": self._or(None, "timeout"),
            "videos": self._or(
                [
                    self._or(self._listed(video_id), self._listed("unasked"))
                    for video_id in video_ids
                ]
            ),
        }

    def _listed(self, video_id: str | None) -> dict:
        edge_case_counts = ["", "n/a", "1.2K", "1.0", " 12 ", "+5", "-3", "9" * 20]
        stats = {
            name: self._or(str(self._count()), *edge_case_counts)
            for name in ("view_count", "like_count")
        }
        snippet = {
            "title": self._title(),
            "channel_title": self.choice(_CHANNELS),
            "published_at": self._time_text(),
        }
        return {"id": video_id, "snippet": self._or(snippet), "stats": self._or(stats)}

    def _word_vectors(self) -> list[dict]:
        vectors = {
            word: [self.gauss() for _ in range(32)]
            for word in [*WORDS[:-1], *STOP_WORDS, "unused", "spare"]
        }
        vectors["dog"] = [-x for x in vectors["cat"]]
        vectors["twin"] = vectors["spare"]
        vectors |= {
            "fix": [0.0] * 32,
            "build": [1.0] * 31,
            "goal": [float("nan")] * 32,
            "why": [None, *[1.0] * 31],
        }
        return [{"word": word, "embedding": vector} for word, vector in vectors.items()]
