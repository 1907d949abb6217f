"""Edge-case rows for every rule. All data is synthetic, and the malformed rows are intentional."""

import json
from datetime import UTC, datetime, timedelta
from itertools import count

from playtide.plans import EXPORTED_AT
from tests.support import at, envelope, event, message

INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1
SPECIAL_CHARS_TEXT = 'q"uo\\te\n\t\x00\x1f  é́ 😀'


def before_export(**offset) -> datetime:
    return EXPORTED_AT - timedelta(**offset)


_EVENTS = [
    event(1, 900_001, event_ts=at(), duration_ms=25_000),
    event(2, 900_001, event_ts=at(hours=1), duration_ms=-25_000),
    event(
        3,
        900_002,
        event_ts=at(hours=1, microseconds=-1),
        duration_ms=INT_MAX,
        device="",
    ),
    event(4, 900_003, duration_ms=-INT_MAX - 1, device=None),
    event(
        5,
        900_004,
        event_type=SPECIAL_CHARS_TEXT,
        duration_ms=None,
        device=SPECIAL_CHARS_TEXT,
    ),
    event(6, 900_005, event_ts=datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)),
    event(
        7, 900_006, event_ts=datetime(2025, 10, 4, 15, 45, tzinfo=UTC), event_type=""
    ),
    event(-LONG_MAX, -LONG_MAX, -LONG_MAX, duration_ms=0),
    event(LONG_MAX, LONG_MAX, LONG_MAX, event_type="Play"),
    # Leaderboard window boundaries.
    event(10, 9, event_ts=before_export(minutes=9, seconds=20)),
    event(11, 10, event_ts=before_export(minutes=9, seconds=20, microseconds=1)),
    event(12, 10, event_ts=before_export(seconds=-39)),
    event(13, 9, event_ts=before_export(seconds=-40)),
    # Gaps of exactly 30 minutes and one microsecond longer, and plays that end exactly when the next starts.
    event(20, 900_001, 8, event_ts=at(hours=3), duration_ms=1_800_000),
    event(21, 900_002, 8, event_ts=at(hours=3.5)),
    event(22, 900_001, 8, event_ts=at(hours=4, microseconds=1)),
    event(23, 900_001, 9, event_ts=at(hours=3.5)),
    # A finish before the first play, one with the same timestamp as the play, and a duplicate submission.
    event(24, 900_001, 9, "finish", at(hours=3)),
    event(25, 900_001, 9, "finish", at(hours=3.5)),
    event(26, 900_001, 9, "finish", at(hours=3.5)),
    # Exactly ten events per minute, a burst across a minute boundary, and bursts with identical timestamps.
    *(
        event(100 + n, 900_001, 11, event_ts=at(hours=5, seconds=6 * n))
        for n in range(25)
    ),
    *(
        event(200 + n, 900_002, 12, event_ts=at(hours=5, seconds=594 + n))
        for n in range(40)
    ),
    *(event(300 + n, 900_000 + n, 13, event_ts=at(hours=6)) for n in range(11)),
    *(event(400 + n, 900_000 + n, 14, event_ts=at(hours=6)) for n in range(10)),
]

_VALID_MESSAGE_JSON = json.dumps(envelope(event(50)))
_MESSAGE_VALUES = [
    *((row, max(row[4], at())) for row in _EVENTS[:13]),
    # One event id repeated around the 24-hour deduplication boundary, once with different values.
    *(
        (event(30, 900_001 + (hour == 25)), at(days=-5, hours=hour))
        for hour in (0, 10, 23, 25, 48, 49, 50, 73)
    ),
    # CDC changes that arrive out of order, with a tied LSN, without a valid LSN, and after a delete.
    (envelope(event(31, 900_001), "u", lsn=5), at()),
    (envelope(event(31, 900_002), "c", lsn=4), at(minutes=1)),
    (envelope(event(31, 900_003, duration_ms=None), "u", lsn=5), at(hours=20)),
    (envelope(event(32), "c", lsn="7"), at(days=-3)),
    (envelope(event(32), "d", lsn=9), at(days=-2)),
    (envelope(event(32), "u", lsn=8), at(hours=20)),
    # Bucket writes one microsecond before expiry and exactly at expiry, and a minute that has just closed.
    (event(33, event_ts=at(hours=7)), at(hours=7)),
    (event(34, event_ts=at(hours=7)), at(hours=7, seconds=900, microseconds=-1)),
    (event(35, event_ts=at(hours=7)), at(hours=7, seconds=1800, microseconds=-1)),
    (event(36, event_ts=at(hours=8)), at(hours=8, minutes=16)),
    (event(37, 900_007), before_export(hours=1)),
    (event(38, 900_008), at(hours=2)),
    (event(39, 900_008), at(hours=2, microseconds=-1)),
    (event(40), datetime(2026, 1, 4, tzinfo=UTC)),
    (event(41), datetime(2026, 1, 7, tzinfo=UTC)),
    (envelope(event(42), duration_ms=7.0, extra=None, Extra={"id": 1}), at()),
    *(
        ({"schema": {}, "payload": envelope(event(n), op)}, at())
        for n, op in zip((43, 43, 44, 1), "ccuc")
    ),
    *(
        (malformed, at())
        for malformed in (
            None,
            b"",
            b"\xff\xfe",
            "[]",
            _VALID_MESSAGE_JSON[:-1],
            _VALID_MESSAGE_JSON + "x",
            _VALID_MESSAGE_JSON * 2,
        )
    ),
    (envelope(event(51), id="51"), at()),
    (envelope(event(51), event_ts="2026-02-30T00:00:00Z"), at()),
]

_attempt_ids = count(1)
_OK = '{"status":"ok"}'

TABLES = {
    "engagement_events": [
        (*row, payload)
        for row, payload in zip(
            _EVENTS,
            [
                '{"referrer":"","app":7,"player":{"stalls":2147483648}}',
                '{"referrer":"a\\u00e9","Referrer":"x","player":{"stalls":-3}}',
                '{"referrer":"cut',
                '{"referrer":"x"} junk',
                '{"player":[{"stalls":1}],"app":null}',
                '{"player":{"stalls":1.0}}',
                SPECIAL_CHARS_TEXT,
                *[None] * len(_EVENTS),
            ],
        )
    ],
    "change_messages": [
        message(n, value, arrived_at, 90 + n % 2)
        for n, (value, arrived_at) in enumerate(_MESSAGE_VALUES)
    ],
    "content_catalog": [
        (900_001, "video", 200),
        (900_002, "", INT_MAX),
        (900_003, "Video ", -7),
        (900_004, "live", 0),
    ],
    "content_loads": [
        (-1, 900_008, None, 10, at()),
        (-2, 900_008, "late", 10, at(hours=2)),
        (-3, 900_008, "lowest line", None, at(hours=2)),
        (-3, 900_008, "lowest line", None, at(hours=2)),
        (-4, 900_001, "rival of the catalog", 1, at()),
        (-5, None, "video", 1, at()),
        (-6, 900_005, "", -1, at(days=9)),
    ],
    "seen_markers": [
        (1, before_export(hours=24)),
        (3, before_export(hours=24, microseconds=-1)),
        (3, before_export(hours=30)),
        (4, before_export(hours=-1)),
        (4, before_export(hours=-1)),
    ],
    "delivery_attempts": [
        (-next(_attempt_ids), event_id, attempted_at, status, body, latency_ms)
        for event_id, attempted_at, status, body, latency_ms in (
            (1, at(minutes=10), 200, _OK, 2000),
            (4, at(minutes=10, microseconds=1), 200, _OK, None),
            (5, at(microseconds=-1), 200, _OK, 1999),
            (6, at(), 200, _OK + "}", -1),
            (6, at(), None, _OK, None),
            (7, at(), 200, '["ok"]', 5),
            (2, before_export(hours=24), 200, _OK, 5),
            (2, datetime(2020, 1, 1, tzinfo=UTC), 204, None, None),
        )
    ]
    * 2,
    "content_counters": [(900_001, 2**40), (900_099, 0)],
    "board_scores": [(900_099, 10**6, before_export(days=3))],
    "latest_lookups": [
        (-1, 900_007, before_export(hours=1)),
        (-2, 900_007, before_export(hours=1, microseconds=1)),
        (-3, 900_007, before_export()),
        (-4, 900_007, before_export(microseconds=1)),
        (-5, None, at()),
    ],
}
