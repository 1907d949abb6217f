"""Tests for decoding and encoding CDC messages. The malformed messages are synthetic test data."""

import json
import random
from datetime import UTC, datetime

import pytest

from playtide import schemas
from playtide.functions.json_values import with_parsed_json
from playtide.operators.changes import (
    ENVELOPE_SCHEMA,
    decode_messages,
    encode_inserts,
    rejected_messages,
    valid_changes,
)
from tests.awkward import SPECIAL_CHARS_TEXT, LONG_MAX
from tests.support import (
    START,
    assert_same_rows,
    at,
    envelope,
    event,
    make_df,
    message,
    make_messages_df,
    collect_tuples,
)

VALID_MESSAGE_JSON = json.dumps(envelope(event(1)))


def changed(**overrides):
    return envelope(event(1), **overrides)


REJECTED = [
    (None, "no_value", None),
    (b"", "no_value", None),
    (" ", "not_object", None),
    ('"heartbeat"', "not_object", None),
    ("null", "not_object", None),
    (f"[{VALID_MESSAGE_JSON}]", "not_object", None),
    (VALID_MESSAGE_JSON[:-1], "not_object", None),
    (VALID_MESSAGE_JSON + " x", "not_object", None),
    (VALID_MESSAGE_JSON + VALID_MESSAGE_JSON, "not_object", None),
    (f"{VALID_MESSAGE_JSON},{VALID_MESSAGE_JSON}", "not_object", None),
    (VALID_MESSAGE_JSON + ",0]", "not_object", None),
    (VALID_MESSAGE_JSON[:-1] + ",}", "not_object", None),
    (VALID_MESSAGE_JSON.replace('"', "'"), "not_object", None),
    (VALID_MESSAGE_JSON.replace("7000", "NaN"), "not_object", None),
    (VALID_MESSAGE_JSON.replace("7000", "07000"), "not_object", None),
    (VALID_MESSAGE_JSON.encode().replace(b"web", b"w\xffb"), "not_object", None),
    ({}, "bad_op", None),
    (changed() | {"op": "C"}, "bad_op", None),
    (changed() | {"op": ["c"]}, "bad_op", None),
    ({"schema": {}, "payload": changed()}, "bad_op", None),
    (changed() | {"after": None}, "no_row", None),
    (changed() | {"after": json.dumps(changed()["after"])}, "no_row", None),
    (changed() | {"after": [changed()["after"]]}, "no_row", None),
    (changed() | {"op": "d"}, "no_row", None),
    ({"op": "d", "before": {"ID": 1}}, "bad_field", "id"),
    (changed(id="1", user_id=None), "bad_field", "id"),
    (changed(id=1.0), "bad_field", "id"),
    (changed(id=LONG_MAX + 1), "bad_field", "id"),
    (changed(content_id=True), "bad_field", "content_id"),
    (changed(user_id={"id": 7}, event_type=None), "bad_field", "user_id"),
    (changed(event_type=None, event_ts="soon"), "bad_field", "event_type"),
    *(
        (changed(event_ts=text), "bad_time", None)
        for text in (None, "", "now", 1767862800, "2026-01-08T09:00:00Z\n")
    ),
    *(
        (changed(event_ts=text), "bad_time", None)
        for text in ("2026-02-30T00:00:00Z", "2026-01-08T25:00:00Z")
    ),
]


def decoded(spark, values):
    return decode_messages(
        make_messages_df(spark, [message(n, value) for n, value in enumerate(values)])
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_rejected_messages_report_first_error_and_preserve_raw_bytes(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    rejected = rejected_messages(decoded(session, [value for value, *_ in REJECTED]))
    assert_same_rows(
        rejected.select("topic_offset", "msg_value", "reason", "field_name"),
        [
            (n, message(n, value)[4], reason, field)
            for n, (value, reason, field) in enumerate(REJECTED)
        ],
    )


def test_parsing_fuzzed_messages_matches_strict_json_parser(spark):
    rng = random.Random(4)
    valid_json = json.dumps(changed(trial={"arms": [1, "b"]}), separators=(",", ":"))
    tokens = [*"{}[]\",:'\\\t -0.e", "", "null", "[]", "{}", '"x"', "NaN"]

    def mutate(text):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos] + rng.choice(tokens) + text[pos + rng.choice([0, 0, 1, 4]) :]
            )
        return text

    def parse_strict(text):
        try:
            document = json.loads(text, parse_constant=int)
        except ValueError:
            return False, None
        after = document.get("after") if isinstance(document, dict) else None
        user_id = after.get("user_id") if isinstance(after, dict) else None
        return isinstance(document, dict), user_id if type(user_id) is int else None

    payloads = [mutate(valid_json) for _ in range(20_000)]
    parsed = with_parsed_json(
        make_df(spark, zip(payloads), "text string"),
        "envelope",
        "text",
        ENVELOPE_SCHEMA,
    )
    for text, *actual in collect_tuples(
        parsed.selectExpr("text", "envelope IS NOT NULL", "envelope.after.user_id")
    ):
        assert tuple(actual) == parse_strict(text), text


def test_timestamp_parsing_respects_utc_offsets(spark):
    timestamps = [
        "2026-01-08T09:00:00Z",
        "2026-01-08T12:00:00.123456+03:00",
        "2026-01-07T23:30:00.5-09:30",
    ]
    changes = valid_changes(decoded(spark, [changed(event_ts=ts) for ts in timestamps]))
    assert collect_tuples(changes, "event_ts") == [
        (START,),
        (at(microseconds=123_456),),
        (at(seconds=0.5),),
    ]


def test_invalid_duration_becomes_null_without_rejecting_record(spark):
    durations = [2**31 - 1, -(2**31), 2**31, "7", 7.0, 1e3, False, None]
    changes = valid_changes(
        decoded(spark, [changed(duration_ms=value) for value in durations])
    )
    assert (
        collect_tuples(changes, "duration_ms")
        == [(2**31 - 1,), (-(2**31),)] + [(None,)] * 6
    )


def test_decoding_ignores_whitespace_key_order_and_unknown_fields(spark):
    payload = dict(
        reversed(
            changed(trial={"id": 9}, **{f"extra{n}": n for n in range(40)}).items()
        )
    )
    changes = valid_changes(decoded(spark, [f"\n {json.dumps(payload, indent=2)}\t"]))
    assert collect_tuples(changes, *schemas.EVENT_COLUMNS) == [event(1)]


def test_delete_populates_only_event_id(spark):
    delete = changed() | {"op": "d", "before": {"id": 5}, "source": "elsewhere"}
    assert collect_tuples(
        valid_changes(decoded(spark, [delete])), "lsn", *schemas.EVENT_COLUMNS
    ) == [(None, 5, *[None] * 6)]


def test_valid_changes_filters_by_requested_ops(spark):
    changes = decoded(spark, [envelope(event(1), op) for op in "crud"])
    assert collect_tuples(valid_changes(changes, ["r", "d"]), "op") == [("r",), ("d",)]
    with pytest.raises(ValueError):
        valid_changes(changes, ["x"])


def test_encode_decode_round_trip(spark):
    rows = [
        (
            *event(
                LONG_MAX,
                -LONG_MAX,
                0,
                SPECIAL_CHARS_TEXT,
                at(microseconds=120_000),
                None,
                None,
            ),
            '{"a": "\\n"}',
        ),
        (
            *event(
                -1,
                event_type="",
                event_ts=datetime(1969, 12, 31, 23, 59, 59, 1, tzinfo=UTC),
            ),
            None,
        ),
    ]
    messages = encode_inserts(make_df(spark, rows, schemas.SOURCE_EVENTS_SCHEMA), START)
    assert collect_tuples(
        valid_changes(decode_messages(messages)), *schemas.EVENT_COLUMNS
    ) == [row[:7] for row in rows]
