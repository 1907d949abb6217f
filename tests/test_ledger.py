import random
from datetime import timedelta

import pytest

from playtide.schemas import ARRIVAL_SCHEMA, SEEN_MARKERS_SCHEMA
from playtide.settings import SEEN_TTL
from playtide.storage.ledger import SeenLedger
from playtide.storage.table import Batch
from tests.support import assert_same_rows, at, make_df, collect_tuples


def make_arrivals_df(spark, arrivals):
    rows = [
        (event_id, arrived_at, 0, offset)
        for offset, (event_id, arrived_at) in enumerate(arrivals)
    ]
    return make_df(spark, rows, f"event_id bigint, {ARRIVAL_SCHEMA}")


def collect_claimed_events(claim):
    return (
        sorted(collect_tuples(claim.events, "event_id", "arrived_at")) if claim else []
    )


def test_dropped_duplicates_do_not_extend_ttl(spark, folder):
    duplicates = make_arrivals_df(
        spark, [(1, at(hours=hour)) for hour in (0, 10, 23, 25, 48, 50)]
    )
    claim = SeenLedger(folder, SEEN_TTL).claim_copies(duplicates, Batch("stream", 0))
    assert collect_claimed_events(claim) == [
        (1, at(hours=hour)) for hour in (0, 25, 50)
    ]


@pytest.mark.parametrize("batch_size", [50, 200])
def test_deduplication_matches_sequential_reference_across_batch_sizes(
    spark, folder, batch_size
):
    rng = random.Random(batch_size)
    arrivals = sorted(
        ((rng.randrange(15), at(hours=rng.randrange(100))) for _ in range(200)),
        key=lambda x: x[1],
    )
    expected, last_accepted_at = [], {}
    for event_id, arrived_at in arrivals:
        if (
            event_id not in last_accepted_at
            or arrived_at - last_accepted_at[event_id] >= SEEN_TTL
        ):
            last_accepted_at[event_id] = arrived_at
            expected.append((event_id, arrived_at))

    accepted = []
    for batch_id, start in enumerate(range(0, len(arrivals), batch_size)):
        batch = arrivals[start : start + batch_size]
        ledger = SeenLedger(folder, SEEN_TTL)
        accepted += collect_claimed_events(
            ledger.claim_copies(
                make_arrivals_df(spark, batch), Batch("stream", batch_id)
            )
        )
        ledger.release_expired(batch[-1][1])
    assert_same_rows(accepted, expected)


def test_batch_replay_is_idempotent_even_after_markers_expire(spark, folder):
    ledger = SeenLedger(folder, SEEN_TTL)
    original = make_arrivals_df(spark, [(1, at())])
    duplicate = make_arrivals_df(spark, [(1, at(hours=1))])
    assert collect_claimed_events(
        ledger.claim_copies(original, Batch("stream", 0))
    ) == collect_claimed_events(ledger.claim_copies(original, Batch("stream", 0)))
    assert ledger.claim_copies(duplicate, Batch("stream", 1)) is None
    ledger.release_expired(at(hours=24))
    assert ledger.markers().isEmpty()
    assert ledger.claim_copies(duplicate, Batch("stream", 1)) is None


@pytest.mark.parametrize("lifetime", [SEEN_TTL, None])
def test_first_commit_wins_for_concurrent_claims(spark, folder, monkeypatch, lifetime):
    slow_ledger = SeenLedger(folder, lifetime)
    fast_ledger = SeenLedger(folder, lifetime)
    original_write = slow_ledger.table.write
    fast_claims = []

    def write_after_concurrent_claim(*args, **kwargs):
        fast_claims.append(
            fast_ledger.claim_events(
                make_arrivals_df(spark, [(2, at()), (3, at())]), Batch("fast", 0)
            )
        )
        return original_write(*args, **kwargs)

    monkeypatch.setattr(slow_ledger.table, "write", write_after_concurrent_claim)
    assert collect_claimed_events(
        slow_ledger.claim_events(
            make_arrivals_df(spark, [(1, at()), (2, at())]), Batch("slow", 0)
        )
    ) == [(1, at())]
    assert collect_claimed_events(fast_claims[0]) == [(2, at()), (3, at())]
    assert collect_claimed_events(SeenLedger(folder, lifetime).last_claim("slow")) == [
        (1, at())
    ]


def test_compacted_ledger_deduplicates_same_ids(spark, folder):
    now = at(hours=24)
    epsilon = timedelta(microseconds=1)
    ledger = SeenLedger(folder, SEEN_TTL)
    ledger.adopt(
        make_df(
            spark,
            [
                (1, at()),
                (2, at()),
                (2, at() + epsilon),
                (3, now + epsilon),
                (3, now + epsilon),
            ],
            SEEN_MARKERS_SCHEMA,
        )
    )
    assert_same_rows(
        ledger.shrink(now).select("event_id", "rows_dropped"), [(2, 1), (3, 1)]
    )
    assert ledger.markers().count() == 2
    assert collect_claimed_events(
        ledger.claim_events(
            make_arrivals_df(spark, [(n, now) for n in (1, 2, 3)]), Batch("later", 0)
        )
    ) == [(1, now)]
