"""Histories, as-of lookups and interval joins."""

import random
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from martwright.operators.dimensions import scd2, scd3
from martwright.operators.facts import lookup_keys
from martwright.operators.history import as_of, bitemporal_history, historize
from martwright.operators.intervals import resolve_overlaps, temporal_join
from martwright.operators.model import Dimension
from martwright.operators.validate import check_history
from tests.comparison import assert_same_rows

DELETED = object()


def day(day_of_month):
    return day_of_month and date(2024, 1, day_of_month)


@pytest.fixture(scope="module")
def log(table):
    """Return a factory that builds a single-key change log from (day, value) pairs, in sequence order."""

    def make_change_log(*changes, first_seq=1):
        rows = [
            (
                1,
                day(change_day),
                seq,
                *(("D", None) if value is DELETED else ("U", value)),
            )
            for seq, (change_day, value) in enumerate(changes, first_seq)
        ]
        return table("key bigint, ts date, seq bigint, op string, value string", rows)

    return make_change_log


@pytest.mark.parametrize(
    ("changes", "versions"),
    [
        pytest.param(
            [(1, "A"), (5, "A")], [("A", 1, None)], id="a repeat opens no version"
        ),
        pytest.param(
            [(1, None), (2, "A"), (3, None), (4, None)],
            [(None, 1, 2), ("A", 2, 3), (None, 3, None)],
            id="null is a value",
        ),
        pytest.param(
            [(1, "A"), (2, "B"), (2, "C")],
            [("A", 1, 2), ("C", 2, None)],
            id="the higher seq wins a tie",
        ),
        pytest.param(
            [(1, "A"), (3, DELETED), (5, "A")],
            [("A", 1, 3), ("A", 5, None)],
            id="a return after a delete",
        ),
        pytest.param([(1, DELETED), (2, DELETED)], [], id="deleting an unknown key"),
    ],
)
def test_historize(log, changes, versions):
    history = historize(log(*changes), "key", "value", "ts", "seq")
    expected = [
        (1, day(start), day(end), end is None, value) for value, start, end in versions
    ]
    assert_same_rows(history, expected)


def test_gap_after_delete_is_reported_as_info(log):
    history = historize(
        log((1, "A"), (3, DELETED), (5, "A")), "key", "value", "ts", "seq"
    )
    assert_same_rows(
        check_history(history, "key").select("finding", "severity"), [("gap", "info")]
    )
    assert_same_rows(
        as_of(history, day(1), day(3), day(5)).select("as_of"), [(day(1),), (day(5),)]
    )


def test_key_lookup_uses_half_open_validity_intervals(log, table):
    versions = scd2(
        None,
        None,
        log((1, "A"), (3, DELETED), (5, "A")),
        "key",
        "version",
        "value",
        "ts",
        "seq",
    )
    facts = table(
        "key bigint, at date",
        [*((1, day(n)) for n in (1, 3, 4, 5, None)), (None, day(1)), (2, day(1))],
    )
    result = lookup_keys(facts, Dimension(versions, "version", "key"), ts="at")
    assert_same_rows(
        result,
        [
            (*fact, version)
            for fact, version in zip(facts.collect(), [1, -1, -1, 2, -1, -1, -1])
        ],
    )


def test_late_arriving_change_splits_version_and_preserves_surrogate_key(log):
    initial_batch = log((1, "A"), (5, "A"))
    late_batch = log((3, "B"), first_seq=3)
    dimension = scd2(None, None, initial_batch, "key", "version", "value", "ts", "seq")
    merged = scd2(
        dimension, initial_batch, late_batch, "key", "version", "value", "ts", "seq"
    )
    expected = [
        (1, "A", day(1), day(3)),
        (2, "B", day(3), day(5)),
        (3, "A", day(5), None),
    ]
    assert_same_rows(
        merged.select("version", "value", "valid_from", "valid_to"), expected
    )


@given(
    st.lists(
        st.tuples(st.integers(1, 12), st.sampled_from(["A", "B", None, DELETED])),
        min_size=12,
    ),
    st.data(),
)
def test_incremental_scd2_matches_full_load_and_is_idempotent(log, changes, data):
    split = data.draw(st.integers(0, len(changes)))
    batch_1 = log(*changes[:split])
    batch_2 = log(*changes[split:], first_seq=split + 1)
    full_log = log(*changes)
    columns = ("key", "version", "value", "ts", "seq")
    merged = scd2(
        scd2(None, None, batch_1, *columns), batch_1, batch_2.repartition(3), *columns
    )
    assert_same_rows(
        merged.drop("version"), historize(full_log, "key", "value", "ts", "seq")
    )
    assert_same_rows(scd2(merged, full_log, batch_2, *columns), merged)


def test_scd3_ignores_delete_and_reinsert(log):
    changes = log((1, None), (2, "A"), (3, DELETED), (4, "A"))
    assert_same_rows(
        scd3(changes, "key", "value", "ts", "seq"), [(1, "A", None, day(2))]
    )


def test_backdated_change_truncates_valid_time_as_of_its_transaction_time(table):
    changes = [
        (1, 10, 1, "I", "A", 100),
        (1, 30, 2, "U", "C", 200),
        (1, 20, 4, "U", "B", 300),
    ]
    stale_change = (1, 20, 3, "U", "X", 400)
    change_log = table(
        "key int, ts int, seq int, op string, value string, known int",
        [*changes, stale_change],
    )
    history = bitemporal_history(change_log, "key", "value", "ts", "seq", "known")
    assert_same_rows(
        history.select("value", "valid_from", "valid_to", "known_from", "known_to"),
        [
            ("A", 10, None, 100, 200),
            ("A", 10, 30, 200, 300),
            ("A", 10, 20, 300, None),
            ("B", 20, 30, 300, None),
            ("C", 30, None, 200, None),
        ],
    )


def random_periods(seed, to_time):
    """Yield intervals for one hot key and a few sparse keys; some are open-ended, empty or reversed."""
    rng = random.Random(seed)
    for period_id in range(120):
        start = rng.randrange(-60, 60)
        end = (
            None
            if rng.random() < 0.05
            else to_time(start + rng.choice([-1, 0, 1, 2, 3, 7, 33]))
        )
        yield rng.choice([0, 0, 0, period_id % 9]), to_time(start), end, period_id


@pytest.mark.parametrize(
    ("time_type", "moment"),
    [
        ("date", lambda n: date(1970, 1, 1) + timedelta(days=n)),
        (
            "timestamp_ntz",
            lambda n: datetime(2024, 3, 10, 2)
            + timedelta(minutes=7 * n, microseconds=n),
        ),
    ],
)
def test_temporal_join_matches_brute_force(table, strained, time_type, moment):
    left = list(random_periods(1, moment))
    right = list(random_periods(2, moment))
    expected = []
    for left_key, left_start, left_end, left_id in left:
        for right_key, right_start, right_end, right_id in right:
            start = max(left_start, right_start)
            end = min(filter(None, (left_end, right_end)), default=None)
            if left_key == right_key and (end is None or start < end):
                expected.append((left_key, start, end, left_id, right_id))
    base_schema = f"key int, valid_from {time_type}, valid_to {time_type}"
    input_dfs = table(f"{base_schema}, a int", left, strained), table(
        f"{base_schema}, b int", right, strained
    )
    assert_same_rows(temporal_join(*input_dfs, "key"), expected)


def test_resolve_overlaps_keeps_highest_priority_value_and_is_idempotent(table):
    periods = [(*period, period[-1] % 3) for period in random_periods(3, int)]
    df = table("key int, valid_from int, valid_to int, id int, price int", periods)
    resolved = resolve_overlaps(df, "key", "price", ["valid_from", "id"])

    def time_range(start, end):
        return range(start, 100 if end is None else end)

    by_priority_asc = sorted(periods, key=lambda period: (period[1], period[3]))
    expected = {
        (key, ts): price
        for key, start, end, _, price in by_priority_asc
        for ts in time_range(start, end)
    }
    actual = [
        (key, ts, price)
        for key, start, end, price in resolved.collect()
        for ts in time_range(start, end)
    ]
    assert_same_rows(
        actual, [(*key_and_ts, price) for key_and_ts, price in expected.items()]
    )
    assert_same_rows(resolve_overlaps(resolved, "key", "price", "valid_from"), resolved)


def test_historize_rejects_conflicting_changes(log):
    with pytest.raises(PySparkException, match="Different changes share"):
        historize(
            log((1, "A")).union(log((1, "B"))), "key", "value", "ts", "seq"
        ).collect()
