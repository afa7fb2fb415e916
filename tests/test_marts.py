"""Test dimensions, facts, reports and aggregate tables against hand-computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martwright.errors import DataQualityError
from martwright.operators import olap
from martwright.operators.bridges import build_weighted_bridge
from martwright.operators.core import (
    Entity,
    integrate_sources,
    normalize,
    rolling_summary,
)
from martwright.operators.dimensions import (
    assign_surrogate_keys,
    date_dimension,
    flatten_dimension,
    build_junk_dimension,
    scd1,
)
from martwright.operators.facts import allocate, build_periodic_snapshot
from martwright.operators.model import Dimension, Measure, Star
from martwright.operators.summaries import (
    build_aggregate,
    refresh_aggregate,
    rollup_aggregate,
)
from martwright.operators.validate import (
    ForeignKey,
    Check,
    NotNull,
    Unique,
    check_constraints,
)
from martwright.plans.dimensions.static import denormalize_customers
from martwright.plans.facts.receivables import receivables_aging
from martwright.plans.ownership.duplicates import golden_account_records
from martwright.sources.tables import Sources
from tests.awkward_sources import write_tables
from tests.comparison import assert_same_rows, get_physical_plan


def test_normalize_and_flatten_round_trip(spark, small_sources):
    wide_df = denormalize_customers(Sources(spark, small_sources))
    entities = {
        "customer": Entity("customer_id", ("customer_name", "segment", "nation_id")),
        "nation": Entity("nation_id", ("nation_name", "region_id")),
        "region": Entity("region_id", ("region_name",)),
    }
    tables = {
        name: entity.rows.drop("source_rows")
        for name, entity in normalize(wide_df, entities).items()
    }
    parents = {
        f"{name}_id": Dimension(tables[name], f"{name}_id")
        for name in ("nation", "region")
    }
    assert_same_rows(flatten_dimension(tables["customer"], parents), wide_df)


def test_null_overwrites_in_scd1_but_not_in_source_integration(table):
    dimension = scd1(None, table("id int, city string", [(1, "A")]), "id", "key")
    assert_same_rows(
        scd1(dimension, table("id int, city string", [(1, None)]), "id", "key"),
        [(1, None, 1)],
    )
    records = table(
        "id int, system string, city string", [(1, "new", None), (1, "old", "A")]
    )
    assert_same_rows(
        integrate_sources(records, "id", "system", ["new", "old"]), [(1, "A", "old", 2)]
    )


def test_rolling_summary_rejects_tiers_that_would_drop_rows(table):
    with pytest.raises(ValueError, match="last tier"):
        rolling_summary(
            table("at date", []),
            "at",
            [],
            {"rows": F.count("*")},
            {"day": "2024-01-01"},
        )


@pytest.mark.parametrize("fiscal_start", [1, 10])
def test_date_dimension_matches_python_datetime(spark, fiscal_start):
    days = [date(2019, 12, 25) + timedelta(days=offset) for offset in range(400)]
    calendar = date_dimension(spark, days[0], days[-1], fiscal_start)
    expected = [
        (
            d,
            *d.isocalendar(),
            d.year + (1 < fiscal_start <= d.month),
            (d.month - fiscal_start) % 12 // 3 + 1,
        )
        for d in days
    ]
    columns = [
        "calendar_date",
        "iso_year",
        "iso_week",
        "iso_weekday",
        "fiscal_year",
        "fiscal_quarter",
    ]
    assert_same_rows(calendar.select(*columns), expected)


def test_junk_dimension_preserves_keys_when_combinations_are_added(table):
    existing = table("flag string, key bigint", [("z", 1), (None, 2)])
    dimension, facts = build_junk_dimension(
        table("id int, flag string", [(1, None), (2, "a")]), "flag", "key", existing
    )
    assert_same_rows(dimension, [("z", 1), (None, 2), ("a", 3)])
    assert_same_rows(facts, [(1, 2), (2, 3)])


def test_allocate_assigns_rounding_remainder_to_last_line(table):
    cases = [(1, 100, 1), (2, 100, 0), (3, -100, 1)]
    headers = table(
        "id int, cost decimal(12,2)", [(key, Decimal(cost)) for key, cost, _ in cases]
    )
    lines = table(
        "id int, line int, weight int",
        [(key, n, weight) for key, _, weight in cases for n in range(3)],
    )
    shares = [Decimal("0.3333"), Decimal("0.3333"), Decimal("0.3334")]
    expected = [
        (key, n, weight, cost * share)
        for key, cost, weight in cases
        for n, share in enumerate(shares)
    ]
    assert_same_rows(allocate(headers, lines, "id", "cost", "weight", "line"), expected)


@given(
    st.lists(
        st.tuples(
            st.integers(1 - 10**12, 10**12 - 1),
            st.lists(st.none() | st.integers(-5, 2**31 - 1), min_size=1),
        ),
        min_size=20,
    )
)
def test_allocations_sum_to_header_amount(table, orders):
    headers = table(
        "id int, cost decimal(12,2)",
        [(n, Decimal(cents) / 100) for n, (cents, _) in enumerate(orders)],
    )
    lines = [
        (n, line, weight)
        for n, (_, weights) in enumerate(orders)
        for line, weight in enumerate(weights)
    ]
    allocated = allocate(
        headers,
        table("id int, line int, weight int", lines),
        "id",
        "cost",
        "weight",
        "line",
    )
    assert_same_rows(allocated.groupBy("id").sum("allocated_cost"), headers)


def test_periodic_snapshot_carries_balance_forward_on_inactive_days(table):
    monday, tuesday, wednesday = (date(2024, 1, day) for day in (1, 2, 3))
    movements = table(
        "item int, on date, units int", [(1, monday, 10), (1, wednesday, -4)]
    )
    daily = build_periodic_snapshot(
        movements,
        "item",
        "on",
        "day",
        monday,
        wednesday,
        {"stock": "units"},
        {"flow": "units"},
    )
    assert_same_rows(
        daily, [(1, monday, 10, 10), (1, tuesday, 0, 10), (1, wednesday, -4, 6)]
    )
    closing = olap.aggregate_semi_additive(
        daily, "item", "period_start", "week", "stock", {"closing": "last"}
    )
    assert_same_rows(closing, [(1, monday, 6)])
    assert_same_rows(
        build_periodic_snapshot(
            movements, "item", "on", "week", tuesday, wednesday, {"stock": "units"}
        ),
        closing,
    )


def test_subtotals_distinguish_grand_total_from_null_member(table):
    df = table("member string, value int", [("A", 1), (None, 2)])
    totals = olap.subtotals(df, [["member"], []], {"value": F.sum("value")})
    assert_same_rows(totals, [("A", 0, 1), (None, 0, 2), (None, 1, 3)])


def test_drill_across_avoids_join_fan_out(table):
    orders = table("id int, amount int", [(1, 100)])
    lines = table("id int, amount int", [(1, 30), (1, 50)])
    amount = Measure("sum", "amount")
    facts = [
        (Star(orders, {}), {"ordered": amount}),
        (Star(lines, {}), {"shipped": amount}),
    ]
    assert_same_rows(olap.drill_across(facts, "id"), [(1, 100, 80)])


def test_star_joins_only_referenced_dimensions(table):
    dimensions = {
        key: Dimension(table(f"id int, {key}_name string", [(1, key)]), "id")
        for key in ("a", "b")
    }
    star = Star(table("a int, b int", [(1, 1), (-1, 1)]), dimensions)
    assert get_physical_plan(star.select("a_name")).count("Join") == 1
    assert_same_rows(star.select("a_name"), [("a",), (None,)])
    with pytest.raises(ValueError, match="colour"):
        star.select("colour")


def test_period_comparison_and_moving_window_respect_missing_months(table):
    months = table(
        "key int, month date, value int",
        [(1, date(2024, 1, 1), 10), (1, date(2024, 3, 1), 30)],
    )
    compared = olap.compare_periods(months, "key", "month", "value", offset=1)
    moving_totals = olap.running_measure(
        compared, "key", "month", "value", "two_months", span=2
    )
    assert_same_rows(
        moving_totals.select("prior_value", "two_months"), [(None, 10), (None, 30)]
    )


def test_top_n_keeps_ties_only_on_request_and_limits_before_shuffle(table):
    scores = table(
        "team int, name string, score int",
        [(1, "a", 9), (1, "c", 5), (1, "b", 5), (1, "d", 1)],
    )
    without_ties, with_ties = (
        olap.top_n(scores, "team", "score", 2, "name", ties) for ties in (False, True)
    )
    assert "Partial" in get_physical_plan(
        with_ties
    ) and "WindowGroupLimit" in get_physical_plan(with_ties)
    assert_same_rows(
        without_ties.select("name", "rank", "place"), [("a", 1, 1), ("b", 2, 2)]
    )
    assert_same_rows(
        with_ties.select("name", "rank", "place"),
        [("a", 1, 1), ("b", 2, 2), ("c", 2, 3)],
    )


def test_top_n_numbers_large_tie_groups_across_slices(strained):
    scores = strained.range(50).selectExpr(
        "1 AS team", "id", "IF(id = 0, 9, 5) AS score"
    )
    with_ties = olap.top_n(scores, "team", "score", 3, "id", ties=True)
    assert "_slice" in get_physical_plan(with_ties)
    assert_same_rows(
        with_ties.select("id", "rank", "place"),
        [(n, min(n + 1, 2), n + 1) for n in range(50)],
    )


def test_refresh_aggregate_recomputes_deleted_min_max_and_drops_empty_groups(table):
    unchanged = [
        ("lost minimum", 5),
        ("lost minimum", 9),
        ("only nulls left", None),
        ("untouched", 2),
        (None, 1),
    ]
    deleted = [("lost minimum", 1), ("only nulls left", 4), ("emptied", 3), (None, 8)]
    inserted = [("new", 7), (None, 2)]
    old_df, new_df, inserts_df, deletes_df = (
        table("name string, value int", rows)
        for rows in (unchanged + deleted, unchanged + inserted, inserted, deleted)
    )
    result = refresh_aggregate(
        build_aggregate(old_df, "name", "value"),
        inserts_df,
        deletes_df,
        new_df,
        "name",
        "value",
    )
    assert_same_rows(result, build_aggregate(new_df, "name", "value"))


def test_rollup_aggregate_weights_average_by_row_count_and_rejects_distinct_counts(
    table,
):
    summary = build_aggregate(
        table("name int, value int", [(1, 10), (2, 20), (2, 30), (2, 40)]),
        "name",
        "value",
    )
    assert_same_rows(
        rollup_aggregate(summary, [], {"mean": Measure("avg", "value")}), [(25.0,)]
    )
    with pytest.raises(ValueError, match="cannot be rolled up"):
        rollup_aggregate(summary, [], {"values": Measure("count_distinct", "value")})


def test_null_violates_only_not_null_constraint(table):
    df = table("id int", [(None,), (None,), (1,), (1,), (-2,)])
    foreign_key = ForeignKey("id", table("id int", [(1,), (1,)]))
    rules = {
        "filled": NotNull("id"),
        "unique": Unique("id"),
        "known": foreign_key,
        "sign": Check("id > 0"),
    }
    summary, violations = check_constraints(df, rules)
    expected_counts = {"filled": 2, "unique": 2, "known": 1, "sign": 1}
    assert_same_rows(
        summary, [(rule, 5, count, False) for rule, count in expected_counts.items()]
    )
    assert_same_rows(
        violations,
        [*[(None, ["filled"]), (1, ["unique"])] * 2, (-2, ["known", "sign"])],
    )


def test_receivables_aging_ignores_duplicate_and_future_payments(spark, tmp_path):
    age_days = {1: 30, 2: 60, 3: 61, 4: 121, 5: 121}
    order_times = {
        n: datetime(2024, 12, 31) - timedelta(days=days) for n, days in age_days.items()
    }
    # These payments are synthetic test data.
    files = {
        "bank.csv": "1,1,2024-10-01 00:00:00,30.00,",
        "bank_again.csv": "1,1,2024-10-01 00:00:00,30.00,",
        "next_year.csv": "2,2,2025-01-01 00:00:00,100.00,",
        "gateway.jsonl": '{"payment_id": 3, "order_id": 5, "paid_at": "2024-10-01 00:00:00", "amount": 100}',
    }
    tables = {
        "order_headers": [
            dict(order_id=n, account_id=7, ordered_at=ts)
            for n, ts in order_times.items()
        ],
        "order_lines": [
            dict(order_id=n, line_no=1, amount=Decimal(100), booked_at=ts)
            for n, ts in order_times.items()
        ],
        "payment_files": [
            dict(file_name=name, line_no=1, body=body) for name, body in files.items()
        ],
    }
    expected = [(7, 4, Decimal(70), Decimal(100), Decimal(100), Decimal(100))]
    assert_same_rows(receivables_aging(spark, write_tables(tmp_path, tables)), expected)


def test_receivables_aging_respects_as_of_date_and_includes_freight(
    spark, tmp_path, caplog
):
    ordered_at = datetime(2024, 12, 20)
    tables = {
        "order_headers": [
            dict(order_id=1, account_id=7, ordered_at=ordered_at, freight=Decimal(5))
        ],
        "order_lines": [
            dict(
                order_id=1,
                line_no=1,
                amount=Decimal(100),
                booked_at=ordered_at,
                voided_at=datetime(2025, 1, 10),
            ),
            dict(
                order_id=1, line_no=2, amount=Decimal(7), booked_at=datetime(2025, 1, 5)
            ),
        ],
        # The malformed record is synthetic test data.
        "payment_files": [dict(file_name="bank.csv", line_no=1, body="1,1,cut off")],
    }
    assert_same_rows(
        receivables_aging(spark, write_tables(tmp_path, tables)), [(7, 1, 105, 0, 0, 0)]
    )
    assert "1 malformed payment" in caplog.text


def test_golden_record_prefers_valid_contact_over_newer_placeholder_or_malformed_value(
    spark, tmp_path
):
    # These contacts are synthetic test data.
    contacts = [(1, 1, "ann@firm.example", "+1 555 010 0001"), (1, 3, "n/a", "12")]
    contacts += [
        (account, 2, "none@unknown.example", "000-000-0000") for account in (1, 2, 3)
    ]
    extracts = [
        dict(
            account_id=account,
            source_system="crm",
            extract_date=date(2024, month, 28),
            email=email,
            phone=phone,
        )
        for account, month, email, phone in contacts
    ]
    golden = golden_account_records(
        spark, write_tables(tmp_path, {"account_extracts": extracts}), most_holders=2
    )
    expected = [
        (1, "ann@firm.example", "+1 555 010 0001"),
        (2, None, None),
        (3, None, None),
    ]
    assert_same_rows(golden.select("master_id", "email", "phone"), expected)


def test_bridge_weights_sum_to_one_for_extreme_double_values(table):
    rows = [
        (group, member, size)
        for group, size in enumerate([1e308, 5e-324])
        for member in "aaab"
    ]
    bridge = build_weighted_bridge(
        table("group int, member string, size double", rows), "group", "member", "size"
    )
    assert_same_rows(
        bridge, [(0, "a", 0.75), (0, "b", 0.25), (1, "a", 0.75), (1, "b", 0.25)]
    )


def test_assign_surrogate_keys_rejects_null_natural_key(table):
    with pytest.raises(DataQualityError, match="natural key"):
        assign_surrogate_keys(
            table("code string", [("a",), (None,)]), "code", "member_key"
        )
