"""Explicit schemas for the source tables. No job relies on schema inference."""

from dataclasses import dataclass


@dataclass(frozen=True)
class SourceTable:
    """A source table definition. ``columns`` is a DDL string, and rows with the same ``key`` are duplicates."""

    columns: str
    key: tuple[str, ...] = ()


SOURCE_TABLES = {
    "account_log": SourceTable(
        """seq bigint, account_id bigint, op string, effective_at timestamp_ntz, logged_at timestamp_ntz,
        account_name string, segment string, city string, credit_limit decimal(12,2)""",
        key=("seq",),
    ),
    "account_extracts": SourceTable(
        """account_id bigint, source_system string, extract_date date, account_name string, email string,
        phone string, segment string, city string, credit_limit string, opened_on string, extra string""",
        key=("account_id", "source_system", "extract_date"),
    ),
    "account_owners": SourceTable(
        "account_id bigint, parent_id bigint, stake decimal(5,4)", key=("account_id",)
    ),
    "product_catalog": SourceTable(
        """product_id bigint, product_name string, brand string, category_id bigint, category_name string,
        department_id bigint, department_name string, listed_on date, tags array<string>,
        packing struct<unit: string, weight_g: int>, description string""",
        key=("product_id",),
    ),
    "product_prices": SourceTable(
        """price_id bigint, product_id bigint, price_kind string, valid_from date, valid_to date,
        price decimal(12,2)""",
        key=("price_id",),
    ),
    "order_headers": SourceTable(
        """order_id bigint, account_id bigint, ship_account_id bigint, branch_id bigint,
        ordered_at timestamp_ntz, logged_at timestamp_ntz, due_date date, channel string, pay_method string,
        is_rush boolean, currency string, freight decimal(12,2), note string""",
        key=("order_id",),
    ),
    "order_lines": SourceTable(
        """order_id bigint, line_no int, product_id bigint, quantity int, unit_price decimal(12,2),
        discount decimal(4,2), amount decimal(14,2), booked_at timestamp_ntz, logged_at timestamp_ntz,
        voided_at timestamp_ntz""",
        key=("order_id", "line_no"),
    ),
    "order_milestones": SourceTable(
        """event_id bigint, order_id bigint, milestone string, occurred_at timestamp_ntz,
        logged_at timestamp_ntz, carrier string""",
        key=("event_id",),
    ),
    "stock_moves": SourceTable(
        """move_id bigint, branch_id bigint, product_id bigint, reason string, quantity int,
        moved_at timestamp_ntz, logged_at timestamp_ntz""",
        key=("move_id",),
    ),
    "payment_files": SourceTable(
        "file_name string, line_no int, body string", key=("file_name", "line_no")
    ),
    "branches": SourceTable(
        "branch_id bigint, branch_name string, district string, territory string",
        key=("branch_id",),
    ),
    "fx_rates": SourceTable(
        "currency string, rate_date date, rate decimal(12,6)",
        key=("currency", "rate_date"),
    ),
    "region": SourceTable("r_regionkey int, r_name string", key=("r_regionkey",)),
    "nation": SourceTable(
        "n_nationkey int, n_name string, n_regionkey int", key=("n_nationkey",)
    ),
    "customer": SourceTable(
        "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
        key=("c_custkey",),
    ),
    "orders": SourceTable(
        """o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
        key=("o_orderkey",),
    ),
    "lineitem": SourceTable(
        """l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string,
        l_shipdate timestamp_ntz"""
    ),
    "events": SourceTable(
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"
    ),
    "catalog_extracts": SourceTable(
        """product_id bigint, extract_date date, product_name string, brand string, category_id bigint,
        department_id bigint""",
        key=("product_id", "extract_date"),
    ),
}
