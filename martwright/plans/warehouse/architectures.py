"""Store the same order data in four schema designs to compare their costs."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, year

from martwright.functions.columns import union_all
from martwright.operators.dimensions import (
    derive_date_dimension,
    flatten_dimension,
    build_junk_dimension,
    keyed_dimension,
)
from martwright.operators.facts import build_transaction_fact
from martwright.operators.model import Dimension, Measure, Star
from martwright.operators.olap import star_query
from martwright.plans.facts.sales import LINE_GRAIN
from martwright.plans.job import job
from martwright.sources.tables import Sources
from martwright.storage.scratch import materialize
from martwright.storage.warehouse import Warehouse, run_concurrently

_LINE_MEASURES = ["quantity", "unit_price", "discount", "amount"]
_ORDER_ATTRIBUTES = ["account_id", "ordered_at", "channel"]
_CATEGORY_ATTRIBUTES = [
    "category_id",
    "category_name",
    "department_id",
    "department_name",
]


@dataclass(frozen=True)
class Design:
    """The tables of one schema design, fact table first. ``joins`` maps each foreign key to the table it references."""

    tables: dict[str, DataFrame]
    joins: dict[str, str]


class OrderSchemaDesigns:
    """Four schema designs for the active order lines and their order, product and branch attributes."""

    def __init__(self, sources: Sources):
        catalog = sources.read("product_catalog").select(
            "product_id", "product_name", "brand", *_CATEGORY_ATTRIBUTES
        )
        self.lines, self.orders, self.products, self.branches = run_concurrently(
            partial(
                materialize,
                sources.standing_lines("product_id", "booked_at", *_LINE_MEASURES),
            ),
            partial(
                materialize,
                sources.distinct("order_headers", "branch_id", *_ORDER_ATTRIBUTES),
            ),
            partial(keyed_dimension, catalog, "product_id", "product_key"),
            partial(
                keyed_dimension, sources.read("branches"), "branch_id", "branch_key"
            ),
        )

    def normalized(self) -> Design:
        """Build a normalized schema with one table per entity, joined on natural keys."""
        tables = {
            "order_line": self.lines,
            "order": self.orders,
            "product": self.products.rows.drop("product_key"),
            "branch": self.branches.rows.drop("branch_key"),
        }
        return Design(
            tables,
            {"order_id": "order", "product_id": "product", "branch_id": "branch"},
        )

    def star(self) -> Design:
        """Build a star schema: a fact table with surrogate keys to denormalized dimensions."""
        fact = build_transaction_fact(
            self.lines.join(self.orders, "order_id", "left"),
            grain=LINE_GRAIN,
            dimensions=[self.products, self.branches],
            dates={"date_key": "booked_at"},
            measures={
                name: name
                for name in ("booked_at", *_ORDER_ATTRIBUTES, *_LINE_MEASURES)
            },
        )
        dimensions = {
            "date": derive_date_dimension(self.lines, "booked_at"),
            "product": self.products.rows,
            "branch": self.branches.rows,
        }
        return Design(
            {"fact": fact, **dimensions}, {f"{name}_key": name for name in dimensions}
        )

    def snowflake(self) -> Design:
        """Build a snowflake schema by normalizing the star's upper dimension levels into separate tables."""
        star = self.star()
        tables = dict(star.tables)
        joins = dict(star.joins)
        for level, dimension, attributes in (
            ("category", "product", _CATEGORY_ATTRIBUTES),
            ("brand", "product", ["brand"]),
            ("territory", "branch", ["territory"]),
        ):
            tables[level], tables[dimension] = build_junk_dimension(
                tables[dimension], attributes, f"{level}_key"
            )
            joins[f"{level}_key"] = level
        return Design(tables, joins)

    def wide(self) -> Design:
        """Build a single denormalized table with all attributes on each order line."""
        normalized_design = self.normalized()
        dimensions = {
            column: Dimension(normalized_design.tables[name], column)
            for column, name in normalized_design.joins.items()
        }
        return Design({"order_line": flatten_dimension(self.lines, dimensions)}, {})


@job(
    """design string, territory string, brand string, booked_year int, line_count bigint, revenue decimal(38,2),
    stored_bytes bigint""",
    key="design, territory, brand, booked_year",
)
def compare_architectures(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the orders in normalized, snowflake, star and wide-table schemas, and run the same query on each.

    Returns each design's revenue by territory, brand and year, along with its storage size.
    """
    designs = OrderSchemaDesigns(Sources(spark, source_dir))
    store = Warehouse(spark, warehouse).area("architectures")
    layouts = (designs.normalized, designs.snowflake, designs.star, designs.wide)
    return union_all(
        run_concurrently(
            *(partial(_store_and_answer, layout, store) for layout in layouts)
        )
    )


def _store_and_answer(layout: Callable[[], Design], store: Warehouse) -> DataFrame:
    design = layout()
    area = store.area(layout.__name__)
    stored_tables = area.store_all(design.tables)
    fact = next(iter(stored_tables.values())).withColumn(
        "booked_year", year("booked_at")
    )
    star = Star(
        fact,
        {
            column: Dimension(stored_tables[name], column)
            for column, name in design.joins.items()
        },
    )
    measures = {"line_count": Measure("count"), "revenue": Measure("sum", "amount")}
    stored_bytes = sum(area.table(name).stored_bytes() for name in stored_tables)
    return star_query(
        star, ["territory", "brand", "booked_year"], measures
    ).withColumns({"design": lit(layout.__name__), "stored_bytes": lit(stored_bytes)})
