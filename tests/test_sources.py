"""Tests for schema validation of Parquet sources and deliveries, and partition pruning in incremental reads."""

import pytest

from martwright.errors import DataQualityError
from martwright.operators.workload import measure_query
from martwright.plans.loading.deliveries import DeliveryStage
from martwright.sources.tables import Sources
from martwright.storage.warehouse import Warehouse
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    "drifted", ["voided_at AS cancelled_at", "CAST(voided_at AS string) AS voided_at"]
)
def test_rejects_source_with_missing_or_mistyped_column(
    spark, small_sources, tmp_path, drifted
):
    lines = Sources(spark, small_sources).read("order_lines")
    lines.selectExpr(*lines.columns[:-1], drifted).write.parquet(
        str(tmp_path / "order_lines.parquet")
    )
    with pytest.raises(DataQualityError, match="voided_at"):
        Sources(spark, str(tmp_path)).read("order_lines")


def test_incremental_read_prunes_date_partitions(spark, small_sources, tmp_path):
    moves = Sources(spark, small_sources).increment(
        "stock_moves", "2023-01-01", "2023-04-01"
    )
    moves_with_date = moves.selectExpr("*", "date(logged_at) AS logged_date")
    moves_with_date.write.partitionBy("logged_date").parquet(
        str(tmp_path / "stock_moves.parquet")
    )
    watermarks = ("2023-02-01 12:00:00", "2023-02-20 12:00:00")
    increment = Sources(spark, str(tmp_path)).increment("stock_moves", *watermarks)
    moves_in_range = moves_with_date.where(
        "logged_date BETWEEN '2023-02-01' AND '2023-02-20'"
    )
    assert measure_query(increment).rows_read == moves_in_range.count()
    assert_same_rows(
        increment, Sources(spark, small_sources).increment("stock_moves", *watermarks)
    )


def test_staging_accepts_only_compatible_schema_drift(spark, table, tmp_path):
    stage = DeliveryStage(
        Warehouse(spark, str(tmp_path)),
        "id bigint, units int, note string",
        optional=["note"],
    )
    deliveries = [
        (1, table("id bigint, units int, note string", [(1, 99, "replaced")])),
        (
            1,
            table(
                "colour string, units tinyint, id int", [("red", 2, 1), ("red", 3, 2)]
            ),
        ),
        (2, table("id string, units bigint, note string", [("3", 4, None)])),
        (3, table("id bigint, pieces int, note string", [(4, 5, None)])),
    ]
    assert [stage.stage(*delivery) for delivery in deliveries] == [
        True,
        True,
        False,
        False,
    ]
    assert_same_rows(stage.staged.read(), [(1, 2, None, 1), (2, 3, None, 1)])
    assert_same_rows(
        stage.control_totals("units"),
        [
            (1, True, "note", "colour", None, 2, 2, 5),
            (2, False, None, None, "id,units", 1, 0, 0),
            (3, False, "units", "pieces", None, 1, 0, 0),
        ],
    )
