"""Stage Parquet deliveries and handle schema drift."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from martwright.sources.parquet import compare_schemas
from martwright.storage.warehouse import Warehouse


class DeliveryStage:
    """Loads deliveries into a fixed-schema ``staged`` table and logs each one in the ``receipts`` audit table.

    Columns are matched by name. Narrower integers are widened, undeclared columns are ignored, and missing
    ``optional`` columns are filled with null. Any other schema difference rejects the whole delivery, since
    reading a dropped or renamed column as null would silently change the totals.
    """

    def __init__(
        self, warehouse: Warehouse, schema_ddl: str, optional: Collection[str] = ()
    ):
        self.spark = warehouse.spark
        self.declared = StructType.fromDDL(schema_ddl)
        self.optional = optional
        self.staged = warehouse.table("staged", "delivery_id", rebalance=False)
        self.receipts = warehouse.table("receipts", "delivery_id", rebalance=False)
        self.staged.declare(f"{schema_ddl}, delivery_id int")

    def stage(self, delivery_id: int, df: DataFrame) -> bool:
        """Stage one delivery, overwriting existing rows with the same id, and return whether it was accepted.

        A rejected delivery leaves the staged rows unchanged. Its receipt lists the rejection reasons.
        """
        drift = compare_schemas(df.schema, self.declared)
        delivery_id_col = lit(delivery_id).alias("delivery_id")
        is_accepted = drift.is_harmless(self.optional)
        if is_accepted:
            filled_df = df.withColumns(dict.fromkeys(drift.missing, lit(None)))
            cast_columns = [
                col(field.name).cast(field.dataType) for field in self.declared
            ]
            self.staged.replace(
                filled_df.select(*cast_columns, delivery_id_col), [delivery_id]
            )
        drift_summary = {
            f"{kind}_columns": ",".join(names) or None
            for kind, names in drift._asdict().items()
        }
        drift_columns = [
            lit(names).cast("string").alias(column)
            for column, names in drift_summary.items()
        ]
        receipt = df.agg(
            delivery_id_col,
            lit(is_accepted).alias("accepted"),
            *drift_columns,
            count("*").alias("received_rows"),
        )
        self.receipts.replace(receipt, [delivery_id])
        return is_accepted

    def stage_folders(self, delivery_paths: Mapping[int, str]) -> None:
        """Stage each Parquet directory under its delivery id, continuing past rejected deliveries."""
        for delivery_id, path in delivery_paths.items():
            self.stage(delivery_id, self.spark.read.parquet(path))

    def control_totals(self, *measures: str) -> DataFrame:
        """Return each receipt with its ``staged_rows`` count and ``staged_<measure>`` sums, computed from storage."""
        sums = [F.sum(name).alias(f"staged_{name}") for name in measures]
        totals = (
            self.staged.read()
            .groupBy("delivery_id")
            .agg(count("*").alias("staged_rows"), *sums)
        )
        return self.receipts.read().join(totals, "delivery_id", "left").fillna(0)
