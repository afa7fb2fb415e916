"""Read source tables from a directory of Parquet extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.functions.calendar import TimestampLike
from martwright.operators.load import advance_marks, extract_increment
from martwright.operators.skew import deduplicate_for_join
from martwright.sources.parquet import read_parquet
from martwright.sources.schemas import SOURCE_TABLES
from martwright.storage.sizes import get_sized_session

# Optional partition column of a source table, holding the date of ``logged_at``.
LOGGED_DATE = "logged_date"


class Sources:
    """Reader for the source tables in ``folder``, each a file or directory named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def sized_for(self, *tables: str) -> "Sources":
        """Return these sources in a session tuned to keep tasks small regardless of the size of ``tables``."""
        return Sources(get_sized_session(*map(self.read, tables)), self.folder)

    def read(self, table: str) -> DataFrame:
        """Read all source rows, including duplicates."""
        return self.increment(table)

    def increment(
        self,
        table: str,
        after: TimestampLike | None = None,
        upto: TimestampLike | None = None,
    ) -> DataFrame:
        """Read rows logged in the watermark range ``(after, upto]``, pruning date partitions where available."""
        schema = StructType.fromDDL(SOURCE_TABLES[table].columns)
        df = read_parquet(self.spark, f"{self.folder}/{table}.parquet", schema)
        if after is not None or upto is not None:
            partition_column = LOGGED_DATE if LOGGED_DATE in df.columns else None
            df = extract_increment(df, "logged_at", after, upto, partition_column)
        return df if df.columns == schema.names else df.select(*schema.names)

    def next_mark(
        self, table: str, watermark: str, cutoff: TimestampLike | None = None
    ) -> str:
        """Return the latest ``logged_at`` after ``watermark`` and before ``cutoff``, or ``watermark`` if none."""
        return advance_marks(
            self.increment(table, watermark, cutoff), {"logged_at": watermark}, cutoff
        )["logged_at"]

    def distinct(self, table: str, *columns: str) -> DataFrame:
        """Return deduplicated rows. If ``columns`` are given, only those and the table's key are read and shuffled."""
        df = self.read(table)
        return (_select_with_key(df, table, columns) if columns else df).distinct()

    def standing_lines(self, *columns: str, by_order: bool = False) -> DataFrame:
        """Return deduplicated, non-voided order lines with their key and ``columns``.

        Set ``by_order`` if the lines are next joined or grouped by order; it can save a shuffle.
        """
        lines = self.standing_copies(*columns)
        return deduplicate_for_join(lines, "order_id") if by_order else lines.distinct()

    def standing_copies(self, *columns: str) -> DataFrame:
        """Return non-voided order lines like ``standing_lines``, but without deduplication."""
        return _select_with_key(
            self.read("order_lines").where("voided_at IS NULL"), "order_lines", columns
        )


def _select_with_key(df: DataFrame, table: str, columns: tuple[str, ...]) -> DataFrame:
    return df.select(*dict.fromkeys([*SOURCE_TABLES[table].key, *columns]))
