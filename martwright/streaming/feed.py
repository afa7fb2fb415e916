"""File streams over landing directories, with support for backfilling from source tables."""

import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from martwright.functions.columns import ColumnNames, as_list, union_all
from martwright.operators.load import INITIAL_WATERMARK
from martwright.settings import STREAM_BATCH_BYTES
from martwright.sources.schemas import SOURCE_TABLES
from martwright.sources.tables import Sources
from martwright.storage.files import Folder
from martwright.storage.scratch import scratch_scope
from martwright.storage.warehouse import Warehouse, run_concurrently

Sink = Callable[[DataFrame], None]

SOURCE_TABLE = "source_table"

# Log timestamps at which a backfill is split into increments.
BACKFILL_CUTOFFS = ("2023-01-01", "2024-01-01")

_CUTOFF_PREFIX = "upto-"


class Feed:
    """A single stream of the Parquet files arriving in ``landing/<table>`` under ``store``.

    Multiple tables are each read with their own schema and unioned, with a ``source_table`` column
    identifying each row's source. ``transform`` is applied to the stream before it reaches the sink.
    """

    def __init__(
        self,
        store: Warehouse,
        tables: ColumnNames,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.store = store
        self.tables = as_list(tables)
        self.transform = transform

    def deliver(self, table: str, df: DataFrame, name: str | None = None) -> None:
        """Atomically publish ``df`` as a landing subdirectory. Skip the write if ``name`` already exists."""
        landing_dir = Folder(self.store.spark, self._landing(table))
        name = name or uuid.uuid4().hex
        if not landing_dir.has(name):
            staging_path = self.store.unused_folder("outgoing")
            df.write.parquet(staging_path)
            landing_dir.take_in(staging_path, name)

    def drain(self, sink: Sink) -> None:
        """Send all new data since the last checkpoint to ``sink`` in size-limited micro-batches, then stop.

        An unfinished batch is replayed after a failure, so the sink must be idempotent.
        Scratch tables are released at the end of each batch.
        """

        def process_batch(batch_df: DataFrame, _: int) -> None:
            with scratch_scope():
                sink(batch_df)

        writer = (
            self._stream().writeStream.outputMode("update").foreachBatch(process_batch)
        )
        query = (
            writer.option("checkpointLocation", self.store.folder("progress"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def backfill(self, sources: Sources, sink: Sink, cutoffs: Sequence[str]) -> None:
        """Replay the source tables in log order, split at ``cutoffs``, restarting the stream for each increment.

        Rows delivered by an earlier backfill are skipped.
        """
        for cutoff in [*cutoffs, None]:
            run_concurrently(
                *(
                    partial(self._deliver_before, sources, table, cutoff)
                    for table in self.tables
                )
            )
            self.drain(sink)

    def _deliver_before(self, sources: Sources, table: str, cutoff: str | None) -> None:
        """Deliver the next increment, named after its high-water mark so the landing directory tracks progress."""
        delivered = [
            name
            for name in Folder(self.store.spark, self._landing(table)).names()
            if name.startswith(_CUTOFF_PREFIX)
        ]
        start_ts = (
            delivered[-1]
            .removeprefix(_CUTOFF_PREFIX)
            .replace("T", " ")
            .replace("_", ":")
            if delivered
            else INITIAL_WATERMARK
        )
        end_ts = sources.next_mark(table, start_ts, cutoff)
        self.deliver(
            table,
            sources.increment(table, start_ts, end_ts),
            _CUTOFF_PREFIX + end_ts.replace(" ", "T").replace(":", "_"),
        )

    def _stream(self) -> DataFrame:
        spark, streams = self.store.spark, []
        options = {
            "recursiveFileLookup": True,
            "maxBytesPerTrigger": STREAM_BATCH_BYTES.of(spark),
        }
        for table in self.tables:
            reader = spark.readStream.schema(SOURCE_TABLES[table].columns).options(
                **options
            )
            df = reader.parquet(self._landing(table))
            streams.append(
                df.withColumn(SOURCE_TABLE, lit(table)) if len(self.tables) > 1 else df
            )
        return (
            self.transform(union_all(streams)) if self.transform else union_all(streams)
        )

    def _landing(self, table: str) -> str:
        return self.store.folder(f"landing/{table}")
