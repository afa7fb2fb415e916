"""Query cost measurement based on the metrics of Spark's executed plan."""

import time
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from martwright.functions.sketches import checksum

# For each plan node type, the Spark metrics to collect and the QueryCost fields they are summed into.
_METRICS_BY_NODE = {
    "FileSourceScanExec": {"filesSize": "bytes_read", "numOutputRows": "rows_read"},
    "ShuffleExchangeExec": {"shuffleBytesWritten": "bytes_shuffled"},
    "BroadcastExchangeExec": {"dataSize": "bytes_broadcast"},
}


class QueryCost(NamedTuple):
    """Execution metrics for a query.

    ``bytes_read`` is the size of the files left after pruning; ``rows_read`` reflects data skipping within them.
    """

    seconds: float
    bytes_read: int
    rows_read: int
    bytes_shuffled: int
    bytes_broadcast: int
    result_rows: int
    checksum: int


def measure_query(df: DataFrame) -> QueryCost:
    """Fully evaluate ``df`` and return its cost, with an order-independent checksum for comparing results."""
    digest = df.agg(count("*"), checksum(df.columns))
    start_time = time.perf_counter()
    result_rows, result_checksum = digest.collect()[0]
    seconds = time.perf_counter() - start_time

    totals = Counter(
        {
            field: 0
            for metrics in _METRICS_BY_NODE.values()
            for field in metrics.values()
        }
    )
    for node_type, node in _walk_plan(digest._jdf.queryExecution().executedPlan()):
        for metric, field in _METRICS_BY_NODE.get(node_type, {}).items():
            totals[field] += node.metrics().apply(metric).value()
    return QueryCost(
        seconds=seconds,
        result_rows=result_rows,
        checksum=int(result_checksum),
        **totals
    )


def _walk_plan(node) -> Iterator[tuple[str, object]]:
    """Yield ``(class name, node)`` for each node of an executed plan, including those in adaptive query stages."""
    node_type = node.getClass().getSimpleName()
    yield node_type, node
    if node_type == "AdaptiveSparkPlanExec":
        yield from _walk_plan(node.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from _walk_plan(node.plan())
    else:
        children = node.children()
        for index in range(children.size()):
            yield from _walk_plan(children.apply(index))
