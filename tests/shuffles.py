"""Read shuffle metrics from a query's executed plan."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

# Disable automatic broadcast joins so that small tables are planned like large ones.
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_final_plan(df: DataFrame) -> JavaObject:
    """Run the query and return its final physical plan after adaptive execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan()


def shuffled_rows(df: DataFrame, column: str) -> int:
    """Run the query and count the rows written by shuffles whose schema includes ``column``."""
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in _walk_plan(get_final_plan(df))
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames())
    )


def _walk_plan(node: JavaObject) -> Iterator[JavaObject]:
    yield node
    if node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    for i in range(node.children().size()):
        yield from _walk_plan(node.children().apply(i))
