"""Write a stream to the warehouse in micro-batches with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stallhouse.functions.numbers import total
from stallhouse.storage.audit import JobRun, logged_run
from stallhouse.storage.warehouse import Commit, Warehouse


def start_micro_batch_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[Commit, JobRun, DataFrame], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream with trigger interval `every`, such as "5 minutes", or `availableNow` if unset.

    Each batch ID is committed atomically with the batch's writes. Spark replays an interrupted
    micro-batch on restart, and the stored ID shows whether it was already committed. The checkpoint
    is stored in the warehouse folder, so the two are always backed up and restored together.
    """
    marker_key = f"stream:{name}"

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        with logged_run(warehouse, name) as run, warehouse.commit() as commit:
            if batch_id > commit.markers.get(marker_key, -1):
                process_batch(commit, run, batch_df)
                commit.markers[marker_key] = batch_id
            else:
                # Stateful operators only commit their state if their output is consumed.
                batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch_once)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/streams/{name}")
        .trigger(**trigger)
        .start()
    )


def add_to_totals(
    commit: Commit,
    table: str,
    deltas: DataFrame,
    group_cols: Sequence[str],
    count_col: str,
) -> None:
    """Add signed deltas to an aggregate table and drop groups whose `count_col` falls to 0."""
    sum_exprs = [
        (total(name) if dtype.startswith("decimal") else F.sum(name)).alias(name)
        for name, dtype in deltas.dtypes
        if name not in group_cols
    ]
    if table in commit:
        deltas = deltas.unionByName(commit[table])
    commit.replace(
        table, deltas.groupBy(*group_cols).agg(*sum_exprs).filter(f"{count_col} > 0")
    )
