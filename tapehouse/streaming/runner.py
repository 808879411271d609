"""Run a streaming job on a live input directory, or replay an archived feed through it."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from tapehouse.runtime import ensure_min_parallelism, new_scratch_path
from tapehouse.schemas import TableSpec
from tapehouse.settings import DEFAULTS, Settings
from tapehouse.sources.filesystem import FileSystem
from tapehouse.sources.warehouse import Warehouse

REPLAY_BATCHES = 3
# Only a few tasks write each slice, so use small row groups to let all tasks read it in parallel.
REPLAY_ROW_GROUP_BYTES = 4 * 2**20


def read_parquet_stream(
    spark: SparkSession, source_dir: str, spec: TableSpec, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from `source_dir`, oldest first, with at most `max_files` per trigger."""
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(spec.ddl).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(source_dir)


@dataclass(frozen=True)
class StreamJob:
    """A job that merges micro-batches of `feed` into a warehouse. The `arrival` column increases in arrival order."""

    name: str
    feed: TableSpec
    arrival: str
    merge: Callable[[Warehouse, DataFrame, Settings], object]

    def start(
        self,
        warehouse: Warehouse,
        stream_df: DataFrame,
        get_settings: Callable[[], Settings],
        trigger_interval: str | None = None,
        checkpoint: str | None = None,
    ) -> StreamingQuery:
        """Start the query, resuming from `checkpoint`, which is stored in the warehouse by default.

        The query polls at `trigger_interval`, such as '1 minute'. Without one, it processes the available data
        and stops. `get_settings` is called for each batch so that a long-running job picks up date changes.
        """

        def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
            self.merge(warehouse, batch_df, get_settings())

        writer = stream_df.writeStream.foreachBatch(merge_batch)
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.start(
            checkpointLocation=checkpoint or f"{warehouse.root}/_streams/{self.name}"
        )

    def replay(
        self,
        warehouse: Warehouse,
        archive_df: DataFrame,
        num_batches: int = REPLAY_BATCHES,
        settings: Settings = DEFAULTS,
    ) -> int:
        """Backfill by streaming archived rows in arrival order. Return the number of batches processed.

        The archive is split into consecutive slices. Once all of a slice's files are in place, the job is
        restarted from a checkpoint dedicated to this replay.
        """
        spark = warehouse.spark
        replay_dir = new_scratch_path(spark, f"replay-{self.name}")
        staging_dir = f"{replay_dir}/waiting"
        source_dir = f"{replay_dir}/inbox"
        writer = ensure_min_parallelism(
            self._sliced(archive_df, num_batches)
        ).write.option("parquet.block.size", REPLAY_ROW_GROUP_BYTES)
        writer.parquet(staging_dir, partitionBy="slice")
        fs = FileSystem(spark, replay_dir)
        fs.make_folder(source_dir)
        stream_df = read_parquet_stream(spark, source_dir, self.feed)
        nonempty_slices = [
            slice_id
            for slice_id in range(num_batches)
            if fs.exists(f"{staging_dir}/slice={slice_id}")
        ]
        for slice_id in nonempty_slices:
            fs.move(f"{staging_dir}/slice={slice_id}", f"{source_dir}/{slice_id}")
            self.start(
                warehouse,
                stream_df,
                lambda: settings,
                checkpoint=f"{replay_dir}/checkpoint",
            ).awaitTermination()
        return len(nonempty_slices)

    def _sliced(self, archive_df: DataFrame, num_batches: int) -> DataFrame:
        """Add a zero-based `slice` column by approximate arrival quantile. Rows that arrived together share a slice."""
        arrival = col(self.arrival)
        quantiles = [i / num_batches for i in range(1, num_batches + 1)]
        upper_bounds = (
            archive_df.agg(percentile_approx(arrival, quantiles, 100)).first()[0] or []
        )
        return archive_df.withColumn(
            "slice",
            sum(((arrival > bound).cast("int") for bound in upper_bounds[:-1]), lit(0)),
        )
