"""Replay stored tables through a streaming job, as in a backfill."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cabcompass.files import Folder
from cabcompass.scratch import create_scratch_dir
from cabcompass.sources.tables import repartition_small_input, table_path
from cabcompass.streaming.job import StreamJob

NUM_DELIVERIES = 3


def replay(
    job: StreamJob, data_dir: str, num_deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Replay the job's input tables in `num_deliveries` increments and return the job's result.

    Rows are assigned to deliveries round-robin, regardless of event time. The job starts and stops
    once per delivery, as it would under a scheduler.
    """
    spark = job.spark
    folder = Folder(spark, create_scratch_dir(spark, "replay"))
    for table, schema in job.inputs.items():
        path = table_path(data_dir, table)
        df = spark.read.schema(schema).parquet(path)
        assigned_df = df.withColumn(
            "delivery", col("_metadata.row_index") % num_deliveries
        )
        repartition_small_input(assigned_df, path).write.partitionBy(
            "delivery"
        ).parquet(f"{folder.uri}/waiting/{table}")
        (folder / table).create()

    for delivery in range(num_deliveries):
        for table in job.inputs:
            partition_dir = folder / f"waiting/{table}/delivery={delivery}"
            if partition_dir.exists():
                partition_dir.move_to(folder / f"{table}/{delivery}")
        input_paths = [(folder / table).uri for table in job.inputs]
        job.catch_up(
            *input_paths, state_partitions=spark.sparkContext.defaultParallelism
        )
    return job.result()
