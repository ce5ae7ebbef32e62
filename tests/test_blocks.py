from pyspark.sql.functions import col, spark_partition_id

from spokehouse.operators.blocks import solve_blocks


def test_small_blocks_use_one_task_per_core_regardless_of_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2000)
    num_cores = session.sparkContext.defaultParallelism
    blocks_df = session.range(5 * num_cores).select(
        col("id").cast("int").alias("block")
    )
    result_df = solve_blocks(
        blocks_df, lambda block: block, blocks_df.schema, 5 * num_cores
    )
    rows = result_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row.block for row in rows) == list(range(5 * num_cores))
    assert len({row.task for row in rows}) == num_cores
