from pyspark.sql import functions as F

from evenkeel.execution import salted_join


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(0, 8000, 1, 40).select(
        F.when(F.col("id") >= 10, 7).otherwise(F.col("id")).alias("key")
    )
    lookup_df = (
        spark.range(5, 9).selectExpr("id AS key", "10 * id AS value").hint("merge")
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        joined_pdf = (
            salted_join(skewed_df, lookup_df, "key")
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(joined_pdf) == 8000 and joined_pdf.value.value_counts().to_dict() == {
        70: 7991,
        50: 1,
        60: 1,
        80: 1,
    }
    assert joined_pdf.task.value_counts().max() < 3000
