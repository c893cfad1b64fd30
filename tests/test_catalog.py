from eventide.sources.catalog import register_external_table


def test_partitions_of_batch_tables_are_found(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = lambda first: spark.range(first, first + 3).selectExpr("id", "id % 2 AS part")
    rows(0).write.partitionBy("part").parquet(path)
    for expected in (3, 6):
        register_external_table(spark, "partitioned_batch_test", path, "id BIGINT, part BIGINT", ("part",))
        spark.sql("REFRESH TABLE partitioned_batch_test")
        assert spark.table("partitioned_batch_test").count() == expected
        rows(10).selectExpr("id", "5 AS part").write.partitionBy("part").mode("append").parquet(path)
