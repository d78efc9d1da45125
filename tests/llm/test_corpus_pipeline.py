"""The corpus preparation as a whole, on a small corpus with planted copies and benchmark texts."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_planted_documents_do_not_reach_the_mix(spark, scratch_dir):
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    items = spark.read.parquet(f"{tables}/benchmark.parquet")
    copies = docs.withColumn("doc_id", F.col("doc_id") + 1_000_000)
    leaked = items.select((F.monotonically_increasing_id() + 2_000_000).alias("doc_id"), "text")
    blank = spark.createDataFrame([(-3, None), (-2, ""), (-1, " \n")], "doc_id long, text string")
    planted = docs.unionByName(copies).unionByName(leaked.unionByName(blank), allowMissingColumns=True)
    planted.write.parquet(f"{scratch_dir}/documents.parquet")
    items.write.parquet(f"{scratch_dir}/benchmark.parquet")

    mixed = corpus_pipeline.run(spark, scratch_dir)
    assert set(docs.columns) <= set(mixed.columns)
    found = {row["doc_id"] for row in mixed.select("doc_id").distinct().collect()}
    originals = {row["doc_id"] for row in docs.select("doc_id").collect()}
    assert found and found <= originals
