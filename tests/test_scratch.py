from pyspark.sql import functions as F

from lakeward.workspace import Scratch


def shuffle_files(spark):
    found = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {found.apply(k).getName() for k in range(found.size()) if found.apply(k).getName().startswith("shuffle_")}


def test_shuffle_files_go_with_the_step(spark):
    before, scratch = shuffle_files(spark), Scratch(spark, "scratch-test")
    counted = scratch.write("counted", spark.range(1000).groupBy((F.col("id") % 7).alias("k")).agg(F.count("*").alias("n")))
    assert not shuffle_files(spark) - before
    assert sorted(r.n for r in counted.collect()) == [142] + [143] * 6
    scratch.clear()
