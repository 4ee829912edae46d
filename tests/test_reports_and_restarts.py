import glob
import os
import re

from tasteflow import schemas
from tasteflow.plans import queries
from tasteflow.streaming import ratings as streams


def test_reports_survive_later_writes(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    landed = queries.ingest_raw(spark, folder)
    cleaned = queries.build_clean(spark, folder)
    queries.ingest_raw(spark, folder)
    queries.build_clean(spark, folder)
    counts = {r.table_name: r.row_count for r in landed.collect()}
    assert counts["raw_ratings"] == spark.read.parquet(f"{folder}/ratings.parquet").count()
    assert {r.table_name: r.rows_before for r in cleaned.collect()}["clean_ratings"] == counts["raw_ratings"]


def test_clean_stream_restarts_after_a_stop_before_the_commit(spark, scratch_dir):
    rows = [(1, 10, 4.0, 1_500_000_000), (1, 10, 4.0, 1_500_000_000), (2, 11, 3.0, 1_500_000_100)]
    spark.createDataFrame(rows, schemas.RATINGS).write.parquet(f"{scratch_dir}/landing")

    def run():
        source = streams.ratings_stream(spark, f"{scratch_dir}/landing")
        streams.run_clean_stream(source, f"{scratch_dir}/clean", f"{scratch_dir}/progress").awaitTermination()

    run()
    for commit in glob.glob(f"{scratch_dir}/progress/commits/*") + glob.glob(f"{scratch_dir}/progress/commits/.*.crc"):
        os.remove(commit)
    run()
    assert streams.read_clean_stream_table(spark, f"{scratch_dir}/clean").count() == 2
