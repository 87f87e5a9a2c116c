import os

from pyspark.sql import functions as F

from strata.plans import customers
from strata.sources.tables import read_table
from strata.streaming import jobs


def test_cdc_sink_resumes_without_loss_or_duplicates(spark, folder, tmp_path):
    src = read_table(spark, folder, "customer_cdc")
    feed = str(tmp_path / "feed")
    table_dir = os.path.join(feed, "customer_cdc.parquet")
    parts = src.withColumn("_part", F.pmod(F.xxhash64("lsn"), F.lit(4)))
    for i in range(2):
        parts.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(table_dir)
    root = str(tmp_path / "sink")
    first = jobs.cdc_stream_sink(spark, feed, root=root)
    n_first = first.count()
    for i in range(2, 4):
        parts.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(table_dir)
    # Envelopes already delivered arrive again in a later file.
    src.limit(20).coalesce(1).write.mode("append").parquet(table_dir)
    final = jobs.cdc_stream_sink(spark, feed, root=root)
    want = customers.unwrap_cdc(src)
    cols = want.columns
    assert final.select(*cols).exceptAll(want).count() == 0
    assert want.exceptAll(final.select(*cols)).count() == 0
    assert final.groupBy("lsn").count().filter("count > 1").count() == 0
    assert final.select("ingest_batch").distinct().count() > 1
    assert 0 < n_first < final.count()


def test_archive_stream_rolls_files(spark, folder, tmp_path):
    import glob

    root = str(tmp_path / "arch")
    back = jobs.archive_stream(spark, folder, per_file=10, root=root)
    src = read_table(spark, folder, "customer_cdc")
    assert back.count() == src.count()
    files = glob.glob(os.path.join(root, "files", "topic=*", "topic_partition=*", "*.json"))
    assert files
    for f in files:
        with open(f) as fh:
            assert sum(1 for _ in fh) <= 10


def test_changelog_stream_equals_batch_and_ignores_late_events(spark, folder, tmp_path):
    feed = str(tmp_path / "feed")
    table_dir = os.path.join(feed, "customer_cdc.parquet")
    src = read_table(spark, folder, "customer_cdc")
    parts = src.withColumn("_part", F.pmod(F.xxhash64("lsn"), F.lit(3)))
    for i in range(3):
        parts.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(table_dir)
    root = str(tmp_path / "state")
    live = jobs.changelog_table_stream(spark, feed, root=root)
    want = customers.changelog_table(spark, folder)
    assert live.exceptAll(want).count() == 0 and want.exceptAll(live).count() == 0
    # A made-up late event: an older lsn for a present customer must not replace the newer image.
    late = src.filter("op <> 'd' AND after IS NOT NULL").orderBy("lsn").limit(1).withColumn("lsn", F.lit(-1).cast("long"))
    late.write.mode("append").parquet(table_dir)
    again = jobs.changelog_table_stream(spark, feed, root=root)
    assert again.exceptAll(want).count() == 0 and want.exceptAll(again).count() == 0


def test_json_messages_round_trip(spark, folder):
    df = read_table(spark, folder, "ratings")
    msgs = jobs.encode_json(df, ["rating_id"])
    back = jobs.decode_json(msgs, "rating_id bigint, user_id bigint, stars int, rating_time timestamp_ntz, "
                                  "channel string, message string")
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
