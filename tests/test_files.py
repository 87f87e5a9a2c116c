import os

from pyspark.sql import functions as F

from strata.operators import stats
from strata.sources.files import convert, load_directory, read_blobs, write_csv, write_parquet
from strata.sources.tables import read_table


def test_blobs_with_labels(spark, tmp_path):
    for label, names in {"cats": ["a.bin", "b.bin"], "dogs": ["c.bin"]}.items():
        os.makedirs(tmp_path / label)
        for n in names:
            (tmp_path / label / n).write_bytes(b"\x00\x01" + n.encode())
    df = read_blobs(spark, str(tmp_path))
    counts = {r.label: r["count"] for r in df.groupBy("label").count().collect()}
    assert counts == {"cats": 2, "dogs": 1}
    assert all(r.length == len(r.content) for r in df.collect())


def test_directory_and_convert(spark, folder, tmp_path):
    for name in ("businesses", "dealer_sales"):
        write_csv(read_table(spark, folder, name), str(tmp_path / "csv" / f"{name}.csv"))
    tables = load_directory(spark, str(tmp_path / "csv"))
    assert set(tables) == {"businesses", "dealer_sales"}
    assert tables["businesses"].count() == read_table(spark, folder, "businesses").count()
    out = convert(spark, str(tmp_path / "csv" / "dealer_sales.csv"), str(tmp_path / "pq"),
                  "sale_id bigint, purchase_date date, dealer_origin string, motorcycle_name string, "
                  "motorcycle_group string, price double, qty int, total double")
    src = read_table(spark, folder, "dealer_sales")
    assert out.exceptAll(src).count() == 0 and src.exceptAll(out).count() == 0


def test_partitioned_clustered_write(spark, folder, tmp_path):
    df = read_table(spark, folder, "ratings").withColumn("day", F.to_date("rating_time"))
    path = str(tmp_path / "by_day")
    write_parquet(df, path, partition_by=["day"], cluster_by=["user_id"], max_records_per_file=50)
    back = spark.read.parquet(path)
    assert back.count() == df.count()
    assert back.filter("day = DATE '2024-03-15'").count() == df.filter("day = DATE '2024-03-15'").count()


def test_box_stats_whiskers_inside_fences(spark, folder):
    df = read_table(spark, folder, "taxi_trips")
    row = stats.box_stats(df, "trip_distance").first()
    assert row.lower_fence <= row.whisker_low <= row.whisker_high <= row.upper_fence
