import pytest

from strata.functions.dates import date_spine, recent_partitions
from strata.operators.relational import any_value, enforce_types, poll_incrementing
from strata.plans import customers
from strata.sources.formats import load_seed, read_format, write_format
from strata.sources.tables import read_table


def test_seed_load_casts_types(spark, tmp_path):
    path = str(tmp_path / "seed.csv")
    # Made-up seed rows, with a byte-order mark, 'null' and empty cells.
    with open(path, "w", encoding="utf-8") as f:
        f.write("﻿id,amount,day,at,flag,name\n1,2.5,2020-01-01,2020-01-01 10:00:00,TRUE,a\n"
                "2,null,2020-01-02,2020-01-02 11:00:00.5,false,\n")
    df = load_seed(spark, path)
    types = dict(df.dtypes)
    assert types == {"id": "bigint", "amount": "double", "day": "date", "at": "timestamp_ntz",
                     "flag": "boolean", "name": "string"}
    rows = df.orderBy("id").collect()
    assert rows[1].amount is None and rows[1].name is None and rows[0].flag is True


def test_format_pass_through(spark, folder, tmp_path):
    df = read_table(spark, folder, "businesses")
    write_format(df, "orc", str(tmp_path / "b"), mode="overwrite")
    back = read_format(spark, "orc", str(tmp_path / "b"))
    assert back.exceptAll(df).count() == 0


def test_enforce_types_and_poll(spark):
    df = spark.createDataFrame([(1, '{"k": "7", "tags": ["a"], "x": 1}'), (2, '{"tags": []}'), (3, '{"k": "z"}')],
                               "id int, doc string")
    out = enforce_types(df, "doc", {"k": "int", "tags": "array<string>"}, list_key="tags").collect()
    assert [(r.id, r.k) for r in out] == [(1, 7)]
    assert poll_incrementing(df, "id", 1).count() == 2
    assert df.agg(any_value("id").alias("v")).first().v == 1


def test_spine_and_recent_partitions(spark):
    assert date_spine(spark, "2020-01-30", "2020-02-02").count() == 4
    with pytest.raises(ValueError):
        date_spine(spark, "2020-02-02", "2020-01-30")
    got = {(r.year, r.month) for r in recent_partitions(spark, "2024-03-10", 30).collect()}
    assert got == {(2024, 2), (2024, 3)}


def test_annotate_and_route(spark, folder):
    flat = customers.cdc_unwrap(spark, folder)
    out = customers.route_topic(customers.annotate(flat, {"source_system": "shop"}), r"^shopdb\.public\.", "cdc.")
    row = out.first()
    assert row.source_system == "shop" and row.source_topic.startswith("cdc.") and row.record_time == row.event_ts
