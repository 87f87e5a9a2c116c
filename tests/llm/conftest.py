"""Helpers for tests on small tables that they build themselves."""


def table_folder(spark, root, **tables) -> str:
    """Write ``name=(rows, schema)`` tables as Parquet and return their folder."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return str(root)
