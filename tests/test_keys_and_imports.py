import importlib
import pkgutil
import subprocess
import sys

from strata.operators.relational import sequential_key
from strata.operators.stats import hash_split


def test_sequential_key_is_dense_and_ordered(spark):
    rows = [(v,) for v in [5, 3, None, 9, 3, 1, 7, None, 2, 8, 4, 6]]
    df = spark.createDataFrame(rows, "v int")
    out = sorted(sequential_key(df, ["v"], "k", num_partitions=3).collect(), key=lambda r: r.k)
    assert [r.k for r in out] == list(range(1, len(rows) + 1))
    values = [r.v for r in out]
    assert values[:2] == [None, None]
    assert values[2:] == sorted(v for v in values if v is not None)


def test_hash_split_is_repeatable_and_complete(spark, folder):
    from strata.sources.tables import read_table
    df = read_table(spark, folder, "taxi_trips")
    train, test = hash_split(df, ["lpep_pickup_datetime", "PULocationID", "DOLocationID"])
    again, _ = hash_split(df, ["lpep_pickup_datetime", "PULocationID", "DOLocationID"])
    assert train.count() + test.count() == df.count()
    assert train.exceptAll(again).count() == 0


def test_every_module_imports_without_a_session():
    import strata
    names = [m.name for m in pkgutil.walk_packages(strata.__path__, "strata.")]
    code = "import importlib\nfor n in %r:\n    importlib.import_module(n)\nprint('ok')" % names
    out = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=300)
    assert out.stdout.strip().endswith("ok"), out.stderr[-500:]
    assert importlib.import_module("strata.plans.taxi")
