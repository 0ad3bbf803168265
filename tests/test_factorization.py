import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from sparkrec.sources.models import FactorModel


def factors(model, side):
    f = model.userFactors if side == "user" else model.itemFactors
    return {r["id"]: np.array(r["features"], dtype=np.float64) for r in f.collect()}


def md5_bucket(text):
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) % 100


def test_model_round_trip_is_bit_exact(spark, tmp_path, data_root):
    users = spark.read.parquet(f"{data_root}/odd/user_vectors.parquet")
    items = spark.read.parquet(f"{data_root}/odd/track_vectors.parquet")
    path = FactorModel.from_vectors(users, items).save(str(tmp_path / "model"))
    FactorModel.from_vectors(users, items).save(path, overwrite=True)
    loaded = FactorModel.load(spark, path)
    want = {r["user_id"]: list(r["features"]) for r in users.collect()}
    got = {r["id"]: list(r["features"]) for r in loaded.factors("user").collect()}
    assert got == want
    with pytest.raises(Exception):
        FactorModel.from_vectors(users, items).save(path, overwrite=False)


def test_saved_model_is_detected(spark, tmp_path, data_root):
    users = spark.read.parquet(f"{data_root}/odd/user_vectors.parquet")
    items = spark.read.parquet(f"{data_root}/odd/track_vectors.parquet")
    path = str(tmp_path / "m")
    assert not FactorModel.exists(spark, path)
    FactorModel.from_vectors(users, items).save(path)
    assert FactorModel.exists(spark, path)


def test_a_stopped_save_leaves_the_previous_model(spark, tmp_path):
    def model(ids, value):
        rows = spark.createDataFrame([(i, [value]) for i in ids], "id string, features array<float>")
        return FactorModel.from_vectors(rows, rows, "id", "id")

    def users():
        return {r["id"]: r["features"][0] for r in FactorModel.load(spark, path).factors("user").collect()}

    path = model("ab", 1.0).save(str(tmp_path / "model"))
    stopped = model("bc", 2.0)
    stopped.item_dictionary = stopped.item_dictionary.withColumn("id", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        stopped.save(path, overwrite=True)
    assert users() == {"a": 1.0, "b": 1.0}
    model("bc", 3.0).save(path, overwrite=True)  # other ids: the dictionaries change too
    assert users() == {"b": 3.0, "c": 3.0}
