"""Our operators against Spark's own implementations of the same ideas."""

import numpy as np
import pytest
from pyspark.mllib.evaluation import RankingMetrics
from sparkrec.plans import retrieval


def test_map_matches_ranking_metrics(spark, data_root):
    base = f"{data_root}/sf0.01"
    pairs = retrieval.prediction_label_pairs(spark, base, k=500).collect()
    metrics = RankingMetrics(spark.sparkContext.parallelize([(list(p["predicted"]), list(p["truth"])) for p in pairs]))
    ours = retrieval.mean_average_precision(spark, base).first()
    assert ours["users"] == len(pairs)
    assert ours["map"] == pytest.approx(metrics.meanAveragePrecision, abs=1e-9)
