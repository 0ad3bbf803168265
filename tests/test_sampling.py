import math
from sparkrec.plans import prepare


def test_union_keeps_both_parts(spark, data_root):
    base = f"{data_root}/odd"
    a = prepare.keep_holdout_users(spark, base).count()
    b = prepare.sample_rows(spark, base).count()
    assert prepare.union_samples(spark, base).count() == a + b
