"""Average precision over array columns.

AP divides by the number of distinct relevant items, not by the list length:
``[1, 2]`` against ``{1, 2, 3, 4}`` scores 0.5. An empty or null list scores 0.
Ranked lists are expected to hold distinct items.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def average_precision(predicted: Column, relevant: Column) -> Column:
    """AP of one ranked list against one relevant set, as a column expression."""
    pred = F.coalesce(predicted, F.array())
    truth = F.array_distinct(F.filter(F.coalesce(relevant, F.array()), lambda x: x.isNotNull()))
    hits = F.array_intersect(pred, truth)  # in ranked order, each once
    terms = F.transform(hits, lambda x, i: (i + 1).cast("double") / F.array_position(pred, x).cast("double"))
    total = F.aggregate(terms, F.lit(0.0).cast("double"), lambda acc, t: acc + t)
    return F.when(F.size(truth) > 0, total / F.size(truth).cast("double")).otherwise(F.lit(0.0))
