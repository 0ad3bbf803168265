"""Physical-plan checks: the jobs scale out instead of funnelling data."""

import contextlib
import io

import pytest

from sparkrec.plans import catalog, retrieval


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_python_only_in_the_block_scorer(spark, data_root):
    text = plan_text(retrieval.exact_top_k(spark, f"{data_root}/sf0.01"))
    assert "MapInArrow" in text and "ArrowEvalPython" not in text
