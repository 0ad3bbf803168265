"""Measures of the quality rules against a plain version, on texts made up for the test."""

import random
import re

from sparkrec.llm import rules

SPACE = r"[\x20\x09-\x0D]+"


def plainly(text):
    words = [w for w in re.split(SPACE, text or "") if w]
    lines = [line for line in (text or "").split("\n") if re.sub(SPACE, "", line)]
    windows = {}
    for i in range(len(words) - rules.WINDOW + 1):
        windows.setdefault(tuple(words[i:i + rules.WINDOW]), []).append(i)
    repeated = {i + k for places in windows.values() if len(places) > 1 for i in places for k in range(rules.WINDOW)}
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in rules.SYMBOLS), len(lines) - len(set(lines)),
            len(repeated))


def test_measures_equal_a_plain_count(spark):
    draw = random.Random(2)
    texts = [None, "", " \n\t\x0b", "a b c d e f g h", "a " * 9, "x\x0cy\rz\n\nx\x0cy\rz", "🎵 # é|é <b>", "\n".join(["one line"] * 9), "a\xa0b"]
    texts += ["".join(draw.choices(["a", "b", " ", " ", "\n", "&"], k=draw.randint(1, 300))) for _ in range(200)]
    texts += [" ".join(draw.choices(["x", "y"], k=20_000))]
    rows = [(i, text, "clash") for i, text in enumerate(texts)]
    found = rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, words string")).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found] == list(map(plainly, texts))
    for r in found:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert r.kept == (not r.failed) and not (r.kept and r.base_failed)


def test_rules_judge_all_documents_as_labelled(spark, data_root):
    judged = rules.judge_documents(spark, f"{data_root}/sf0.01")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    rows = judged.where("NOT base_failed").join(labels, "doc_id").select("kept", "quality").collect()
    assert sum(kept == bool(quality) for kept, quality in rows) > 0.95 * len(rows)


def test_own_rules_and_tables_without_rows(spark):
    df = spark.createDataFrame([(1, "one two"), (1, "one two")], "doc_id long, text string")
    strict = (rules.Rule("n_words", least=3, base=True), rules.Rule("word_length", most=2))
    assert [(r.kept, r.failed) for r in rules.apply_rules(df, strict).collect()] == [(False, ["n_words", "word_length"])] * 2
    assert rules.apply_rules(df.limit(0)).count() == 0
