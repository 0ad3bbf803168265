"""Toxic passages as maximal segments of a text, scored by the log-odds of its words.

A word's score is the log-odds of its longest known beginning to come from a toxic document. Each beginning has a
Dirichlet prior centred on the one a letter shorter, so that rare words follow their stem; scores that chance
explains are 0. Every word also costs a little, so that passages end. One pass finds all maximal
segments. How high the best segment of a harmless text of some length gets follows an extreme-value
distribution; what exceeds it, summed over all passages, gives the probability.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.llm.chunks import Memo
from sparkrec.llm.labelled import fit_logistic, held_out, labelled_sample, probability
from sparkrec.llm.tables import keep, map_texts, read, text_column

#: At most so many labelled documents are learnt from.
SAMPLE = 12_000
#: Letters of the beginnings that have a score; the mark of a whole word.
SHORTEST, LONGEST, END = 3, 12, "$"
#: Weight of a prior in word counts, least count and significance of a score, and what each word costs.
PRIOR, LEAST, SIGNIFICANT, COST = 2.0, 4, 4.0, 0.06
THRESHOLD = 0.3

_WORDS = re.compile(r"[^\W_]+")


@dataclass
class ToxicityModel:
    scores: dict[str, float]
    rate: float = 1.0  # of the extreme-value distribution
    scale: float = 1.0
    weights: list[float] = field(default_factory=lambda: [0.0, 0.0])

    def word(self, word: str) -> float:
        score = self.scores.get(word + END)
        for n in range(min(len(word), LONGEST), SHORTEST - 1, -1):
            if score is not None:
                break
            score = self.scores.get(word[:n])
        return score or 0.0

    def excess(self, passages: list[float], words: int) -> float:
        """By how much the passages' scores together exceed what chance gives a text of so many words."""
        expected = math.log(self.scale * max(1, words))
        return sum(math.log1p(math.exp(min(30.0, self.rate * score - expected))) for score in passages)

    def probability(self, passages: list[float], words: int) -> float:
        return probability(self.weights[0] * self.excess(passages, words) + self.weights[1])


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, sum), in one pass over the positive scores.

    Each segment links to the nearest earlier one with a smaller sum before it. The search follows these links, and a
    new segment's link skips what it passed, so that the time grows in proportion to the text.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after and link, -1 for none
    for i in np.flatnonzero(scores > 0).tolist():
        start, left, right, at = i, total[i], total[i + 1], len(found) - 1
        while True:
            while at >= 0 and found[at][2] >= left:
                at = found[at][4]
            if at < 0 or found[at][3] >= right:
                break
            start, _, left, _, link = found[at]  # join with that segment and all between
            del found[at:]
            at = link
        found.append((start, i + 1, left, right, at))
    return [(a, b, float(right - left)) for a, b, left, right, _ in found]


def word_scorer(model: ToxicityModel):
    """A function from texts to the scores of their words (white space separates them)."""
    memo = Memo(lambda chunks: [sum(map(model.word, _WORDS.findall(c.lower()))) - COST for c in chunks])
    return lambda texts: [np.fromiter(s, float) for s in memo.results([t.split() for t in texts])]


def log_odds(counts: pd.DataFrame) -> dict[str, float]:
    """Scores of beginnings from ``start``, ``toxic`` and ``n``; zeros that a shorter one implies are left out."""
    short = counts[counts.start.str.len() == SHORTEST]
    base = min(max(short.toxic.sum() / max(1, short.n.sum()), 1e-4), 0.5)
    rates, scores = {}, {}
    logit = lambda p: math.log(p / (1 - p))
    counts = counts[counts.n >= LEAST]
    for start, toxic, n in sorted(zip(counts.start, counts.toxic.tolist(), counts.n.tolist()), key=lambda row: len(row[0])):
        prior = rates.get(start[:-1], base)
        rates[start] = (toxic + PRIOR * prior) / (n + PRIOR)
        score = logit(min(max(rates[start], 1e-6), 1 - 1e-6)) - logit(base)
        error = math.sqrt(1 / (toxic + PRIOR * base) + 1 / (n - toxic + PRIOR * (1 - base)))
        scores[start] = score if abs(score) > SIGNIFICANT * error else 0.0
    return {start: s for start, s in scores.items() if s or scores.get(start[:-1])}


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Fit a model on ``doc_id``, ``text`` and ``label``, a bounded sample.

    Scores learnt from two thirds of the documents calibrate the model on the others; all give the final scores.
    """
    sample = sample.withColumn("own", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(3)) == 0)
    words = sample.select("own", "label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("word"))
    words = words.groupBy("own", "word").agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
    lengths = F.sequence(F.lit(SHORTEST), F.least(F.length("word"), F.lit(LONGEST)))
    starts = F.concat(F.transform(lengths, lambda n: F.substr("word", F.lit(1), n)), F.array(F.concat("word", F.lit(END))))
    starts = words.where(F.length("word") >= SHORTEST).select("own", "toxic", "n", F.explode(starts).alias("start"))
    own = lambda c: F.sum(F.when(F.col("own"), F.lit(0)).otherwise(F.col(c)))
    counts = starts.groupBy("start").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"), own("toxic").alias("toxic_2"), own("n").alias("n_2"))
    counts = counts.where(F.col("n") >= LEAST).toArrow().to_pandas().astype({c: "int64" for c in ("toxic", "n", "toxic_2", "n_2")})

    model = ToxicityModel(log_odds(counts[["start", "toxic_2", "n_2"]].set_axis(["start", "toxic", "n"], axis=1)))
    calibrated = calibrate(model, sample.where("own").select("text", "label"))
    return ToxicityModel(log_odds(counts), calibrated.rate, calibrated.scale, calibrated.weights)


def calibrate(model: ToxicityModel, rows: DataFrame) -> ToxicityModel:
    """Fit the extreme-value distribution to harmless documents (``label`` 0), and the probability to all.

    The driver gets a histogram of word scores and one number for each document, however long the texts are.
    """
    def summaries():
        scores_of = word_scorer(model)
        return lambda texts: (summary(scores) for scores in scores_of(texts))

    harmless = keep(map_texts(rows.where("label = 0"), summaries, "words int, best double, scores array<double>, times array<int>", "label"), "harmless-scores")
    histogram = harmless.select(F.explode(F.arrays_zip("scores", "times")).alias("x")).groupBy("x.scores").agg(F.sum("x.times").alias("times"))
    scores, times = (c.to_numpy() for c in histogram.orderBy("scores").toArrow().columns)
    if scores.size and scores.max() > 0:
        words = harmless.agg(F.sum("words")).first()[0]
        model.rate = growth_rate(scores, times, words - times.sum())
        above = model.rate * F.col("best") - F.log(F.greatest(F.lit(1), "words"))
        model.scale = math.exp(harmless.agg(F.avg(above)).first()[0] - np.euler_gamma)

    def excesses():
        scores_of = word_scorer(model)
        return lambda texts: ((model.excess([x for _, _, x in segments(s)], len(s)),) for s in scores_of(texts))

    if seen := map_texts(rows, excesses, "excess double", "label").collect():
        slope, constant = fit_logistic(np.array([[row.excess] for row in seen]), np.array([row.label for row in seen])).tolist()
        model.weights = [max(slope, 0.0), constant]  # more toxic passages never make a text look less toxic
    return model


def summary(scores: np.ndarray) -> tuple[int, float, list[float], list[int]]:
    """Words of a text, its best segment, and how often each score but that of unknown words occurs.

    Scores have four significant digits, which bounds how many differ in a corpus.
    """
    values, times = np.unique(scores[scores != -COST], return_counts=True)
    return len(scores), max((x for _, _, x in segments(scores)), default=0.0), [float(f"{x:.4g}") for x in values], times.tolist()


def growth_rate(scores: np.ndarray, times: np.ndarray, others: int) -> float:
    """The positive rate at which exp(rate * score) has mean 1 over all words; ``others`` have only their cost."""
    low, high = 1e-3, 50.0
    for _ in range(60):
        rate = (low + high) / 2
        total = (times * np.exp(np.minimum(rate * scores, 700))).sum() + others * math.exp(-rate * COST)
        low, high = (low, rate) if total > times.sum() + others else (rate, high)
    return low


def score_toxicity(df: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``score`` (the probability), ``words`` and ``passages`` of every whole text.

    Passages are words from ``start`` to before ``end`` whose score chance wouldn't give a text of that length. Null and
    empty texts have none, and the score of a harmless text.
    """
    def start():
        scores_of = word_scorer(model)

        def score(scores):
            found = segments(scores)
            limit = math.log(model.scale * max(1, len(scores)))
            significant = [{"start": a, "end": b, "score": x} for a, b, x in found if model.rate * x > limit]
            return model.probability([x for _, _, x in found], len(scores)), len(scores), significant

        return lambda texts: [score(s) for s in scores_of(texts)]

    passages = "passages array<struct<start:int,end:int,score:double>>"
    return map_texts(df, start, f"score double, words int, {passages}", id_col, text_col)


def toxicity_column(model: ToxicityModel, text_col: str = "text") -> Column:
    """The same probability as a column, to filter a table by."""
    def start():
        scores_of = word_scorer(model)
        return lambda texts: (model.probability([x for _, _, x in segments(s)], len(s)) for s in scores_of(texts))

    return text_column(start, text_col)


def toxicity_model(spark: SparkSession, folder: str, held: Column | None = None) -> ToxicityModel:
    held = held_out(4, 2) if held is None else held
    return fit_toxicity(labelled_sample(spark, folder, "toxic", held, SAMPLE))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a model learnt from the labelled ones that aren't held out."""
    scored = score_toxicity(read(spark, folder, "documents"), toxicity_model(spark, folder))
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))
