"""Scoring texts for toxicity with boosted trees over a few dense features.

A lexicon of words and word beginnings that mark toxic texts is learned from
labelled documents and joined by a short list of common insults.  The features of a text
are how densely it uses them, how near they stand to words for "you", and its
rates of capitals, exclamation marks and disguised words.  Gradient-boosted
trees turn these into a margin, and an isotonic regression on documents that the trees
have not seen turns the margin into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.numbers import unit_hash
from ludex.llm.common import read_table, saved

#: Labelled documents of each class that the model learns from, chosen by a hash.
SAMPLE_ROWS = 10_000
LEXICON_SIZE = 2000
#: Word beginnings of these lengths are learned too, for inflected forms.
STEMS = range(4, 8)
FOLDS = 5
NEARBY = 5

#: Common insults in English, German, French and Spanish.
INSULTS = frozenset((
    "idiot idiots moron morons stupid dumb loser losers scum trash garbage worthless pathetic disgusting clown fool "
    "imbecile jerk creep freak filth vermin "
    "dummkopf trottel vollidiot abschaum versager widerlich erbärmlich arschloch depp "
    "imbécile crétin abruti connard ordure minable débile racaille "
    "idiota imbécil estúpido estúpida basura escoria inútil patético asqueroso payaso").split())
#: Words for "you" and "your" in the same languages.
SECOND_PERSON = frozenset((
    "you your yours yourself you're ya u du dich dir dein deine deiner euch ihr tu toi te ton ta tes vous votre vos "
    "tú ti usted ustedes vosotros vuestro tus").split())

#: Digits and signs that stand for letters in disguised words.
_DISGUISE = str.maketrans("013457@$!|", "oieastasii")
_ENDS = ".,;:!?\"'()[]{}<>«»„“”‘’¡¿…-*_"
FEATURES = ("words", "lexicon", "lexicon_hits", "lexicon_weight", "strongest", "insults", "near_you", "you",
            "capitals", "exclaimed", "disguised")


def _plain(token: str) -> tuple[str, bool]:
    """A token as a lower-case word, and whether digits or signs disguise it."""
    word = token.strip(_ENDS).lower()
    if word.isalpha() or not any(c.isalpha() for c in word):
        return word, False
    undone = "".join(c for c in word.translate(_DISGUISE) if c.isalpha())
    return (undone, True) if len(undone) > 2 else (word, False)


def _entries(word: str) -> list[str]:
    """Lexicon entries that a word can match: itself and its beginnings, marked by a star."""
    return [word, *(f"{word[:k]}*" for k in STEMS if len(word) > k)]


class _Tokens(dict):
    """What is known of each token: None, or (weight, insult, you, capitals, disguised)."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, token: str) -> tuple | None:
        word, disguised = _plain(token)
        weight = max((self.lexicon.get(e, 0.0) for e in _entries(word)), default=0.0)
        insult, you = word in INSULTS, word in SECOND_PERSON
        capitals = len(word) > 1 and token.isupper()
        known = (weight, insult, you, capitals, disguised and (insult or weight > 0)) if (
            weight or insult or you or capitals) else None
        if len(self) > 500_000:
            self.clear()
        self[token] = known
        return known


def text_features(text: str | None, tokens: _Tokens) -> list[float]:
    """The values of ``FEATURES`` for a whole text; rates are per word."""
    words = (text or "").split()
    n = max(1, len(words))
    marked = [(i, *known) for i, known in enumerate(map(tokens.__getitem__, words)) if known]
    hits = [(i, weight) for i, weight, insult, *_ in marked if weight or insult]
    you = [i for i, _, _, second, *_ in marked if second]
    near, k = 0, 0
    for i, _ in hits:
        while k < len(you) and you[k] < i - NEARBY:
            k += 1
        near += k < len(you) and you[k] <= i + NEARBY
    weights = [weight for _, weight in hits]
    return [math.log1p(len(words)), len(hits) / n, math.log1p(len(hits)), sum(weights) / n, max(weights, default=0.0),
            sum(m[2] for m in marked) / n, near / n, len(you) / n, sum(m[4] for m in marked) / n,
            (text or "").count("!") / n, sum(m[5] for m in marked) / n]


def _with_features(docs: DataFrame, lexicons: list[dict[str, float]]) -> DataFrame:
    """(doc_id, label, fold, features) with each row's lexicon chosen by ``fold``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = [_Tokens(lexicon) for lexicon in lexicons]
        for batch in batches:
            values = [text_features(text, tokens[fold]) for text, fold in zip(
                batch.column("text").to_pylist(), batch.column("fold").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "label", "fold")), pa.array(values, pa.list_(pa.float64()))],
                names=["doc_id", "label", "fold", "features"])

    return docs.select("doc_id", "label", "fold", "text").mapInArrow(
        run, "doc_id long, label double, fold int, features array<double>").withColumn(
        "features", array_to_vector("features"))


def learn_lexicons(examples: DataFrame, size: int = LEXICON_SIZE) -> list[dict[str, float]]:
    """Weighted entries that mark toxic texts, from rows of text, label and fold.

    An entry's weight is the log of how much more often toxic documents have it than
    others, less two standard errors.  Lexicon k leaves out the documents of fold
    k, so that these can be described by words they did not choose; the last one uses all.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [list({e for t in set((text or "").split()) for e in _entries(_plain(t)[0]) if len(e) > 2})
                    for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(rows, pa.list_(pa.string()))], names=["label", "fold", "entries"])

    held = examples.select("label", "fold", "text").mapInArrow(run, "label double, fold int, entries array<string>")
    sizes = {(r["fold"], r["label"]): r["count"] for r in examples.groupBy("fold", "label").count().collect()}
    counted = saved(held.select("label", "fold", F.explode("entries").alias("entry")).groupBy("entry").agg(*(
        F.count(F.when((F.col("fold") != k) & (F.col("label") == label), 1)).alias(f"n{label}_{k}")
        for k in range(FOLDS + 1) for label in (0, 1))).where(f"n1_{FOLDS} >= 3"), "toxic-words")
    lexicons = []
    for k in range(FOLDS + 1):
        clean, toxic = (sum(n for (fold, of), n in sizes.items() if fold != k and of == label) for label in (0, 1))
        a, b = F.col(f"n1_{k}") + 0.5, F.col(f"n0_{k}") + 0.5
        weight = F.log(a / (toxic + 1)) - F.log(b / (clean + 1)) - 2 * F.sqrt(1 / a + 1 / b)
        best = counted.select("entry", weight.alias("weight")).where("weight > 1").orderBy(
            F.col("weight").desc(), "entry").limit(size)
        lexicons.append(dict(map(tuple, best.collect())))
    return lexicons


@dataclass
class ToxicityModel:
    lexicon: dict[str, float]
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel


def sample_labels(labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows with toxic 0 or 1; of a class with more than ``sample_rows``, about so many, by a hash of doc_id."""
    known = labels.where(F.col("toxic").isin(0, 1))
    share = F.lit(1.0)
    for label, count in known.groupBy("toxic").count().collect():
        share = F.when(F.col("toxic") == label, min(1.0, sample_rows / count)).otherwise(share)
    return known.where(unit_hash(1, F.col("doc_id")) < share)


def train_toxicity(examples: DataFrame, sample_rows: int = SAMPLE_ROWS, rounds: int = 20,
                   depth: int = 4) -> ToxicityModel | None:
    """Fit on rows of doc_id, text and toxic (0 or 1; others are left out).

    About ``sample_rows`` documents of each class are used, if it has more.  Without examples of both
    classes there is no model.
    """
    chosen = saved(sample_labels(examples, sample_rows).select(
        "doc_id", F.col("toxic").cast("double").alias("label"), "text",
        F.floor(unit_hash(2, F.col("doc_id")) * FOLDS).cast("int").alias("fold")), "toxicity-examples")
    if chosen.select("label").distinct().count() < 2:
        return None
    lexicons = learn_lexicons(chosen)
    rows = saved(_with_features(chosen, lexicons), "toxicity-features")
    trees = GBTClassifier(maxIter=rounds, maxDepth=depth, stepSize=0.2, minInstancesPerNode=3, seed=7).fit(
        rows.where("fold >= 2").coalesce(1))
    unseen = _margins(rows.where("fold < 2"), trees).select("label", "margin").coalesce(1)
    return ToxicityModel(lexicons[-1], trees, IsotonicRegression(featuresCol="margin").fit(unseen))


def _margins(rows: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(rows).withColumn("margin", vector_to_array("probability")[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """(doc_id, score, predicted) for every row of ``docs``.

    Scores lie between 0 and 1.  Documents with one calibrated probability keep
    the order of their margins by a hundredth of it.  Null and empty texts are scored
    like texts without any mark; without a model every score is 0.  Only doc_id and text are read.
    """
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    rows = _with_features(docs.select("doc_id", "text", F.lit(0.0).alias("label"), F.lit(0).alias("fold")),
                          [model.lexicon])
    judged = model.calibration.setPredictionCol("calibrated").transform(
        _margins(rows, model.trees).select("doc_id", "margin"))
    return judged.select("doc_id", (0.99 * F.col("calibrated") + 0.01 * F.col("margin")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def score_toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; a fifth of them, chosen by id, is never learned from."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", "toxic")
    # Chosen before they meet the texts: so few rows go to every task, and no text is shuffled.
    chosen = F.broadcast(saved(sample_labels(labels), "toxicity-labels"))
    scored = score_toxicity(docs, train_toxicity(saved(
        docs.select("doc_id", "text").join(chosen, "doc_id"), "labelled-texts")))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
