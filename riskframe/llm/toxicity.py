"""Toxicity of texts: averaged subword vectors into a linear softmax, trained jointly.

Insults that were never seen whole still share character n-grams with those
that were, so misspelled and inflected forms score like their stems.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm import text_scores
from riskframe.llm.subwords import Features, SubwordScorer

PARTS, HELD_OUT, CUT = 3, 1, 0.7
#: Long n-grams reach from a word's edge over its stem; case carries nothing here.
FEATURES = Features(bits=19, shortest=3, longest=6, pairs=False, lower=True)


def train_toxicity(documents: DataFrame, labels: DataFrame, per_label: int = 1500) -> SubwordScorer:
    """Fit on at most ``per_label`` texts of each ``toxic`` label; a third of the keys is held out.

    Rows with a null label are passed over. Without any label every text
    scores 0.5. The same tables give the same model.
    """
    marked = labels.select("doc_id", F.col("toxic").alias("label"))
    return text_scores.fit(documents, marked, PARTS, HELD_OUT, per_label, FEATURES, epochs=6, rate=1.5)


def score_toxicity(documents: DataFrame, scorer: SubwordScorer) -> DataFrame:
    """One row per document: doc_id, held_out, score (probability of toxic text), predicted.

    Whole texts are scored. A null or empty text scores by the model's bias;
    equal texts score alike; other columns of ``documents`` are ignored.
    """
    return text_scores.score_documents(documents, scorer, PARTS, HELD_OUT, CUT)


def drop_toxic(documents: DataFrame, scorer: SubwordScorer) -> DataFrame:
    """The rows of ``documents`` whose text scores below the cut, all columns kept. Null texts stay."""
    keep = text_scores.probability(scorer, "text") < CUT
    return documents.where(F.col("text").isNull() | keep)
