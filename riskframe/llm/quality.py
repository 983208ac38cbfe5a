"""Quality of texts, learned from labelled documents with supervised subword embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm import text_scores
from riskframe.llm.subwords import Features, SubwordScorer

PARTS, HELD_OUT, CUT = 5, 0, 0.3
#: Case and repetition tell junk from prose, so both stay in the bag.
FEATURES = Features(bits=18, shortest=3, longest=5, pairs=True, lower=False)


def train_quality(documents: DataFrame, labels: DataFrame, per_label: int = 1000) -> SubwordScorer:
    """Fit on at most ``per_label`` texts of each ``quality`` label; a fifth of the keys is held out.

    Rows with a null label are passed over. Without any label every text
    scores 0.5. The same tables give the same model.
    """
    marked = labels.select("doc_id", F.col("quality").alias("label"))
    return text_scores.fit(documents, marked, PARTS, HELD_OUT, per_label, FEATURES, epochs=5, rate=2.0)


def score_quality(documents: DataFrame, scorer: SubwordScorer) -> DataFrame:
    """One row per document: doc_id, held_out, score (probability of good quality), predicted.

    Whole texts are scored. A null or empty text scores by the model's bias;
    equal texts score alike; other columns of ``documents`` are ignored.
    """
    return text_scores.score_documents(documents, scorer, PARTS, HELD_OUT, CUT)
