"""Document quality classifier using an additive model of lookup tables over text features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickpost.functions.frames import aggregate
from pickpost.llm.arrays.additive import AdditiveModel
from pickpost.llm.arrays.ragged import Ragged, split_text_batches
from pickpost.llm.arrays.text_features import FEATURES, extract_text_features
from pickpost.operators.joins import lookup

# Hold out 20% of documents from training for evaluation.
IS_HOLDOUT = "coalesce(crc32(binary(string(doc_id))) % 5 = 0, false)"

# Minimum score to pass the quality filter. Dropping good text costs more than keeping some low-quality text.
QUALITY_THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityClassifier:
    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_rows: int = 50_000,
        n_cycles: int = 60,
        n_pairs: int = 8,
    ) -> "QualityClassifier":
        """Train on ``labels.quality`` joined to the documents on ``doc_id``, excluding the holdout set.

        Executors extract features for up to ``sample_rows`` labelled ids, sampled by hash, and the lookup
        tables are fitted by boosting. Null, non-binary and conflicting labels are ignored, and ids are
        deduplicated. With no training data, every text scores 0.5.
        """
        train_labels = labels.filter(f"quality IN (0, 1) AND NOT {IS_HOLDOUT}")
        consistent_labels = aggregate(
            train_labels, ["doc_id"], "avg(quality) AS label"
        ).filter("label IN (0, 1)")
        matched_labels = lookup(
            consistent_labels, docs.select("doc_id").distinct(), ["doc_id"], "left_semi"
        )
        sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
            sample_rows
        )
        labelled_df = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        features_df = labelled_df.withColumn(
            "features", F.arrow_udf(_compute_feature_lists, "array<double>")("text")
        )
        train_table = aggregate(
            features_df, ["doc_id", "label"], "min(features) AS features"
        ).toArrow()
        train_table = train_table.sort_by("doc_id")
        features = (
            train_table["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(FEATURES))
        )
        return cls(
            AdditiveModel.fit(
                features, train_table["label"].to_numpy(), n_cycles, n_pairs
            )
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality. Null text is treated as empty."""
        model = self.model

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(model.probability(_compute_feature_matrix(texts)))

        return F.arrow_udf(predict_proba, "double")(text)

    def keep_good(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows scoring at least ``threshold``, unchanged and without a shuffle."""
        return docs.filter(self.score("text") >= threshold)


def _compute_feature_matrix(texts: pa.Array) -> np.ndarray:
    features = [
        extract_text_features(batch["text"])
        for batch in split_text_batches([pa.record_batch({"text": texts})])
    ]
    return np.concatenate([np.empty((0, len(FEATURES))), *features])


def _compute_feature_lists(texts: pa.Array) -> pa.Array:
    return Ragged.of_lengths(
        _compute_feature_matrix(texts).ravel(), np.full(len(texts), len(FEATURES))
    ).to_lists()
