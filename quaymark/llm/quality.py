"""Score document quality with gradient-boosted trees, using only features derived from the text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from quaymark.llm.boosting import GradientBoosting, TreeEnsemble
from quaymark.llm.documents import (
    PassthroughColumns,
    limit_arrow_batches,
    text_or_empty,
)
from quaymark.llm.text_statistics import extract_text_features
from quaymark.llm.words import chunk_slices
from quaymark.operators.frames import summarise


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted tree ensemble and the number of labelled documents it was trained on."""

    forest: TreeEnsemble
    examples: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_examples: int = 30_000,
        estimator: GradientBoosting | None = None,
    ) -> QualityClassifier:
        """Train on the ``label_col`` column of ``labels``, where 1 is a good document and 0 a bad one.

        At most ``max_examples`` labelled documents are sampled by a hash of their id. This bounds both the broadcast
        ids and the feature rows collected to the driver; the texts stay on the executors.

        Labels that are null, are not 0 or 1, or have a null or unknown id are ignored. Multiple labels for an id are
        averaged, and rows with the same id and text are deduplicated. With no training examples, every score is 0.5.
        """
        limit_arrow_batches(docs)
        valid_labels = labels.select(
            "doc_id", col(label_col).cast("double").alias("label")
        ).filter("label IN (0, 1)")
        doc_labels = summarise(valid_labels, ["doc_id"], label="avg(label)").join(
            docs.select("doc_id").distinct(), "doc_id"
        )
        sample_order = [xxhash64("doc_id"), col("doc_id")]
        sampled_labels = broadcast(
            doc_labels.orderBy(*sample_order).limit(max_examples)
        )
        labelled_docs = docs.select("doc_id", text_or_empty().alias("text")).join(
            sampled_labels, "doc_id"
        )

        @arrow_udf("array<double>")
        def extract_features(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    row
                    for chunk in chunk_slices(texts)
                    for row in extract_text_features(texts[chunk])
                ]
            )

        examples = labelled_docs.select(
            "doc_id", "label", extract_features("text").alias("figures")
        ).distinct()
        examples = (
            examples.orderBy(*sample_order, "figures").limit(max_examples).toArrow()
        )
        features = np.array(list(examples["figures"].to_numpy()))
        return cls(
            (estimator or GradientBoosting()).fit(
                features, examples["label"].to_numpy()
            ),
            len(features),
        )

    def score(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add ``score``, the probability that the text is good, and ``predicted``, 1 if the score is >= ``threshold``.

        Every row is scored, and identical texts get the same score regardless of other columns. Null text is treated
        as empty, and long texts are not truncated. Other columns pass through unless an output column has the same
        name. Empty input produces empty output.
        """
        limit_arrow_batches(docs)
        model = self.forest

        @arrow_udf("double")
        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [
                        model.probabilities(extract_text_features(texts[chunk]))
                        for chunk in chunk_slices(texts)
                    ]
                )
            )

        passthrough = PassthroughColumns(docs, text=text_or_empty())
        # Mark the UDF nondeterministic so Spark doesn't evaluate it twice when a downstream filter uses the score.
        scored = passthrough.rows.withColumn(
            "score", predict_proba.asNondeterministic()("text")
        )
        return passthrough.result(
            scored, score="score", predicted=(col("score") >= threshold).cast("int")
        )
