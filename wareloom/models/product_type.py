"""Predict a product's type from its name.

The model is a decision list (Yarowsky, ACL 1994): each token maps to its most frequent product type, and a name
is classified by its highest-confidence token. Training is a single counting pass.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wareloom.models.features import is_held_out, name_terms
from wareloom.operators.aggregates import count_values
from wareloom.operators.joins import join_by_size
from wareloom.sinks.tables import write_table
from wareloom.sources.tables import load_table
from wareloom.workspace import new_shared_path

logger = logging.getLogger(__name__)

WORD_BUCKETS = 1 << 20
# Pseudocount of negative examples per token, so that rare tokens do not get a high confidence.
SMOOTHING = 3.0

# Bias feature added to every name. It predicts the majority class when no token has a higher confidence.
_BIAS_BUCKET = WORD_BUCKETS


@dataclass(frozen=True)
class TypeModel:
    """Rules mapping token hash buckets to type IDs, sorted by descending confidence. At most one per bucket."""

    buckets: np.ndarray
    type_ids: np.ndarray

    @classmethod
    def fit(cls, train_df: DataFrame) -> "TypeModel":
        """Fit the model on rows with a ``product_name`` and a non-null ``product_type_id``."""
        tokens_df = train_df.select(
            "product_type_id", F.explode(_hash_name_terms()).alias("bucket")
        )
        rules_df = (
            count_values(tokens_df, ["bucket", "product_type_id"], "uses")
            .groupBy("bucket")
            .agg(
                F.max(F.struct("uses", "product_type_id")).alias("best"),
                F.sum("uses").alias("uses"),
            )
            .select(
                "bucket",
                "best.product_type_id",
                F.col("best.uses") / (F.col("uses") + SMOOTHING),
            )
        )
        buckets, type_ids, confidence = (
            column.to_numpy() for column in rules_df.toArrow().columns
        )
        order = np.lexsort((buckets, -confidence))
        return cls(buckets[order], type_ids[order])

    @property
    def commonest_type_id(self) -> int | None:
        """The most frequent type ID in the training set, or None if it was empty."""
        return next(iter(self.type_ids[self.buckets == _BIAS_BUCKET].tolist()), None)

    def predict(self, products_df: DataFrame) -> DataFrame:
        """Add ``predicted_type_id``, which is null only if the training set was empty."""
        if not len(self.buckets):
            return products_df.withColumn(
                "predicted_type_id", F.lit(None).cast("bigint")
            )
        rank_by_bucket = np.full(WORD_BUCKETS + 1, len(self.buckets), dtype=np.int32)
        rank_by_bucket[self.buckets] = np.arange(len(self.buckets))
        broadcast_rules = products_df.sparkSession.sparkContext.broadcast(
            (rank_by_bucket, self.type_ids)
        )

        @F.arrow_udf("bigint")
        def predict_type(features: pa.Array) -> pa.Array:
            ranks, type_ids = broadcast_rules.value
            offsets = features.offsets.to_numpy()[:-1] - features.offsets[0].as_py()
            return pa.array(
                type_ids[
                    np.minimum.reduceat(ranks[features.flatten().to_numpy()], offsets)
                ]
            )

        return products_df.withColumn(
            "predicted_type_id", predict_type(_hash_name_terms())
        )


def predict_product_types(
    products_df: DataFrame, types_df: DataFrame, report_path: str
) -> DataFrame:
    """Predict every product's type, training on non-holdout products whose type exists in ``types_df``.

    Holdout accuracy and the majority-class baseline are logged and written to ``report_path``.
    """
    products_df = products_df.select(
        "product_id", "product_name", "product_type_id", is_held_out().alias("held_out")
    )
    labelled_df = join_by_size(
        products_df, types_df.select("product_type_id"), "product_type_id", "left_semi"
    )
    model = TypeModel.fit(labelled_df.filter(~F.col("held_out")))
    metrics_df = model.predict(labelled_df.filter("held_out")).agg(
        F.count("*").alias("rows"),
        _accuracy(F.col("predicted_type_id")).alias("accuracy"),
        _accuracy(F.lit(model.commonest_type_id)).alias("baseline_accuracy"),
    )
    logger.info(
        "Type model on held-out products: %s",
        write_table(metrics_df, report_path).first(),
    )
    return model.predict(products_df)


def product_type_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict a type for every product, including those with no match in ``product_types``."""
    products_df = load_table(spark, sf_dir, "products")
    types_df = load_table(spark, sf_dir, "product_types")
    return predict_product_types(
        products_df,
        types_df,
        f"{new_shared_path(spark, 'product_type_model')}/evaluation",
    )


def _accuracy(prediction: Column) -> Column:
    return F.avg(prediction.eqNullSafe(F.col("product_type_id")).cast("int"))


def _hash_name_terms() -> Column:
    return F.array_append(
        F.transform(name_terms(), lambda token: F.pmod(F.hash(token), WORD_BUCKETS)),
        _BIAS_BUCKET,
    )
