"""Product category classification from product name tokens."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.plans.star import Star

# A fixed number of hash buckets bounds the model size regardless of vocabulary size.
_NUM_HASH_FEATURES = 1 << 16


def predict_categories(star: Star, holdout_every: int = 5) -> DataFrame:
    """Predict categories for uncategorized products and a holdout set of categorized ones.

    Categorized products whose key is a multiple of ``holdout_every`` are excluded from training
    and returned with their ``known_category``, so that accuracy can be evaluated.
    """
    products_df = star.products("product_key", "product_name", "category")
    is_training = F.col("category").isNotNull() & (
        F.col("product_key") % holdout_every != 0
    )
    predictions_df = classify_names(
        products_df.filter(is_training), products_df.filter(~is_training)
    )
    return predictions_df.select(
        "product_key", F.col("category").alias("known_category"), "predicted_category"
    )


def classify_names(train_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Add ``predicted_category`` using naive Bayes on name tokens; null if ``train_df`` is empty.

    Complement naive Bayes estimates weights from the tokens of all other categories, so a brand
    seen once does not outweigh the token for the product type. A name with no tokens gets the
    most frequent category.
    """
    if train_df.isEmpty():
        return products_df.withColumn("predicted_category", F.lit(None).cast("string"))
    label_indexer = StringIndexer(inputCol="category", outputCol="label").fit(train_df)
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(modelType="complement"),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_category",
            labels=label_indexer.labelsArray[0],
        ),
    ]
    model = Pipeline(stages=stages).fit(
        label_indexer.transform(train_df).withColumn("words", _words())
    )
    predictions_df = model.transform(products_df.withColumn("words", _words()))
    return predictions_df.select(*products_df.columns, "predicted_category")


def _words() -> Column:
    name = F.lower(F.coalesce("product_name", F.lit("")))
    return F.regexp_extract_all(name, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
