"""A review sentiment classifier trained with Spark ML.

Features are hashed TF-IDF word and word-pair counts of the review text plus
the star rating (with a flag for a missing rating). A logistic regression is
fitted on the training rows only; the fitted pipeline is saved and then
scores the held-out rows. Every step is a distributed Spark ML stage.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, NGram, RegexTokenizer, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.functions.text import loose_key


def labelled(ratings: DataFrame) -> DataFrame:
    """Ratings with ``label``: the trimmed, lower-cased sentiment when it is 'good' or 'bad'."""
    clean = loose_key(F.col("sentiment"))
    return ratings.withColumn("label", F.when(clean.isin("good", "bad"), clean))


def is_test_row(id_col: str = "customerproductrating_id"):
    """The held-out split: ids divisible by 5."""
    return F.col(id_col) % 5 == 0


def sentiment_pipeline(num_features: int = 1 << 18) -> Pipeline:
    prepare = SQLTransformer(
        statement=(
            "SELECT *, coalesce(lower(review), '') AS _text, "
            "coalesce(cast(ratings AS double), 0.0) AS _stars, "
            "CASE WHEN ratings IS NULL THEN 1.0 ELSE 0.0 END AS _no_stars, "
            "CASE WHEN label = 'good' THEN 1.0 ELSE 0.0 END AS _y "
            "FROM __THIS__"
        )
    )
    words = RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"[^\p{L}\p{N}']+", minTokenLength=1)
    pairs = NGram(n=2, inputCol="_words", outputCol="_pairs")
    tf_words = HashingTF(inputCol="_words", outputCol="_tf_w", numFeatures=num_features)
    tf_pairs = HashingTF(inputCol="_pairs", outputCol="_tf_p", numFeatures=num_features)
    idf_words = IDF(inputCol="_tf_w", outputCol="_idf_w")
    idf_pairs = IDF(inputCol="_tf_p", outputCol="_idf_p")
    features = VectorAssembler(inputCols=["_idf_w", "_idf_p", "_stars", "_no_stars"], outputCol="_features")
    model = LogisticRegression(featuresCol="_features", labelCol="_y", maxIter=100, regParam=0.01)
    return Pipeline(stages=[prepare, words, pairs, tf_words, tf_pairs, idf_words, idf_pairs, features, model])


def train(ratings: DataFrame, model_path: str | None = None) -> PipelineModel:
    """Fit on labelled training rows (ids not divisible by 5) and optionally save the model.

    Each of the many passes returns an array over all features from every
    partition, so there is one partition for each core, however many rows.
    """
    data = labelled(ratings)
    training = data.where(~is_test_row() & F.col("label").isNotNull())
    model = sentiment_pipeline().fit(training.coalesce(ratings.sparkSession.sparkContext.defaultParallelism))
    if model_path:
        model.write().save(model_path)
    return model


def score(model: PipelineModel, ratings: DataFrame) -> DataFrame:
    """Predicted sentiment ('good' or 'bad') and the cleaned label of every held-out row."""
    test = labelled(ratings).where(is_test_row())
    scored = model.transform(test)
    return scored.select(
        "customerproductrating_id",
        F.when(F.col("prediction") == 1.0, "good").otherwise("bad").alias("predicted"),
        "label",
    )
