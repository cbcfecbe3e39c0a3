"""The tab-separated training job: raw text, hashed counts, L2 logistic regression.

A lean variant of the sentiment job for delimited input: no cleaning and no
IDF. Tokens are the lower-cased text split at white-space runs, hashed into
5,000 buckets exactly as ``HashingTF`` does, and fed to a logistic
regression with an L2 penalty of 0.01. The whole pipeline stays in the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecast.operators.sampling import split_column
from tonecast.operators.versions import valid_rows
from tonecast.sources.delimited import read_tsv
from tonecast.storage import materialize

HASHED_BUCKETS = 5000
SPLIT_SEED = 11


def hashed_logistic_pipeline(num_features: int = HASHED_BUCKETS, reg: float = 0.01, max_iter: int = 20) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="review", outputCol="words", pattern="\\s+", gaps=True, toLowercase=True),
        HashingTF(inputCol="words", outputCol="features", numFeatures=num_features),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0,
                           maxIter=max_iter, fitIntercept=True, threshold=0.5),
    ])


def hashed_logistic_from_tsv(spark: SparkSession, tsv_path: str, folder: str,
                             train_fraction: float = 0.75) -> DataFrame:
    """Train on the TSV's valid rows (75/25 by review id) and score all of them.

    Returns ``(review_id, review, split, label, prediction)``, written under
    ``folder``.
    """
    valid = valid_rows(read_tsv(spark, tsv_path)).select(
        "review_id", "review", "label", split_column("review_id", SPLIT_SEED, train_fraction).alias("split")
    )
    model = hashed_logistic_pipeline().fit(valid.where(F.col("split") == "train"))
    scored = model.transform(valid).select("review_id", "review", "split", "label", "prediction")
    return materialize(scored, f"{folder}/predictions")
