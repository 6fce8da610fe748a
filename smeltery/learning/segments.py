"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.runtime import cached


def assign_segments(
    customers: DataFrame, n_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster customers on ``recency_days``, ``n_orders`` and ``revenue``, adding a zero-based ``segment``.

    Order count and revenue are log-transformed so that outliers such as shared accounts do not dominate.
    All three features are standardized to zero mean and unit variance.
    """
    spend = F.greatest(F.col("revenue").cast("double"), F.lit(0.0))
    features = [F.col("recency_days"), F.log1p("n_orders"), F.log1p(spend)]
    n_customers, means, stddevs = customers.select(
        F.count("*"),
        F.array(*map(F.avg, features)),
        F.array(*map(F.stddev_pop, features)),
    ).first()
    if not n_customers:
        return customers.withColumn("segment", F.lit(0))

    scaled_features = (
        (feature - mean) / stddev if stddev > 1e-9 else F.lit(0.0)
        for feature, mean, stddev in zip(features, means, stddevs, strict=True)
    )
    features_df = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    k_means = KMeans(
        k=n_segments,
        seed=seed,
        initSteps=3,
        maxIter=100,
        tol=0.005,
        predictionCol="segment",
    )
    with cached(features_df.select("features")) as train_df:
        model = k_means.fit(train_df)
    return model.transform(features_df).drop("features")
