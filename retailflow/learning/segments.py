"""RFM (recency, frequency, monetary value) customer segmentation."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    datediff,
    greatest,
    lit,
    log1p,
)

from retailflow.defaults import DEFAULT_AS_OF_DATE
from retailflow.operators.totals import aggregate_spend_by_customer
from retailflow.sources.scratch import materialize
from retailflow.sources.tables import Source, read_tables

logger = logging.getLogger(__name__)

_RFM_FEATURES = ["recency_days", "order_count", "total_spent"]
# Training stops once no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.01
_MAX_ITERATIONS = 100


def segment_customers(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF_DATE,
    count: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Return the RFM features and `segment` of every customer with an order on or before `as_of`.

    Segments are k-means clusters of the log-transformed, standardized features. They are numbered
    from 1 in descending order of spend.
    """
    customers, orders = read_tables(spark, source, "customers", "sales_orders")
    rfm_df = materialize(
        aggregate_spend_by_customer(orders.filter(col("order_date") <= as_of))
        .join(customers, "customer_id", "left_semi")
        .withColumn("recency_days", datediff(lit(as_of), "last_order_date"))
        .select("customer_id", *_RFM_FEATURES)
    )
    if rfm_df.isEmpty():
        return rfm_df.withColumn("segment", lit(1))

    log_features = [log1p(greatest(feature, lit(0))) for feature in _RFM_FEATURES]
    unscaled_df = rfm_df.withColumn("logarithms", array_to_vector(array(log_features)))
    scaler = StandardScaler(withMean=True, inputCol="logarithms", outputCol="features")
    scaled_df = scaler.fit(unscaled_df).transform(unscaled_df)
    model = KMeans(k=count, seed=seed, tol=_TOLERANCE, maxIter=_MAX_ITERATIONS).fit(
        scaled_df
    )
    logger.info(
        "squared distance to the segment centres %s", model.summary.trainingCost
    )

    centroid_spend = [centroid[-1] for centroid in model.clusterCenters()]
    ranked_clusters = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__, reverse=True
    )
    segment = array_position(lit(ranked_clusters), col("prediction")).cast("int")
    return model.transform(scaled_df).select(
        "customer_id", *_RFM_FEATURES, segment.alias("segment")
    )
