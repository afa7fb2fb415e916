"""ML models for warehouse enrichment: seasonal forecasting, behavioral clustering and risk scoring."""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    exp,
    expr,
    from_json,
    greatest,
    lit,
    log1p,
    sqrt,
    stddev_pop,
    unwrap_udt,
    zip_with,
)

from martwright.functions.calendar import (
    TimestampLike,
    timestamp_literal,
    period_index,
    period_start,
)
from martwright.functions.columns import ColumnNames, as_list
from martwright.storage.scratch import materialize

_NUM_HASHED_FEATURES = 2**12


def seasonal_forecast(
    df: DataFrame,
    keys: ColumnNames,
    ts: str,
    measure: str,
    start: TimestampLike,
    months: int,
    horizon: int,
) -> DataFrame:
    """Fit a linear trend with annual seasonality to each key's monthly sums and forecast ``horizon`` months.

    The series covers ``months`` months from ``start``; missing months count as 0. Returns the keys,
    ``month_start``, ``forecast`` and ``fit_rmse``. All series share one design matrix, so the
    least-squares coefficients are fixed weighted sums of a series, and no solver runs per key.
    """
    keys = as_list(keys)
    start_month_index = period_index(timestamp_literal(start), "month")
    t = np.arange(months)
    design_matrix = np.column_stack(
        [np.ones(months), t, np.sin(t * np.pi / 6), np.cos(t * np.pi / 6)]
    )
    coefficients = [
        expr(
            f"sum(y * array({', '.join(f'{weight:.17e}' for weight in weights)})[t]) AS {name}"
        )
        for name, weights in zip(
            ("level", "trend", "sine", "cosine"), np.linalg.pinv(design_matrix)
        )
    ]
    prediction = (
        "(level + trend * t + sine * sin(t * pi() / 6) + cosine * cos(t * pi() / 6))"
    )
    squared_error = f"pow(coalesce(try_element_at(series, t), 0) - {prediction}, 2)"
    return (
        df.dropna(subset=measure)
        .withColumn("t", period_index(ts, "month") - start_month_index)
        .where(col("t").between(0, months - 1))
        .groupBy(*keys, "t")
        .agg(F.sum(measure).cast("double").alias("y"))
        .groupBy(*keys)
        .agg(*coefficients, expr("map_from_entries(collect_list((t, y))) AS series"))
        .withColumn(
            "errors",
            expr(
                f"aggregate(sequence(0, {months - 1}), 0D, (sum, t) -> sum + {squared_error})"
            ),
        )
        .withColumn("t", expr(f"explode(sequence({months}, {months + horizon - 1}))"))
        .select(
            *keys,
            period_start(start_month_index + col("t"), "month").alias("month_start"),
            expr(prediction).alias("forecast"),
            sqrt(col("errors") / months).alias("fit_rmse"),
        )
    )


def assign_behavior_clusters(
    df: DataFrame, measures: Sequence[str], num_clusters: int, seed: int = 0
) -> DataFrame:
    """Add ``cluster_id`` by running k-means on the logarithms of skewed, non-negative measures.

    Each measure is transformed to ln(1 + max(value, 0)) and standardized. Clusters are numbered by
    ascending centroid in the last measure, so IDs keep their meaning across runs.
    """
    df = materialize(df)
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in measures
    ]
    means, stddevs = df.agg(
        array(*map(avg, log_features)), array(*map(stddev_pop, log_features))
    ).first()
    if not any(stddevs):
        return df.withColumn("cluster_id", lit(0))
    scaled_features = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(log_features, means, stddevs)
    ]
    scaled_df = df.withColumn("_scaled", array(*scaled_features))

    def with_features(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn("_features", array_to_vector(col("_scaled")))

    # Train on duplicate feature vectors as one weighted point so frequent ones cannot dominate initialization.
    k_means = KMeans(
        k=num_clusters,
        seed=seed,
        featuresCol="_features",
        weightCol="count",
        predictionCol="_cluster",
    )
    model = k_means.fit(with_features(scaled_df.groupBy("_scaled").count()))
    cluster_ranks = np.argsort(
        np.argsort([centroid[-1] for centroid in model.clusterCenters()])
    ).tolist()
    cluster_id = lit(cluster_ranks)[col("_cluster")].alias("cluster_id")
    return model.transform(with_features(scaled_df)).select(*df.columns, cluster_id)


def score_probability(
    training: DataFrame,
    scored: DataFrame,
    label: str,
    categories: Sequence[str],
    numbers: Sequence[str],
    name: str,
) -> DataFrame:
    """Fit a model on ``training`` and add the probability that ``label`` is true to ``scored`` as ``name``.

    Uses logistic regression on hashed features, so null and unseen values need no special handling.
    With only one class in ``training``, every row gets its positive rate; with no labeled rows, 0.5.
    """
    training = materialize(
        training.dropna(subset=label).select(
            col(label).cast("double"), *categories, *numbers
        )
    )
    num_examples, positive_rate = training.agg(count("*"), avg(label)).first()
    if positive_rate in (None, 0.0, 1.0):
        return scored.withColumn(
            name, lit(0.5 if positive_rate is None else positive_rate)
        )
    hasher = FeatureHasher(
        inputCols=[*categories, *numbers],
        categoricalCols=list(categories),
        numFeatures=_NUM_HASHED_FEATURES,
        outputCol="_features",
    )
    # The L2 penalty acts as a fixed prior: it shrinks the weights of rare values and weakens with more data.
    regression = LogisticRegression(
        featuresCol="_features",
        labelCol=label,
        regParam=1 / num_examples,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    model = regression.fit(hasher.transform(training))
    # Score from the coefficients to avoid serializing the model into tasks. It references the session,
    # which cannot be serialized once any of its queries has used ``observe``.
    weights = from_json(
        lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    features = unwrap_udt("_features")
    terms = zip_with(
        features["indices"],
        features["values"],
        lambda index, value: weights[index] * value,
    )
    log_odds = aggregate(terms, lit(model.intercept), lambda total, term: total + term)
    return hasher.transform(scored).select(
        *scored.columns, (1 / (1 + exp(-log_odds))).alias(name)
    )
