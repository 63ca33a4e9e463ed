"""Churn models on Spark ML: propensity scores, attribute importance, behavioural segments.

Training and scoring run as distributed Spark ML stages (imputation, encoding,
assembly, the estimator), so the data never leaves the executors; only model
parameters reach the driver. Customers are split into training and held-out sets
by a hash of the customer number, which is stable across runs and partitionings.
"""

from __future__ import annotations

import math
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.numeric import percent
from churnscope.plans.movements import durations
from churnscope.sources.storage import exists, materialize, publish_once
from churnscope.sources.tables import Tables

# Attributes a model may learn from. exited is the label, and is_active_member is
# derived from it by the flag repair, so neither is a feature.
NUMERIC_FEATURES = ["age", "estimated_salary", "credit_score", "tenure", "balance", "join_days"]
CATEGORICAL_FEATURES = ["gender_id", "geography_id", "num_of_products", "has_cr_card"]
SEGMENT_FEATURES = ["age", "balance", "estimated_salary", "tenure", "num_of_products", "credit_score"]


def model_rows(t: Tables) -> DataFrame:
    """Distinct joined (customer, account) feature rows with the label and a ``_weight``.

    Each side is collapsed to its distinct feature rows per customer first; the
    weight is the number of joined pairs a row stands for (copies on the customer
    side times copies on the account side). Estimators take it as an instance
    weight, which is the same as training on every pair, without building them.
    """
    ci = t.customerinfo.select(
        "customer_id",
        F.col("age").cast("double").alias("age"),
        "gender_id",
        "geography_id",
        F.col("estimated_salary").cast("double").alias("estimated_salary"),
        F.datediff("bank_doj", F.lit("2000-01-01")).cast("double").alias("join_days"),
    )
    ch = t.churn.select(
        "customer_id",
        F.col("credit_score").cast("double").alias("credit_score"),
        F.col("tenure").cast("double").alias("tenure"),
        F.col("balance").cast("double").alias("balance"),
        "num_of_products",
        "has_cr_card",
        "exited",
    )
    ci = ci.groupBy(*ci.columns).agg(F.count("*").alias("_ci_copies"))
    ch = ch.groupBy(*ch.columns).agg(F.count("*").alias("_ch_copies"))
    joined = ci.join(ch, "customer_id")
    weight = (F.col("_ci_copies") * F.col("_ch_copies")).cast("double").alias("_weight")
    return joined.select(*[c for c in joined.columns if not c.endswith("_copies")], weight)


@contextmanager
def cached_for_fit(df: DataFrame):
    """Keep ``df`` cached while an estimator makes its passes over it, then release it.

    Every pass would otherwise re-read and re-join the tables. The cache is only an
    accelerator: a lost block is recomputed from the same lineage.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield cached
    finally:
        cached.unpersist()


def in_training(customer_id, fraction: float = 0.8, seed: int = 17):
    """True for the customers of the training share, chosen by a stable hash of the number."""
    return F.pmod(F.xxhash64(customer_id, F.lit(seed)), F.lit(10_000)) < F.lit(int(fraction * 10_000))


def _propensity_pipeline() -> Pipeline:
    imputed = [f"{c}_filled" for c in NUMERIC_FEATURES]
    indexed = [f"{c}_index" for c in CATEGORICAL_FEATURES]
    encoded = [f"{c}_onehot" for c in CATEGORICAL_FEATURES]
    return Pipeline(
        stages=[
            Imputer(inputCols=NUMERIC_FEATURES, outputCols=imputed, strategy="median"),
            StringIndexer(inputCols=[f"{c}_text" for c in CATEGORICAL_FEATURES], outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=imputed, outputCol="_numeric"),
            StandardScaler(inputCol="_numeric", outputCol="_scaled", withMean=True, withStd=True),
            VectorAssembler(inputCols=["_scaled", *encoded], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", weightCol="_weight", maxIter=50, regParam=0.001),
        ]
    )


def _with_text_codes(rows: DataFrame) -> DataFrame:
    for c in CATEGORICAL_FEATURES:
        rows = rows.withColumn(f"{c}_text", F.coalesce(F.col(c).cast("string"), F.lit("none")))
    return rows


@dataclass
class PropensityResult:
    """Per-customer scores, the fitted model and its held-out area under the ROC curve."""

    scores: DataFrame
    model: PipelineModel
    held_out_auc: float


def _customer_scores(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """The scores of every customer, computed once for both the result and its evaluation."""
    scored = model.transform(rows).withColumn("_p", vector_to_array("probability")[1])
    scores = scored.groupBy("customer_id").agg(
        F.max("_p").alias("churn_probability"),
        F.max(F.col("_train") & F.col("exited").isNotNull()).alias("in_training"),
        F.max("exited").cast("int").alias("exited"),
    )
    return materialize(scores)


def churn_propensity(t: Tables, model_path: str) -> PropensityResult:
    """Fit (or reload from ``model_path``) the churn model and score every joined customer.

    The fitted pipeline is stored at ``model_path``; a rerun finds it and reuses it.
    Scores are per customer: the highest probability over its rows, whether it was
    trained on, and the largest exited flag over its rows.
    """
    rows = _with_text_codes(model_rows(t)).withColumn("_train", in_training(F.col("customer_id")))
    spark = rows.sparkSession
    if exists(spark, model_path):
        model = PipelineModel.load(model_path)
        scores = _customer_scores(model, rows)
    else:
        with cached_for_fit(rows) as cached:
            train = cached.where(F.col("_train") & F.col("exited").isNotNull()).withColumn(
                "label", (F.col("exited") == 1).cast("double")
            )
            fitted = _propensity_pipeline().fit(train)
            publish_once(spark, model_path, lambda folder: fitted.write().save(folder))
            model = PipelineModel.load(model_path)
            scores = _customer_scores(model, cached)
    held_out = scores.where(~F.col("in_training") & F.col("exited").isNotNull()).select(
        "churn_probability", (F.col("exited") == 1).cast("double").alias("label")
    )
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="churn_probability", labelCol="label", metricName="areaUnderROC"
    ).evaluate(held_out)
    return PropensityResult(scores=scores, model=model, held_out_auc=float(auc))


def store_metrics(spark: SparkSession, result: PropensityResult, path: str) -> None:
    """Write the held-out AUC next to the model, once."""
    if not exists(spark, path):
        spark.createDataFrame([("held_out_auc", result.held_out_auc)], "metric string, value double").write.parquet(path)


def churn_driver_importance(t: Tables, seed: int = 11) -> DataFrame:
    """Attributes ranked by their importance in a random forest trained to predict exits."""
    features = NUMERIC_FEATURES + CATEGORICAL_FEATURES
    rows = model_rows(t).where(F.col("exited").isNotNull() & in_training(F.col("customer_id")))
    rows = rows.withColumn("label", (F.col("exited") == 1).cast("double"))
    for c in CATEGORICAL_FEATURES:
        rows = rows.withColumn(c, F.col(c).cast("double"))
    filled = [f"{c}_filled" for c in features]
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=features, outputCols=filled, strategy="median"),
            VectorAssembler(inputCols=filled, outputCol="features"),
            RandomForestClassifier(
                featuresCol="features", labelCol="label", weightCol="_weight", numTrees=20, maxDepth=5, seed=seed
            ),
        ]
    )
    with cached_for_fit(rows) as cached:
        forest = pipeline.fit(cached).stages[-1]
    weights = forest.featureImportances.toArray().tolist()
    ranked = sorted(zip(features, weights), key=lambda p: (-p[1], p[0]))
    return rows.sparkSession.createDataFrame(
        [(name, float(w), i) for i, (name, w) in enumerate(ranked, start=1)],
        "attribute string, importance double, importance_rank int",
    )


@contextmanager
def fitted_segments(t: Tables, k: int = 5, seed: int = 3):
    """Fit k-means on standardized attributes; give every weighted pair row with its ``segment``, and the model.

    The rows stay cached until the block ends, so what is computed in it reads no table again.
    """
    rows = model_rows(t).withColumn("num_of_products", F.col("num_of_products").cast("double"))
    filled = [f"{c}_filled" for c in SEGMENT_FEATURES]
    prepare = Pipeline(
        stages=[
            Imputer(inputCols=SEGMENT_FEATURES, outputCols=filled, strategy="median"),
            VectorAssembler(inputCols=filled, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        ]
    )
    with cached_for_fit(rows) as cached:
        preparer = prepare.fit(cached)
        kmeans = KMeans(featuresCol="features", predictionCol="segment", weightCol="_weight", k=k, seed=seed, maxIter=20).fit(
            preparer.transform(cached)
        )
        yield kmeans.transform(preparer.transform(cached)), kmeans


def segment_assignments(t: Tables, k: int = 5, seed: int = 3):
    """Every weighted pair row with its ``segment``, and the model, as :func:`fitted_segments` gives them."""
    with fitted_segments(t, k, seed) as found:
        return found


def kmeans_customer_segments(t: Tables, k: int = 5, seed: int = 3) -> DataFrame:
    """Customers grouped into ``k`` segments on standardized attributes, with each segment's profile.

    Per segment: rows, distinct customers, distinct exited customers, exit rate and
    the mean of each attribute.
    """
    with fitted_segments(t, k, seed) as (assigned, _):
        return materialize(_segment_profiles(assigned))


def _segment_profiles(assigned: DataFrame) -> DataFrame:
    """One row per segment of the rows of :func:`fitted_segments`."""
    w = F.col("_weight")
    per_customer = assigned.groupBy("segment", "customer_id").agg(
        F.max(F.coalesce(F.col("exited") == 1, F.lit(False)).cast("int")).alias("_exited"),
        F.sum(w).alias("_rows"),
        *[F.sum(F.col(c) * w).alias(f"_sum_{c}") for c in SEGMENT_FEATURES],
        *[F.sum(F.when(F.col(c).isNotNull(), w)).alias(f"_n_{c}") for c in SEGMENT_FEATURES],
    )
    profile = per_customer.groupBy("segment").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count("*").alias("customers"),
        F.sum("_exited").cast("long").alias("exited_customers"),
        *[(F.sum(f"_sum_{c}") / F.sum(f"_n_{c}")).alias(f"avg_{c}") for c in SEGMENT_FEATURES],
    )
    return profile.select(
        F.col("segment").cast("int").alias("segment"),
        "rows",
        "customers",
        "exited_customers",
        percent(F.col("exited_customers"), F.col("customers"), 2).alias("exit_rate"),
        *[F.round(f"avg_{c}", 2).alias(f"avg_{c}") for c in SEGMENT_FEATURES],
    )


def exit_time_factors(t: Tables, exits: DataFrame) -> DataFrame:
    """What each attribute multiplies the time to exit by, all else equal.

    A Weibull model of accelerated failure times, in which customers who haven't left count with the
    time they have stayed so far. The ratios are for ten more years of age, for 100 more points of
    credit score, and for each category value against the lowest one. Only customers whose rows agree
    on every attribute take part.
    """
    one = lambda c: F.when(F.min(c) == F.max(c), F.min(c)).alias(c)
    people = t.customerinfo.groupBy("customer_id").agg(*map(one, ["age", "gender_id", "geography_id"]))
    accounts = t.churn.groupBy("customer_id").agg(*map(one, ["credit_score", "num_of_products", "has_cr_card"]))
    rows = durations(t.customerinfo, exits).where("days > 0").join(people, "customer_id").join(accounts, "customer_id").dropna()
    numbers = {"age": 10.0, "credit_score": 100.0}
    with cached_for_fit(rows) as cached:
        known, flags = {}, []
        for c in CATEGORICAL_FEATURES:
            known[c] = sorted(r[0] for r in cached.where("gone = 1").select(c).distinct().collect())
            flags += [(f"{c}={v}", F.when(F.col(c) == v, 1.0).otherwise(0.0)) for v in known[c][1:]]
        if not all(known.values()):
            return rows.sparkSession.createDataFrame([], "factor string, time_ratio double")
        columns = [(c, F.col(c) / unit) for c, unit in numbers.items()] + flags
        seen = cached.where(" AND ".join(f"{c} IN ({', '.join(map(str, values))})" for c, values in known.items()))
        features = seen.select(F.col("days").cast("double").alias("label"), F.col("gone").cast("double").alias("censor"), array_to_vector(F.array(*(x for _, x in columns))).alias("features"))
        fitted = AFTSurvivalRegression(maxIter=500, tol=1e-10).fit(features)
    ratios = [(name, math.exp(w)) for (name, _), w in zip(columns, fitted.coefficients.toArray())]
    return rows.sparkSession.createDataFrame(ratios, "factor string, time_ratio double")
