"""Account behaviour: per-account features from both click logs, an automated-account
classifier trained on analyst verdicts, and behaviour clusters.

Features come from grouped aggregations and a skew-safe next-click lookup (inter-click
gaps); the models are Spark ML pipelines, so training and scoring run on executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.functions.text import page_kind
from clickwise.functions.time import MINUTE_MS, floor_to
from clickwise.operators.sequences import with_next

KINDS = ("category", "product", "blog", "search", "other")
FEATURES = [
    "log_clicks",
    "log_active_minutes",
    "days_active",
    "clicks_per_minute",
    "max_per_minute",
    "log_gap_mean",
    "gap_cv",
    "gap_share_regular",
    "ips",
    *[f"share_{k}" for k in KINDS],
]


def account_features(clicks: DataFrame) -> DataFrame:
    """Per-account behaviour features from signed-in clicks ``account_id, event_time, page, user_ip``."""
    t = F.unix_millis("event_time")
    base = clicks.select("account_id", t.alias("t"), page_kind(F.col("page")).alias("kind"), "user_ip")
    per_minute = base.groupBy("account_id", floor_to(F.col("t"), MINUTE_MS).alias("m")).agg(F.count(F.lit(1)).alias("n"))
    minute_stats = per_minute.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("active_minutes"),
        F.max("n").alias("max_per_minute"),
        F.countDistinct(F.floor(F.col("m") / F.lit(86_400_000))).alias("days_active"),
    )
    kinds = base.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.approx_count_distinct("user_ip").alias("ips"),
        *[F.avg((F.col("kind") == k).cast("double")).alias(f"share_{k}") for k in KINDS],
    )
    ordered = base.withColumn("seq", F.monotonically_increasing_id())
    gaps = with_next(ordered.select("account_id", "t", "seq"), ["account_id"], ["t", "seq"], floor_to(F.col("t"), 10 * MINUTE_MS), ["t"])
    gap = (F.col("next_t") - F.col("t")).cast("double")
    gap_stats = gaps.filter(F.col("next_t").isNotNull()).groupBy("account_id").agg(
        F.avg(gap).alias("gap_mean"), F.stddev_pop(gap).alias("gap_sd"), F.expr("percentile_approx(next_t - t, 0.5)").alias("gap_median"),
        F.count(F.lit(1)).alias("gaps"),
    )
    gap_share = gaps.filter(F.col("next_t").isNotNull()).join(gap_stats.select("account_id", "gap_median"), "account_id").groupBy(
        "account_id"
    ).agg(F.avg((F.abs(gap - F.col("gap_median")) <= F.lit(0.1) * F.col("gap_median") + F.lit(1000)).cast("double")).alias("gap_share_regular"))
    feats = (
        kinds.join(minute_stats, "account_id")
        .join(gap_stats, "account_id", "left")
        .join(gap_share, "account_id", "left")
        .select(
            "account_id",
            "clicks",
            F.log1p("clicks").alias("log_clicks"),
            F.log1p("active_minutes").alias("log_active_minutes"),
            F.col("days_active").cast("double").alias("days_active"),
            F.try_divide(F.col("clicks"), F.col("active_minutes")).alias("clicks_per_minute"),
            F.col("max_per_minute").cast("double").alias("max_per_minute"),
            F.log1p(F.coalesce(F.col("gap_mean"), F.lit(0.0)) / 1000).alias("log_gap_mean"),
            F.coalesce(F.try_divide(F.col("gap_sd"), F.col("gap_mean")), F.lit(1.0)).alias("gap_cv"),
            F.coalesce(F.col("gap_share_regular"), F.lit(0.0)).alias("gap_share_regular"),
            F.col("ips").cast("double").alias("ips"),
            *[F.col(f"share_{k}") for k in KINDS],
        )
    )
    return feats.na.fill(0.0, FEATURES)


def _split(account: str, seed: int, train_share: float):
    bucket = F.pmod(F.xxhash64(F.col(account), F.lit(seed)), F.lit(10_000))
    return bucket < F.lit(int(train_share * 10_000))


def _automated_probability(model: PipelineModel) -> Column:
    """The fitted regression as a plain expression of the feature columns.

    Scores then need no functions of Spark ML, whose converters can't always be sent to tasks.
    """
    _, scaler, regression = model.stages
    margin = F.lit(float(regression.intercept))
    for name, weight, mean, sd in zip(FEATURES, regression.coefficients, scaler.mean, scaler.std, strict=True):
        if sd > 0:
            margin += (F.col(name) - F.lit(float(mean))) * F.lit(float(weight / sd))
    return 1 / (1 + F.exp(-margin))


def score_accounts(features: DataFrame, labels: DataFrame, seed: int = 7, train_share: float = 0.8) -> DataFrame:
    """Train on a seeded ``train_share`` of labelled accounts and score every account.

    ``labels`` holds ``account_id, verdict`` (automated, human, unsure). Output:
    ``account_id, score, is_automated, labelled, in_training``.
    """
    labelled = labels.filter(F.col("verdict").isin("automated", "human")).select(
        "account_id", (F.col("verdict") == "automated").cast("double").alias("label")
    )
    data = features.join(labelled, "account_id", "left").withColumn("labelled", F.col("label").isNotNull()).withColumn(
        "in_training", F.col("labelled") & _split("account_id", seed, train_share)
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05, elasticNetParam=0.0, maxIter=200),
        ]
    )
    model = pipeline.fit(data.filter("in_training"))
    # Sums of floating-point numbers depend on the order of tasks; rounding leaves equal scores equal.
    score = F.round(_automated_probability(model), 9)
    return data.select(
        "account_id",
        score.alias("score"),
        (score >= 0.5).alias("is_automated"),
        "labelled",
        "in_training",
    )


def cluster_accounts(features: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Behaviour clusters (k-means on standardised features): ``account_id, cluster`` plus the features."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=40),
        ]
    )
    model = pipeline.fit(features)
    return model.transform(features).select("account_id", F.col("cluster").cast("int").alias("cluster"), "clicks", *FEATURES)
