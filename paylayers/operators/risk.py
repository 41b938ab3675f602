"""Decline-risk model: the probability that a payment is declined.

Features come from the payment itself (log amount, the amount's decile within its currency,
currency, category) and from activity measured on training rows only (the smoothed decline rates
of its card and its merchant, and the card's payment count). Decile thresholds and activity are
learned on training rows and joined on currency, card and merchant. The model is Spark ML logistic regression,
trained distributed; scoring is a map-only transform.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylayers.session import work_dir

CATEGORICAL = ("currency", "category", "amount_decile")
PRIOR_WEIGHT = 20.0
DECILES = [i / 10 for i in range(1, 10)]


def labelled_examples(silver_rows: DataFrame) -> DataFrame:
    """Rows with status exactly APPROVED (label 0) or DECLINED (label 1)."""
    return silver_rows.where(F.col("status").isin("APPROVED", "DECLINED")).select(
        "partition", "offset", "card_id", "currency", "category", "merchant", "amount",
        F.when(F.col("status") == "DECLINED", 1).otherwise(0).cast("int").alias("label"),
    )


def _finite(c: str):
    col = F.col(c)
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def training_statistics(train: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, float]:
    """(per-card activity, per-merchant decline rates, per-currency amount deciles, overall decline
    rate) of training rows."""
    base_rate = train.agg(F.avg("label")).first()[0] or 0.0
    smoothed = (F.sum("label") + F.lit(PRIOR_WEIGHT * base_rate)) / (F.count(F.lit(1)) + F.lit(PRIOR_WEIGHT))
    merchants = train.where(F.col("merchant").isNotNull()).groupBy("merchant").agg(smoothed.alias("merchant_rate"))
    cards = train.where(F.col("card_id").isNotNull()).groupBy("card_id").agg(
        smoothed.alias("card_rate"),
        F.log1p(F.count(F.lit(1)).cast("double")).alias("card_log_count"),
    )
    deciles = train.where(_finite("amount")).groupBy("currency").agg(
        F.percentile_approx("amount", DECILES, 1000).alias("thresholds")
    )
    return cards.checkpoint(), merchants.checkpoint(), deciles.checkpoint(), base_rate


def _features(df: DataFrame, cards: DataFrame, merchants: DataFrame, deciles: DataFrame, base_rate: float) -> DataFrame:
    joined = (
        df.join(cards, "card_id", "left").join(merchants, "merchant", "left")
        .join(deciles, df["currency"].eqNullSafe(deciles["currency"]), "left").drop(deciles["currency"])
    )
    decile = F.when(_finite("amount") & F.col("thresholds").isNotNull(),
                    F.size(F.filter("thresholds", lambda t: t < F.col("amount"))).cast("string"))
    log_amt = F.when(_finite("amount"), F.signum("amount") * F.log1p(F.abs("amount"))).otherwise(F.lit(0.0))
    out = joined.select(
        "partition", "offset", "label", "card_rate", "card_log_count", "merchant_rate",
        log_amt.alias("log_amount"), _finite("amount").cast("double").alias("amount_known"),
        *[F.coalesce(F.col(c), F.lit("<null>")).alias(c) for c in ("currency", "category")],
        F.coalesce(decile, F.lit("<none>")).alias("amount_decile"),
    )
    return out.fillna({"card_rate": base_rate, "merchant_rate": base_rate, "card_log_count": 0.0})


def fit_and_score(train: DataFrame, score: DataFrame) -> DataFrame:
    """Train on ``train`` and return ``score`` with p_decline in [0, 1]."""
    statistics = training_statistics(train)
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    numeric = ["log_amount", "amount_known", "card_rate", "card_log_count", "merchant_rate"]
    stages = [
        StringIndexer(inputCols=list(CATEGORICAL), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=numeric + encoded, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.001),
    ]
    model = Pipeline(stages=stages).fit(_features(train, *statistics))
    scored = model.transform(_features(score, *statistics))
    return scored.withColumn("p_decline", vector_to_array("probability")[1])


def decline_risk(silver_rows: DataFrame, holdout_modulus: int = 5) -> DataFrame:
    """Hold out rows whose offset is divisible by ``holdout_modulus``, train on the rest, and
    return one row per held-out example: partition, offset, label, p_decline.

    The labelled examples are written once as a working table below the session's checkpoint
    folder, so the fitting passes read a narrow Parquet table instead of re-parsing messages.
    """
    spark = silver_rows.sparkSession
    path = f"{work_dir(spark, 'decline_risk')}/examples"
    labelled_examples(silver_rows).write.parquet(path)
    examples = spark.read.parquet(path)
    held = F.col("offset") % F.lit(holdout_modulus) == 0
    scored = fit_and_score(examples.where(~held), examples.where(held))
    return scored.select("partition", "offset", "label", "p_decline")
