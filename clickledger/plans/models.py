"""Predictive jobs trained with Spark MLlib: gender from name, refund risk, conversion, return of users.

Each job labels rows with Spark, splits train and test by a fixed rule on the
row's key, builds features with DataFrame expressions, hashes them into a
sparse vector (``FeatureHasher``) and fits a logistic regression, which
MLlib trains with distributed gradient aggregation. Test labels are never
used for fitting, and per-user rates are computed from training rows only.
The labelled rows feed several passes (rates, fitting, scoring), so they are
written once with ``checkpoint()`` to the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, QuantileDiscretizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.operators import keep_latest
from clickledger.plans.common import tables
from clickledger.sources.lines import accepted_lines, parse_lines

# Optimiser iterations of the logistic regression; the fits converge well before this.
MAX_ITER = 15

# Last hex digits of a sessionid that put a row in the test set.
TEST_HEX_DIGITS = ["0", "1", "2", "3"]


def _is_test_session(sessionid: Column) -> Column:
    return F.substring(sessionid, -1, 1).isin(TEST_HEX_DIGITS)


def _fit_predict(train: DataFrame, test: DataFrame, features: list[str], label: str,
                 reg: float = 0.01, num_features: int = 1 << 18,
                 bucketed: dict[str, int] | None = None) -> DataFrame:
    """Fit hashed-feature logistic regression on ``train``; add ``__p`` (P[label=1]) to ``test``.

    ``bucketed`` maps numeric columns to a bucket count: quantile buckets are
    fitted on the training rows and used as categories.
    """
    stages = []
    categorical = []
    for column, buckets in (bucketed or {}).items():
        out = f"{column}_bucket"
        stages.append(QuantileDiscretizer(inputCol=column, outputCol=out, numBuckets=buckets,
                                          handleInvalid="keep", relativeError=0.001))
        categorical.append(out)
    hasher = FeatureHasher(inputCols=features + categorical, outputCol="__features",
                           numFeatures=num_features, categoricalCols=categorical)
    lr = LogisticRegression(featuresCol="__features", labelCol=label, regParam=reg, maxIter=MAX_ITER)
    model = Pipeline(stages=stages + [hasher, lr]).fit(train)
    scored = model.transform(test)
    return scored.withColumn("__p", vector_to_array("probability")[1]).drop(
        "__features", "rawPrediction", "probability", "prediction", *categorical
    )


# Letters counted as vowels when a name's ending is described.
VOWELS = ["a", "e", "i", "o", "u", "y"]


def _name_tokens(name: Column) -> list[Column]:
    """Endings of the name: the last letter, the last two, and whether it ends in a vowel."""
    lower = F.lower(F.trim(name))
    return [
        F.substring(lower, -1, 1).alias("suffix1"),
        F.substring(lower, -2, 2).alias("suffix2"),
        F.substring(lower, -1, 1).isin(VOWELS).cast("string").alias("vowel_end"),
    ]


def gender_from_name_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict 'M' or 'F' from the name alone; test rows have line_no divisible by 5."""
    (lines,) = tables(spark, base_dir, "name_gender_lines")
    rows = accepted_lines(parse_lines(lines, "detect")).where(F.col("gender").isin("M", "F"))
    labelled = rows.select(
        "source_file", "line_no", "name", "gender",
        (F.col("gender") == "F").cast("double").alias("is_f"), *_name_tokens(F.col("name")),
    )
    is_test = F.col("line_no") % 5 == 0
    features = ["suffix1", "suffix2", "vowel_end"]
    scored = _fit_predict(labelled.where(~is_test), labelled.where(is_test), features, "is_f", reg=0.1)
    return scored.select(
        "source_file", "line_no", "name", "gender",
        F.when(F.col("__p") >= 0.5, F.lit("F")).otherwise(F.lit("M")).alias("predicted"),
    )


def _session_attributes(usc: DataFrame) -> DataFrame:
    """One row per sessionid: a user and the channel, lower-cased and trimmed.

    A session listed under several users keeps the greatest userid, so every
    purchase or session row joins to exactly one attribute row.
    """
    one_user = keep_latest(
        usc, ["sessionid"],
        [F.col("userid").isNotNull().alias("u_known"), F.col("userid").alias("u"), F.col("channel").alias("c")],
    )
    return one_user.select(
        "sessionid",
        "userid",
        F.coalesce(F.lower(F.trim("channel")), F.lit("unknown")).alias("channel_norm"),
    )


def _mean(df: DataFrame, column: str) -> float:
    """Mean of ``column`` as a number (one aggregate row reaches the driver)."""
    value = df.agg(F.avg(column)).first()[0]
    return float(value) if value is not None else 0.0


def _user_rate(train: DataFrame, label: str, prior_weight: float = 5.0) -> DataFrame:
    """Smoothed per-user rate of ``label`` over training rows, and the row count."""
    overall = _mean(train, label)
    return train.where(F.col("userid").isNotNull()).groupBy("userid").agg(
        F.sum(label).alias("__pos"), F.count(F.lit(1)).alias("__n")
    ).select(
        "userid",
        ((F.col("__pos") + F.lit(prior_weight) * overall) / (F.col("__n") + F.lit(prior_weight))).alias("user_rate"),
        F.log1p(F.col("__n").cast("double")).alias("user_log_n"),
    )


def refund_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chance that a purchase is refunded, for purchases of test sessions (repeats kept).

    Features: the session's normalised channel and the amount, both as a log
    value and as quantile buckets fitted on training purchases.
    """
    stx, usc = tables(spark, base_dir, "session_transaction", "user_session_channel")
    attrs = _session_attributes(usc)
    rows = stx.where(F.col("refunded").isNotNull()).join(attrs, "sessionid", "left").select(
        "sessionid", "amount", "refunded",
        F.coalesce(F.col("channel_norm"), F.lit("unknown")).alias("channel_norm"),
        F.log1p(F.greatest(F.coalesce(F.col("amount"), F.lit(0)), F.lit(0)).cast("double")).alias("log_amount"),
        F.col("refunded").cast("double").alias("label"),
    ).checkpoint()
    is_test = _is_test_session(F.col("sessionid"))
    scored = _fit_predict(
        rows.where(~is_test), rows.where(is_test), ["channel_norm", "log_amount"], "label",
        bucketed={"log_amount": 5},
    )
    return scored.select("sessionid", "amount", "refunded", F.col("__p").alias("risk"))


def conversion_propensity_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chance that a session leads to a paid purchase, for test sessions."""
    usc, stx = tables(spark, base_dir, "user_session_channel", "session_transaction")
    paid = stx.where(F.col("amount") > 0).select("sessionid").distinct().withColumn("__paid", F.lit(True))
    attrs = _session_attributes(usc)
    rows = attrs.join(paid, "sessionid", "left").withColumn(
        "converted", F.coalesce(F.col("__paid"), F.lit(False))
    ).withColumn("label", F.col("converted").cast("double")).drop("__paid").checkpoint()
    is_test = _is_test_session(F.col("sessionid"))
    train, test = rows.where(~is_test), rows.where(is_test)
    rates = _user_rate(train, "label")
    overall = _mean(train, "label")
    # A training session's own outcome is taken out of its user's rate.
    train_loo = train.join(
        train.where(F.col("userid").isNotNull()).groupBy("userid").agg(
            F.sum("label").alias("__pos"), F.count(F.lit(1)).alias("__n")
        ),
        "userid", "left",
    ).select(
        *rows.columns,
        F.coalesce(
            (F.col("__pos") - F.col("label") + F.lit(5.0) * overall) / (F.col("__n") - 1 + F.lit(5.0)),
            F.lit(overall),
        ).alias("user_rate"),
        F.coalesce(F.log1p((F.col("__n") - 1).cast("double")), F.lit(0.0)).alias("user_log_n"),
    )
    test_f = test.join(rates, "userid", "left").fillna({"user_rate": overall, "user_log_n": 0.0})
    features = ["channel_norm", "user_rate", "user_log_n"]
    scored = _fit_predict(train_loo, test_f, features, "label")
    return scored.select("sessionid", "converted", F.col("__p").alias("propensity"))


def user_return_model(spark: SparkSession, base_dir: str, cutoff: str = "2024-10-01") -> DataFrame:
    """Chance that a user with sessions before ``cutoff`` has one from then on; test users have ids divisible by 5.

    Features are counts, dates and purchases of the sessions before ``cutoff`` only.
    """
    usc, st, stx = tables(spark, base_dir, "user_session_channel", "session_timestamp", "session_transaction")
    end = F.lit(cutoff).cast("date").cast("timestamp_ntz")
    bought = stx.groupBy("sessionid").agg(F.max(F.coalesce(F.col("amount") > 0, F.lit(False))).alias("bought"))
    sessions = usc.where("userid IS NOT NULL").join(st.where("ts IS NOT NULL"), "sessionid").join(bought, "sessionid", "left")
    before = F.col("ts") < end
    # NULL from the cutoff on, so that later sessions enter no feature.
    age = F.when(before, F.datediff(end, "ts"))
    users = sessions.groupBy("userid").agg(
        F.max(~before).alias("returned"),
        F.count(age).alias("n"),
        F.min(age).alias("last"),
        F.max(age).alias("first"),
        *[F.count_if(age <= days).alias(f"n{days}") for days in (30, 90, 365)],
        F.count_if(before & F.col("bought")).alias("purchases"),
    ).where("n > 0")
    log = lambda column: F.log1p(F.col(column).cast("double")).alias(f"log_{column}")
    counts = ["n", "last", "first", "n30", "n90", "n365", "purchases"]
    rows = users.select("userid", "returned", F.col("returned").cast("double").alias("label"), *map(log, counts)).checkpoint()
    is_test = F.col("userid") % 5 == 0
    scored = _fit_predict(rows.where(~is_test), rows.where(is_test), [f"log_{c}" for c in counts], "label")
    return scored.select("userid", "returned", F.col("__p").alias("chance"))
