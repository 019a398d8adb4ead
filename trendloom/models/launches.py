"""Models that predict a video's performance after three days from its first-day metrics."""

from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.times import hours_between
from trendloom.models.evaluation import report_metric, save_and_reload, split_by_upload
from trendloom.operators.cleaning import READING_ORDER, readings
from trendloom.operators.quantiles import medians
from trendloom.registry import job
from trendloom.sources.inputs import read_snapshots
from trendloom.sources.scratch import stage
from trendloom.sources.warehouse import Warehouse

FIRST_TEST_UPLOAD = datetime(2024, 1, 18, tzinfo=UTC)

EARLY_HOURS = 24
OUTCOME_HOURS = 72
VIRAL_VIEWS = 100_000

# Light regularisation keeps the fits well-defined with collinear features or perfectly separable classes.
_PENALTY = 0.001

# Upper bound on the absolute natural-log growth of any 64-bit count.
_MAX_LOG_GROWTH = 44.0


def build_launches(
    snapshots: DataFrame, test_start: datetime = FIRST_TEST_UPLOAD
) -> DataFrame:
    """Pair each video's earliest first-day reading with its earliest at three days or later; both are required."""
    age = F.col("age")
    sort_key = F.struct(*READING_ORDER)
    readings_df = readings(snapshots).filter(F.col("views") > 0)
    with_age_df = readings_df.withColumn(
        "age", hours_between("published_at", "ingestion_time")
    )
    early = F.struct(
        "published_at",
        *(F.col(name).alias(f"early_{name}") for name in ("views", "likes", "age")),
    )
    outcome = F.struct(
        *(F.col(name).alias(f"outcome_{name}") for name in ("views", "age"))
    )
    videos = with_age_df.groupBy("video_id").agg(
        F.min_by(early, F.when((age > 0) & (age <= EARLY_HOURS), sort_key)).alias(
            "early"
        ),
        F.min_by(outcome, F.when(age >= OUTCOME_HOURS, sort_key)).alias("outcome"),
    )
    launches = videos.filter(F.isnotnull("early") & F.isnotnull("outcome")).select(
        "video_id", "early.*", "outcome.*"
    )
    return launches.withColumn("data_split", split_by_upload(test_start))


def _early_features() -> list[Column]:
    """Build log-scaled view, age and like-rate features. Hidden likes are flagged, not treated as a zero rate."""
    log_age = F.log("early_age")
    likes_hidden = F.col("early_likes") == 0
    log_like_rate = F.when(likes_hidden, 0.0).otherwise(
        F.log(F.col("early_likes") / F.col("early_views"))
    )
    return [
        F.log("early_views"),
        log_age,
        log_age * log_age,
        log_like_rate,
        likes_hidden.cast("double"),
    ]


def predict_virality(videos: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Fit a logistic regression on the training launches, and predict each launch's probability of going viral."""
    went_viral = F.col("outcome_views") >= VIRAL_VIEWS
    is_train = F.col("data_split") == "train"
    train_positive_rate = F.avg(F.when(is_train, F.col("label")))
    labelled = stage(
        videos.withColumn("label", went_viral.cast("double")), share=train_positive_rate
    )
    base_rate = 0.5 if labelled.metrics["share"] is None else labelled.metrics["share"]
    if labelled.metrics["share"] in (None, 0.0, 1.0):
        # Training needs examples of both classes, so fall back to the base rate.
        scored_df = labelled.frame.withColumn("probability", F.lit(base_rate))
    else:
        features_df = labelled.frame.withColumn(
            "features", array_to_vector(F.array(*_early_features()))
        )
        model = LogisticRegression(regParam=_PENALTY, tol=1e-4).fit(
            features_df.filter(is_train)
        )
        predictions = save_and_reload(model, warehouse, "virality").transform(
            features_df
        )
        scored_df = predictions.withColumn(
            "probability", vector_to_array(F.col("probability"))[1]
        )

    errors = [
        F.pow(pred - F.col("label"), 2) for pred in (F.col("probability"), base_rate)
    ]
    report_metric(scored_df, warehouse, "virality", "mean squared error", *errors)
    return scored_df.select(
        "video_id", "data_split", went_viral.alias("went_viral"), "probability"
    )


def forecast_views(videos: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Fit a linear regression on the log growth of the training launches, and forecast views for every launch."""
    growth = F.col("outcome_views") / F.col("early_views")
    is_train = F.col("data_split") == "train"
    labelled = stage(videos.withColumn("label", F.log(growth))).frame
    median = medians(
        labelled.filter(is_train), ["data_split"], growth, "growth"
    ).first()
    if median is None:
        # Without training data, predict no growth.
        predictions = labelled.withColumn("prediction", F.lit(0.0))
    else:
        features_df = labelled.withColumn(
            "features",
            array_to_vector(F.array(*_early_features(), F.log("outcome_age"))),
        )
        model = LinearRegression(regParam=_PENALTY, solver="normal").fit(
            features_df.filter(is_train)
        )
        predictions = save_and_reload(model, warehouse, "view_forecast").transform(
            features_df
        )

    log_growth = F.least(
        F.greatest("prediction", F.lit(-_MAX_LOG_GROWTH)), F.lit(_MAX_LOG_GROWTH)
    )
    errors = [
        F.abs(pred - F.col("label"))
        for pred in (log_growth, F.log(F.lit(median.growth if median else 1.0)))
    ]
    report_metric(
        predictions, warehouse, "view_forecast", "mean absolute log error", *errors
    )
    predicted_views = (F.col("early_views") * F.exp(log_growth)).alias(
        "predicted_views"
    )
    return predictions.select(
        "video_id", "data_split", "early_views", "outcome_views", predicted_views
    )


@job
def predict_viral_videos(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Predict from a video's first-day snapshot whether it will reach 100,000 views after three days."""
    return predict_virality(
        build_launches(read_snapshots(spark, data_dir)),
        warehouse or Warehouse.scratch(spark),
    )


@job
def forecast_view_counts(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Forecast a video's views at three days or later from its first-day snapshot."""
    return forecast_views(
        build_launches(read_snapshots(spark, data_dir)),
        warehouse or Warehouse.scratch(spark),
    )
