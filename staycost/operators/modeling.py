"""Models over the listing rows: price against mortgage rates, and a nightly price predictor.

The elasticity fit is ordinary least squares computed from per-market moments (``covar_pop``
and ``var_pop`` merge across tasks), so no market's points are ever collected in one place.
The price model is a Spark ML pipeline trained on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycost.functions.names import snapshot_market, snapshot_month, snapshot_year
from staycost.functions.numbers import mean_half_up, parse_price, read_number
from staycost.functions.places import normalize_bedrooms

MIN_POINTS = 3


def market_month_prices(listings: DataFrame) -> DataFrame:
    """Mean price value per market and snapshot month (``YYYY-MM``), repeated rows counted."""
    rows = listings.select(
        snapshot_market("source_file").alias("market"),
        snapshot_year("source_file").alias("year"), snapshot_month("source_file").alias("month"),
        parse_price("price").alias("p"),
    ).where(F.col("year").isNotNull() & F.col("month").isNotNull())
    grouped = rows.groupBy("market", "year", "month").agg(F.sum("p").alias("t"), F.count("p").alias("n"))
    return grouped.where(F.col("n") > 0).select(
        "market", F.format_string("%04d-%02d", "year", "month").alias("year_month"),
        mean_half_up(F.col("t"), F.col("n"), 12).cast("double").alias("price"))


def month_rates(rates: DataFrame, series: str = "MORTGAGE15US") -> DataFrame:
    """Mean readable rate per ``YYYY-MM`` prefix of the observation date."""
    v = read_number(series, "decimal(12,4)")
    grouped = rates.groupBy(F.substring("observation_date", 1, 7).alias("year_month")).agg(
        F.sum(v).alias("t"), F.count(v).alias("n"))
    return grouped.where(F.col("n") > 0).select(
        "year_month", mean_half_up(F.col("t"), F.col("n"), 12).cast("double").alias("rate"))


def price_rate_elasticity(listings: DataFrame, rates: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    """Per market, the least-squares line of monthly mean price on monthly mean 15-year rate.

    ``months`` counts the months with both figures; slope and intercept are NULL with fewer than
    ``min_points`` months or when the rate does not vary.
    """
    points = market_month_prices(listings).join(month_rates(rates), ["year_month"])
    fit = points.groupBy("market").agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        F.covar_pop("rate", "price").alias("cov"), F.var_pop("rate").alias("var"),
        F.avg("rate").alias("mx"), F.avg("price").alias("my"))
    ok = (F.col("months") >= min_points) & (F.col("var") > 0)
    slope = F.when(ok, F.col("cov") / F.col("var"))
    return fit.select("market", "months", slope.alias("slope"),
                      F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"))


def price_features(listings: DataFrame) -> DataFrame:
    """Model inputs of every listing row: market, room type, bedrooms and capacity, and the log price
    as the label, NULL where there is no positive price to learn from."""
    rows = listings.select(
        "source_file", "id", snapshot_market("source_file").alias("market"),
        F.coalesce(F.col("room_type"), F.lit("unknown")).alias("room_type"),
        normalize_bedrooms("bedrooms").cast("double").alias("bedrooms"),
        F.col("accommodates").cast("double").alias("accommodates"),
        parse_price("price", strip_commas=True).cast("double").alias("price"),
    )
    return rows.withColumn("label", F.when(F.col("price") > 0, F.log1p("price")))


def price_model_pipeline() -> Pipeline:
    """Index and one-hot encode market and room type, impute missing counts, then fit a
    regularized linear model of log price."""
    return Pipeline(stages=[
        StringIndexer(inputCols=["market", "room_type"], outputCols=["market_ix", "room_ix"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["market_ix", "room_ix"], outputCols=["market_vec", "room_vec"],
                      handleInvalid="keep"),
        Imputer(inputCols=["bedrooms", "accommodates"], outputCols=["bedrooms_f", "accommodates_f"],
                strategy="median"),
        VectorAssembler(inputCols=["market_vec", "room_vec", "bedrooms_f", "accommodates_f"],
                        outputCol="features", handleInvalid="keep"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0,
                         maxIter=50),
    ])


def fit_price_model(features: DataFrame) -> PipelineModel:
    """Fit the price pipeline on the ``price_features`` rows that have a price."""
    return price_model_pipeline().fit(features.where(F.col("label").isNotNull()))


def predict_prices(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Each ``price_features`` row with its predicted nightly price; ``priced`` tells whether it had one to learn from."""
    scored = model.transform(features)
    return scored.select("source_file", "id", "market", "room_type", "bedrooms", "accommodates", "price",
                         F.expm1("prediction").alias("predicted_price"), F.col("label").isNotNull().alias("priced"))


def nightly_price_predictions(listings: DataFrame) -> DataFrame:
    """Train on every priced listing row and return the predicted nightly price of all rows."""
    features = price_features(listings)
    return predict_prices(fit_price_model(features), features)
