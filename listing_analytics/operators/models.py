"""Learned estimates: selling price of listings for sale and acceptance odds of pending offers.

Both are ``pyspark.ml`` pipelines, so feature building, fitting and scoring
run distributed inside the JVM. Held-out rows are chosen by their id, which is
stable across runs and independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_analytics.functions.predicates import is_exact

HOLDOUT_BUCKETS = 5


def held_out_listing(id_col: Column) -> Column:
    """Listings kept out of training: every fifth hundred of ids."""
    return F.pmod(F.floor(id_col / 100), F.lit(HOLDOUT_BUCKETS)) == 0


def held_out(id_col: Column) -> Column:
    """Rows kept out of training: id divisible by 5, or in one of five id-hash buckets."""
    return (F.pmod(id_col, F.lit(HOLDOUT_BUCKETS)) == 0) | (F.pmod(F.xxhash64(id_col), F.lit(HOLDOUT_BUCKETS)) == 0)


@dataclass
class Fitted:
    """Predictions, and the quality figures on held-out rows, which are measured only when asked for."""

    predictions: DataFrame
    measure: Callable[[], DataFrame]
    model: PipelineModel

    @property
    def metrics(self) -> DataFrame:
        return self.measure()


def _listing_features(df: DataFrame) -> DataFrame:
    year = F.year("create_date") + (F.dayofyear("create_date") - 1) / F.lit(366.0)
    return df.select(
        "*",
        F.log(F.col("expected_price")).alias("_log_ep"),
        F.coalesce(F.col("property_type_id").cast("string"), F.lit("none")).alias("_type"),
        F.coalesce(F.col("bedrooms"), F.lit(0)).cast("double").alias("_bedrooms"),
        F.coalesce(F.col("garden"), F.lit(False)).cast("double").alias("_garden"),
        year.cast("double").alias("_year"))


def _listing_pipeline(label: str) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="_type", outputCol="_type_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_type_ix"], outputCols=["_type_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["_log_ep", "_type_vec", "_bedrooms", "_garden", "_year"], outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol=label, predictionCol="_pred", loss="huber",
                         regParam=0.0, epsilon=1.35),
    ])


def selling_price_model(property_df: DataFrame) -> Fitted:
    """Fit log(selling / expected price) on past sales; predict for every listing for sale.

    Labelled listings are sold with positive selling and asking prices. The
    prediction is the asking price times the fitted ratio, always positive.
    Metrics compare the held-out median relative error with that of
    predicting the asking price itself.
    """
    labelled = property_df.where(is_exact(F.col("state"), "sold") & (F.col("selling_price") > 0)
                                 & (F.col("expected_price") > 0))
    labelled = _listing_features(labelled).withColumn(
        "_label", F.log(F.col("selling_price") / F.col("expected_price")))
    hold = held_out_listing(F.col("id"))
    model = _listing_pipeline("_label").fit(labelled.where(~hold))
    price = F.col("expected_price") * F.exp(F.col("_pred"))
    for_sale = _listing_features(property_df.where(is_exact(F.col("state"), "new") & (F.col("expected_price") > 0)))
    predictions = model.transform(for_sale).select("id", price.alias("predicted_price"))
    scored = model.transform(labelled).withColumn("_held", hold)
    rel = F.abs(price - F.col("selling_price")) / F.col("selling_price")
    base = F.abs(F.col("expected_price") - F.col("selling_price")) / F.col("selling_price")

    def median(error: Column) -> Column:  # a sketch of fixed size, within 0.01 % of the rank
        return F.percentile_approx(F.when(F.col("_held"), error), 0.5, 10_000)

    return Fitted(predictions, lambda: scored.agg(
        F.count_if(~F.col("_held")).alias("training_rows"),
        F.count_if(F.col("_held")).alias("held_out_rows"),
        median(rel).alias("median_relative_error"),
        median(base).alias("baseline_median_relative_error")), model)


def _offer_features(offer: DataFrame, property_df: DataFrame) -> DataFrame:
    props = property_df.select(F.col("id").alias("property_id"), F.col("expected_price").alias("_ep"),
                               "property_type_id", F.col("create_date").alias("_listed"))
    df = offer.join(props, "property_id", "left")
    ratio = F.when(F.col("_ep") > 0, F.col("price") / F.col("_ep"))
    return df.select(
        "*",
        F.coalesce(ratio, F.lit(1.0)).alias("_ratio"),
        F.log1p(F.greatest(F.col("price"), F.lit(0.0))).alias("_log_price"),
        F.coalesce(F.col("validity"), F.lit(7)).cast("double").alias("_validity"),
        F.coalesce(F.col("property_type_id").cast("string"), F.lit("none")).alias("_type"),
        F.coalesce(F.datediff(F.to_date("create_date"), F.to_date("_listed")), F.lit(0)).cast("double")
        .alias("_listing_age"))


def offer_acceptance_model(offer: DataFrame, property_df: DataFrame) -> Fitted:
    """Score pending offers by their chance of acceptance.

    Trained on decided offers: accepted (1) against refused or expired (0).
    Features describe the offer as made: its price relative to the asking
    price, its size, validity, listing type and the listing's age.
    """
    features = _offer_features(offer, property_df)
    decided = features.where(F.col("status").isin("accepted", "refused", "expired")).withColumn(
        "_label", F.when(F.col("status") == "accepted", 1.0).otherwise(0.0))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="_type", outputCol="_type_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_type_ix"], outputCols=["_type_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["_ratio", "_log_price", "_validity", "_type_vec", "_listing_age"],
                        outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_prob", regParam=0.01),
    ])
    hold = held_out(F.col("id"))
    model = pipeline.fit(decided.where(~hold))
    accept_prob = vector_to_array(F.col("_prob"))[1]
    pending = model.transform(features.where(F.col("status").isNull()))
    predictions = pending.select("id", "property_id", accept_prob.alias("acceptance_score"))
    test = model.transform(decided.where(hold))

    def measure() -> DataFrame:
        auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="_label").evaluate(test)
        return test.agg(F.count(F.lit(1)).alias("held_out_rows"), F.avg("_label").alias("held_out_accept_rate"),
                        F.lit(auc).alias("held_out_auc"))

    return Fitted(predictions, measure, model)
