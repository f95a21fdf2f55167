"""A sale-price model: make, family, year, mileage and transmission to price.

Spark ML fits a regression on log price over one-hot make and family, year,
mileage (with a missing-mileage flag) and a manual flag. Rows are split into
training and held-out sets by a hash of the listing key, so the split is the
same on every run and independent of partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hammerline.functions.models import model_family
from hammerline.functions.text import fold
from hammerline.lineage import materialize
from hammerline.operators.medians import medians
from hammerline.schemas import KEY

HOLDOUT_BUCKETS = 5  # one bucket in five is held out
NO_FAMILY = "(none)"


def model_inputs(listings: DataFrame) -> DataFrame:
    return listings.select(
        *KEY,
        "sale_price",
        F.coalesce(F.col("sold") & (F.col("sale_price") > 0), F.lit(False)).alias("has_price"),
        F.coalesce(fold(F.col("make")), F.lit("")).alias("make_f"),
        F.coalesce(model_family(F.col("make"), F.col("model_raw")), F.lit(NO_FAMILY)).alias("family"),
        F.col("year").cast("double").alias("year_f"),
        F.coalesce(F.col("mileage"), F.lit(-1)).cast("double").alias("mileage_f"),
        F.col("mileage").isNull().cast("double").alias("mileage_missing"),
        (F.col("transmission") == "manual").cast("double").alias("manual"),
        F.log1p(F.coalesce("sale_price", F.lit(0)).cast("double")).alias("label"),
        (F.pmod(F.xxhash64(*KEY), F.lit(HOLDOUT_BUCKETS)) == 0).alias("held_out"),
    ).fillna({"year_f": 0.0, "manual": 0.0})


def fit_and_score(listings: DataFrame) -> DataFrame:
    """Fit on the training split; return a prediction for every listing.

    Only sold listings teach the model: the price of an unsold one is its highest bid.
    Columns: key, sale_price, predicted_price, held_out. Predictions are null when
    there is nothing to learn from.
    """
    scored = _scored(model_inputs(listings))
    return scored.select(*KEY, "sale_price", F.round("estimate").cast("bigint").alias("predicted_price"), "held_out")


def _scored(data: DataFrame) -> DataFrame:
    """``data`` with the model's ``estimate`` of each price."""
    training = data.where(F.col("has_price") & ~F.col("held_out"))
    if training.isEmpty():
        return data.withColumn("estimate", F.lit(None).cast("double"))
    stages = [
        StringIndexer(inputCols=["make_f", "family"], outputCols=["make_i", "family_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["make_i", "family_i"], outputCols=["make_v", "family_v"], handleInvalid="keep"),
        VectorAssembler(
            inputCols=["make_v", "family_v", "year_f", "mileage_f", "mileage_missing", "manual"],
            outputCol="features",
        ),
        GBTRegressor(featuresCol="features", labelCol="label", maxIter=30, maxDepth=4, minInstancesPerNode=20, subsamplingRate=0.7, seed=7),
    ]
    model = Pipeline(stages=stages).fit(training)
    return model.transform(data).withColumn("estimate", F.expm1("prediction"))


def accuracy_by_family(listings: DataFrame) -> DataFrame:
    """Median relative error of held-out sale prices per model family.

    ``baseline_error`` is the error of always answering the median training price;
    a model worth using stays below it. Both are null for families without held-out sales.
    """
    family = F.when(F.col("family") == NO_FAMILY, "other").otherwise(F.col("family")).alias("model_family")
    sales = materialize(_scored(model_inputs(listings).where("has_price")).select(family, "held_out", "sale_price", "estimate"))
    typical = medians(sales.where(~F.col("held_out")).withColumn("all", F.lit(0)), ["all"], "sale_price").first()
    estimates = {"median_error": F.col("estimate"), "baseline_error": F.lit(typical and typical["median"]).cast("double")}
    error = lambda estimate: F.abs(estimate - F.col("sale_price")) / F.col("sale_price")
    errors = F.explode(F.array(*(F.struct(F.lit(name).alias("kind"), error(e).alias("error")) for name, e in estimates.items())))
    errors = medians(sales.where("held_out").select("model_family", errors.alias("e")).select("model_family", "e.*"), ["model_family", "kind"], "error")
    counts = sales.groupBy("model_family").agg(
        F.count(F.lit(1)).alias("sold_listings"), F.count_if(~F.col("held_out")).alias("trained_on"), F.count_if("held_out").alias("held_out")
    )
    by_family = errors.groupBy("model_family").agg(*(F.max(F.when(F.col("kind") == name, F.col("median"))).alias(name) for name in estimates))
    return counts.join(by_family, "model_family", "left")
