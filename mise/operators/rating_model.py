"""Rating estimation from review text with Spark ML.

A linear model over hashed TF-IDF word features plus the lexicon sentiment
counts is trained on reviews that carry a rating (its ridge penalty chosen on
a validation split of those reviews) and predicts the rating of reviews that
lack one.  Featurisation and scoring are distributed Spark ML
stages; the model is small (one weight per hashed feature) and identical text
always gets the same prediction.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StopWordsRemover, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.functions.columns import conform
from mise.operators.reviews import unify_reviews, with_sentiment

# Reviews whose scrape_id is a multiple of this are held out of training for evaluation.
HOLDOUT_MODULUS = 10
HASH_FEATURES = 1 << 14
# Ridge penalties tried; the one with the lowest mean absolute error on a validation split of the
# training reviews (never the held-out ones) is used.
REG_GRID = (0.05, 0.2, 0.5)

RATING_ESTIMATOR_SCHEMA = "scrape_id bigint, pos int, predicted double"


def rating_pipeline() -> Pipeline:
    tok = RegexTokenizer(inputCol="text_in", outputCol="tokens", pattern=r"[^a-z]+", toLowercase=True)
    stop = StopWordsRemover(inputCol="tokens", outputCol="words")
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=HASH_FEATURES)
    idf = IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2)
    asm = VectorAssembler(inputCols=["tfidf", "pos_f", "neg_f", "score"], outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="overall", predictionCol="raw_pred",
                          regParam=0.05, elasticNetParam=0.0, maxIter=25)
    return Pipeline(stages=[tok, stop, tf, idf, asm, lr])


def features(reviews: DataFrame) -> DataFrame:
    s = with_sentiment(reviews)
    return s.select("*", F.coalesce("text", F.lit("")).alias("text_in"),
                    F.col("pos_hits").cast("double").alias("pos_f"), F.col("neg_hits").cast("double").alias("neg_f"))


def rating_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Predictions (clamped to 1..5) for unrated reviews and for held-out rated reviews, with the truth."""
    r = features(unify_reviews(spark, root))
    holdout = (F.col("scrape_id") % HOLDOUT_MODULUS) == 0
    rated = F.col("overall") > 0
    train = r.filter(rated & ~holdout)
    pipe = rating_pipeline()
    lr = pipe.getStages()[-1]
    grid = ParamGridBuilder().addGrid(lr.regParam, list(REG_GRID)).build()
    search = TrainValidationSplit(estimator=pipe, estimatorParamMaps=grid, trainRatio=0.8, seed=7,
                                  evaluator=RegressionEvaluator(labelCol="overall", predictionCol="raw_pred",
                                                                metricName="mae"))
    model = search.fit(train).bestModel
    target = r.filter(~rated | F.col("overall").isNull() | (rated & holdout))
    pred = model.transform(target)
    return pred.select("scrape_id", "pos", "overall", "score",
                       F.least(F.greatest(F.col("raw_pred"), F.lit(1.0)), F.lit(5.0)).alias("predicted"))


def rating_estimator(spark: SparkSession, root: str) -> DataFrame:
    """Learned star rating for reviews without one (and for the held-out rated reviews)."""
    return conform(rating_estimates(spark, root), RATING_ESTIMATOR_SCHEMA)
