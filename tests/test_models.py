"""Held-out accuracy of the rating estimator."""

from pyspark.sql import functions as F

from mise.operators import rating_model


def test_rating_estimator_beats_sentiment_estimate(spark, sf001):
    p = rating_model.rating_estimates(spark, sf001)
    held = p.filter((F.col("scrape_id") % 10 == 0) & (F.col("overall") > 0))
    est = F.when(F.col("score") != 0, F.round((F.col("score") + 1) * 2 + 1, 1)).otherwise(F.lit(3.0))
    r = held.agg(F.avg(F.abs(F.col("predicted") - F.col("overall"))).alias("model"),
                 F.avg(F.abs(est - F.col("overall"))).alias("base"), F.count("*").alias("n")).first()
    assert r["n"] > 0
    assert r["model"] <= r["base"]
    preds = rating_model.rating_estimator(spark, sf001).collect()
    assert all(1.0 <= x["predicted"] <= 5.0 for x in preds)
