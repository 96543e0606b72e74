"""Forecast, mention summaries, review cards and the reporting period, on values."""

import datetime

import pytest
from pyspark.sql import functions as F

from mise.operators import losses, monthly, staffing
from mise.operators.mention_summaries import summaries_of
from mise.operators.reviews import accepted_cards
from mise.sources import landed
from mise.sources.outputs import read_latest
from mise.sources.raw import read_raw, table_path


def test_forecast_beats_repeating_a_week(spark, sf001):
    forecast = {(r.location_id, r.day): r for r in staffing.sales_forecast(spark, sf001).collect()}
    sales = {(r.location_id, r.business_date): float(r.net) for r in landed.closed_bills(spark, sf001).groupBy(
        "location_id", "business_date").agg(F.sum("net_total").alias("net")).collect()}
    last = max(day for _, day in sales)
    tested = [r for r in forecast.values() if r.kind == "test"]
    assert {(r.day - last).days for r in tested} == set(range(-27, 1))
    assert {(r.day - last).days for r in forecast.values() if r.kind == "future"} == set(range(1, 29))
    ours = repeated = 0.0
    for r in tested:
        actual = sales.get((r.location_id, r.day), 0.0)
        weeks = ((r.day - last).days + 27) // 7 + 1
        ours += (r.predicted - actual) ** 2
        repeated += (sales.get((r.location_id, r.day - datetime.timedelta(weeks=weeks)), 0.0) - actual) ** 2
    assert ours < repeated


def test_later_bills_leave_test_days_alone(spark, odd, scratch):
    last = landed.closed_bills(spark, odd).agg(F.max("business_date")).first()[0]
    late = F.to_date("opened_at") > F.lit(last - datetime.timedelta(days=28))
    changed = read_raw(spark, odd, "receipts").withColumn(
        "net_total", F.when(late, F.col("net_total") * 3).otherwise(F.col("net_total")).cast("decimal(18,2)"))
    changed.write.parquet(table_path(scratch, "receipts"))
    tested = [{(r.location_id, r.day): round(r.predicted, 6) for r in staffing.sales_forecast(spark, root).filter(
        "kind = 'test'").collect()} for root in (odd, scratch)]
    assert tested[0] == tested[1]


def test_summaries_quote_the_nearest_tone(spark):
    # Made-up reviews and mentions.
    mentions = spark.createDataFrame(
        [(1, "food_items", 1, "fish & chips", 5, -0.8), (1, "drinks", 1, "cola", 2, None)],
        "location_id long, kind string, rank int, name_key string, mentions long, sentiment double")
    reviews = spark.createDataFrame(
        [(1, "The fish & chips was amazing! The Fish chips was terrible. We left."), (2, "The cola was great.")],
        "location_id long, clean_text string")
    found = {r.name_key: r for r in summaries_of(mentions, reviews).collect()}
    assert found["fish & chips"].quotes == 2
    assert found["fish & chips"].quote == "The Fish chips was terrible."
    assert found["cola"].summary == "Cola: 2 mentions, unrated overall."


def test_cards_keep_the_longest_text(spark):
    # Made-up cards: two scrapes of one, two without a name, one with next to no text.
    rows = [(1, 0, "Ann", "Good soup"), (2, 0, "Ann", "  Good soup, slow service "), (2, 1, None, "Nice enough place"),
            (2, 2, None, "Nice enough place"), (2, 3, "Bo", "ok         "), (2, 4, "Cy", None)]
    reviews = spark.createDataFrame(
        [(s, p, 1, "Inn", "mapsite", name, "2025-01-03", text) for s, p, name, text in rows],
        "scrape_id long, pos int, location_id long, restaurant_name string, platform string, reviewer string, "
        "date_text string, text string")
    found = sorted((r.text, r.candidates) for r in accepted_cards(reviews).collect())
    assert found == [("Good soup, slow service", 2), ("Nice enough place", 1), ("Nice enough place", 1)]


@pytest.mark.parametrize("start, end", [(datetime.date(2024, 11, 1), datetime.date(2024, 12, 31)), (datetime.date(2024, 12, 1), None)])
def test_period_of_whole_months(spark, odd, start, end):
    """Whole months have the same figures with and without a period, but for the first one's change."""
    every = monthly.monthly_report(spark, odd).filter(F.col("month") >= F.lit(start))
    if end:
        every = every.filter(F.col("month") <= F.lit(end))
    rows = lambda df: {(r.location_id, r.month): (r.net_sales, r.bills, r.labor_cost, r.food_cost) for r in df.collect()}
    found = monthly.monthly_report(spark, odd, start, end)
    assert rows(found) == rows(every) != {}
    assert found.filter((F.col("month") == F.lit(start)) & F.col("sales_change").isNotNull()).count() == 0


def test_mismatches_are_written(spark, odd, scratch):
    losses.write_mismatches(spark, odd, scratch)
    days = losses.money_reconciliation(spark, odd)
    either = losses.reconciled_bills(spark, odd).filter("lines_net <> net_total or paid <> due").count()
    assert read_latest(spark, f"{scratch}/bills").count() == either
    assert days.agg(F.sum("bills")).first()[0] == losses.reconciled_bills(spark, odd).count()
