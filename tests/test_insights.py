"""Insight texts against the figures that SQL finds, and the choice and order of recommendations."""

import calendar
import os

import pytest

from mise.operators import cross, integrity
from mise.operators.delivery import DELIVERY_VS_DINE_IN_SQL
from mise.operators.labor import LABOR_MISALIGNMENT_DAYS_SQL
from mise.operators.menu import TOP_STAR_ITEM_SQL
from tests.oracle import duck_frame


def figures(root, sql):
    """SQL rows as dictionaries, missing values as None."""
    frame = duck_frame(root, sql)
    return frame.astype(object).where(frame.notna(), None).to_dict("records")


def near(text, *values):
    """Whether the numbers in ``text`` are ``values``, up to the last digit shown."""
    shown = [w.strip("%;,.()") for w in text.split()]
    shown = [w for w in shown if w.replace(".", "", 1).isdigit()]
    return len(shown) == len(values) and all(
        abs(float(w) - float(v)) <= 0.51 * 10.0 ** -len(w.partition(".")[2]) for w, v in zip(shown, values, strict=True))


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_insights_state_the_figures(spark, data_dir, which):
    root = os.path.join(data_dir, which)
    got = {(r.location_id, r.category): r for r in cross.cross_domain_insights(spark, root).collect()}
    want = {}
    for f in figures(root, LABOR_MISALIGNMENT_DAYS_SQL):
        if f["spread"] > 0:
            want[f["location_id"], "labor"] = f["spread"], [100 * f["worst_pct"], 100 * f["best_pct"]], [
                calendar.day_name[int(f[d]) - 1] for d in ("worst_weekday", "best_weekday")]
    for f in figures(root, cross.NO_SHOW_REVENUE_IMPACT_SQL):
        if f["lost_revenue"]:
            want[f["location_id"], "reservations"] = f["lost_revenue"], [f["no_shows"], f["lost_revenue"], f["recoverable"]], []
    for f in figures(root, DELIVERY_VS_DINE_IN_SQL):
        if f["delivery_aov"] is not None and f["dine_in_check"] is not None:
            want[f["location_id"], "delivery"] = f["aov_gap"], [f["delivery_aov"], f["dine_in_check"], f["fee_per_order"] or 0], []
    for f in figures(root, TOP_STAR_ITEM_SQL):
        want[f["location_id"], "menu"] = f["net_sales"], [f["net_sales"], f["qty"]], [f["name"]]
    assert got.keys() == want.keys() and want
    for key, (metric, numbers, names) in want.items():
        row = got[key]
        detail = row.detail.removeprefix(names[0]) if row.category == "menu" else row.detail  # names of dishes may hold numbers
        assert row.metric_value == pytest.approx(float(metric)) and near(detail, *numbers), (row, numbers)
        at = [row.detail.index(name) for name in names]
        assert at == sorted(at)


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_recommendations_of_tables(spark, data_dir, which):
    root = os.path.join(data_dir, which)
    raised = {}
    for f in figures(root, integrity.OPERATIONAL_FLAGS_SQL):
        if f["severity"] != "OK":
            raised.setdefault(f["location_id"], []).append((1 if f["severity"] == "CRITICAL" else 2, 0, f["rule"]))
    order = [metric for metric, _, _ in cross.BENCHMARKS]
    for f in figures(root, cross.BENCHMARK_FINDINGS_SQL):
        if f["status"] == "miss":
            raised.setdefault(f["location_id"], []).append((3, order.index(f["metric"]), f["metric"]))
    want = []
    for location, topics in raised.items():
        chosen = {}
        for _, _, topic in sorted(topics):
            chosen.setdefault("delivery_net_margin" if topic == "delivery_margin" else topic, topic)
        want += [(location, i, topic, cross.ADVICE[topic]) for i, topic in enumerate([*chosen.values()][:5], 1)]
    got = cross.recommendations(spark, root).select("location_id", "priority", "topic", "recommendation").collect()
    assert sorted(map(tuple, got)) == sorted(want) and want


def test_recommendations_of_made_up_findings(spark):
    flags = spark.createDataFrame([
        (1, "void_rate", "WARNING"), (1, "refund_rate", "CRITICAL"), (1, "delivery_margin", "WARNING"), (2, "none", "OK"), (3, "none", "OK")],
        "location_id long, rule string, severity string")
    missed = ["no_show_rate", "delivery_net_margin", "splh", "tip_rate", "avg_check"]
    benchmarks = spark.createDataFrame([(1, m, "miss") for m in missed] + [(2, "splh", "miss"), (2, "tip_rate", "no data"), (3, "splh", "pass")],
                                       "location_id long, metric string, status string")
    got = cross.recommendations_of(flags, benchmarks).orderBy("location_id", "priority").collect()
    assert [(r.location_id, r.priority, r.source, r.topic) for r in got] == [
        (1, 1, "flag", "refund_rate"), (1, 2, "flag", "delivery_margin"), (1, 3, "flag", "void_rate"),
        (1, 4, "benchmark", "avg_check"), (1, 5, "benchmark", "tip_rate"), (2, 1, "benchmark", "splh")]
