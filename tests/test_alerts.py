"""The alert list against SQL over the tables, and each of its rules on made-up bills."""

import os

import pytest

from mise.operators.alerts import ALERT_LIST_SQL, alert_list
from mise.sources.schemas import RAW_SCHEMAS
from tests.oracle import assert_same, duck_frame


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_equals_sql(spark, data_dir, which):
    root = os.path.join(data_dir, which)
    assert_same(alert_list(spark, root).drop("message"), duck_frame(root, ALERT_LIST_SQL), ["location_id", "rank"])


def write(spark, folder, name, rows):
    """Rows of a table of which only some columns are given."""
    columns = [c.split(" ")[0] for c in RAW_SCHEMAS[name].split(", ")]
    given = spark.createDataFrame(rows)
    given.selectExpr(*[f"cast({c if c in given.columns else 'null'} as {t}) as {c}" for c, t in (
        x.split(" ", 1) for x in RAW_SCHEMAS[name].split(", "))]).select(columns).write.parquet(f"{folder}/{name}.parquet")


def test_each_rule(spark, scratch):
    bill = lambda i, location, server, status: {"receipt_id": i, "location_id": location, "server_name": server, "status": status,
                                                "opened_at": "2025-01-03 19:00:00", "net_total": 10}
    # Location 1: 5 of 100 bills void, all by Ann, who has 50; location 2: 1 of 100.
    bills = [bill(i, 1, "Ann" if i % 2 else "Bo", "Void" if i in (1, 3, 5, 7, 9) else "Closed") for i in range(100)]
    bills += [bill(100 + i, 2, "Cy", "Void" if i == 0 else "Closed") for i in range(100)]
    line = lambda i, location, hour, comp: {"line_id": i, "location_id": location, "gross": 20, "discount": -20 if comp else 0, "net": 0 if comp else 20,
                                            "created_at": f"2025-01-03 {hour}:30:00", "quantity": 1}
    # Location 1: 3 late comps are no alert, but 3.5 % of sales are; location 2: 4 late comps of 400 lines.
    lines = [line(i, 1, 23 if i < 3 else 12, i < 7) for i in range(200)] + [line(200 + i, 2, 22, i < 4) for i in range(400)]
    write(spark, scratch, "receipts", bills)
    write(spark, scratch, "receipt_lines", lines)
    got = [(r["location_id"], r["rank"], r["severity"], r["rule"], r["level"], r["subject"], r["events"]) for r in
           alert_list(spark, scratch).orderBy("location_id", "rank").collect()]
    assert got == [(1, 1, "Alert", "void_rate", "location", None, 5), (1, 2, "Alert", "void_rate", "server", "Ann", 5),
                   (1, 3, "Watch", "comp_rate", "location", None, 7), (2, 1, "Watch", "late_comps", "hour", "22:00 and later", 4)]
    assert alert_list(spark, scratch).filter("subject = 'Ann'").first()["message"] == (
        "Ann voids 10.0% of bills, against a limit of 4.0%: 5 bills worth 50.00.")
