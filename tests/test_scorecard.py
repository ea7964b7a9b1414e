"""The scorecard of landed files counts each file's dropped repeats from few columns."""

import datetime as dt

from retailflow.plans import quality


def test_repeats_are_counted_for_the_file_that_landed_later(spark):
    first, later = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 2)
    rows = [("O1", 1, "b.csv", first), ("O1", 1, "a.csv", later), ("O1", 2, "a.csv", later), ("O2", 1, "a.csv", first), ("O2", 1, "b.csv", first)]
    items = spark.createDataFrame(
        [(*row, "C1", "P1", "1", "2.00", "5%", None, "a long note made up for the test") for row in rows],
        "order_id string, item_seq int, source_file string, arrival timestamp, customer_id string, product_id string, quantity string, "
        "unit_price string, discount_pct string, _rescued_data string, gift_note string")
    card = quality.quality_scorecard_by_file(items)
    assert {r.source_file: (r.row_count, r.dropped_repeat_rows) for r in card.collect()} == {"a.csv": (3, 1), "b.csv": (2, 1)}
    sorts = [line for line in card._jdf.queryExecution().sparkPlan().toString().splitlines() if "WindowGroupLimit" in line]
    assert sorts and not any(column in line for line in sorts for column in ("gift_note", "unit_price"))
