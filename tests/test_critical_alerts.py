"""Alerts don't depend on the order in which states arrive, nor on where the stream was cut."""

from __future__ import annotations

import datetime as dt
import random

from retentia.schema import RAW_COLUMNS, RAW_SCHEMA
from retentia.streaming.critical_alerts import apply_batch, read_alerts, start_critical_alerts

START = dt.datetime(2024, 3, 1)


def state(key, day, critical, loaded=None, **values):
    row = dict.fromkeys(RAW_COLUMNS, "No") | {"customerID": key, "Contract": "Month-to-month", "tenure": "12", "MonthlyCharges": "65.00" if critical else "64.99"} | values
    return (*(row[c] for c in RAW_COLUMNS), START + dt.timedelta(days=day), START + dt.timedelta(days=loaded if loaded is not None else day))


def found(spark, root):
    return sorted((r["customerID"], (r["since"] - START).days) for r in read_alerts(spark, root).collect())


def test_late_states_add_move_and_withdraw_alerts(spark, scratch):
    def apply(batch, *rows):
        apply_batch(spark, spark.createDataFrame(list(rows), RAW_SCHEMA), batch, scratch)
        return found(spark, scratch)

    assert apply(0, state("a", 5, True), state("a", 6, True), state("b", 5, False), state("c", 5, True, Churn="Yes"), state("d", 5, True, tenure="13")) == [("a", 5)]
    assert apply(1, state("a", 3, True, 7), state("b", 6, True), state("a", 6, True, 7)) == [("a", 3), ("b", 6)]  # moved; b is new
    assert apply(2, state("a", 4, False, 8)) == [("a", 3), ("a", 5), ("b", 6)]
    assert apply(3, state("b", 6, False, 9), state("b", 5, False)) == [("a", 3), ("a", 5)]  # corrected
    assert apply(2, state("a", 4, False, 8)) == [("a", 3), ("a", 5)]  # run again after a stop
    alert = read_alerts(spark, scratch).filter("customerID = 'a'").orderBy("since").first()
    assert (alert["contact_by"] - alert["since"], float(alert["annual_value"]), alert["tenure"]) == (dt.timedelta(hours=48), 780.0, 12)


def test_any_order_and_a_restart_give_the_same_alerts(spark, scratch):
    choose = random.Random(3)
    rows = [state(f"k{choose.randrange(6)}", choose.randrange(15), choose.random() < 0.5, 20 + i) for i in range(120)]
    expected = []
    last = {}
    for row in rows:
        last[row[0], row[-2]] = row[RAW_COLUMNS.index("MonthlyCharges")] == "65.00"
    for key in sorted({key for key, _ in last}):
        before = False
        for (_, when), critical in sorted(item for item in last.items() if item[0][0] == key):
            if critical and not before:
                expected.append((key, (when - START).days))
            before = critical
    choose.shuffle(rows)
    for part in (rows[:50], rows[50:] + rows[:9]):
        spark.createDataFrame(part, RAW_SCHEMA).repartition(2).write.mode("append").parquet(f"{scratch}/in")
        start_critical_alerts(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/checkpoint", files_per_batch=1).awaitTermination()
    assert found(spark, f"{scratch}/out") == expected
