"""How many accounts will churn, from how accounts moved from month to month so far."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentia.functions.dates import utc_month
from retentia.functions.measures import mean
from retentia.operators.history import monthly_states
from retentia.schema import KEY

MONTHS_AHEAD = 12
CHURNED = (True, None)


def monthly_moves(extract: DataFrame) -> DataFrame:
    """How often accounts went from one state to another within a month.

    A state is ``gone`` and, for accounts that aren't, ``contract``; from is
    where an account was at a month's end and to is where it was a month later.
    Months without exports of an account count as staying.
    """
    state = F.struct("gone", F.when(~F.col("gone"), F.col("Contract")).alias("contract"))
    states = monthly_states(extract).select(KEY, "month", state.alias("state"))
    order = Window.partitionBy(KEY).orderBy("month")
    after = F.lead(F.struct("month", "state")).over(order).alias("after")
    last = extract.agg(F.max(utc_month("extracted_at"))).scalar()
    lasting = states.select("month", "state", after).withColumn("until", F.coalesce("after.month", F.add_months(last, 1)))
    stays = F.struct(F.col("state").alias("to"), (F.months_between("until", "month").cast("long") - 1).alias("n"))
    move = F.when(F.col("after").isNotNull(), F.struct(F.col("after.state").alias("to"), F.lit(1).cast("long").alias("n")))
    rows = lasting.select(F.col("state").alias("from"), F.explode(F.array_compact(F.array(stays, move))).alias("move"))
    return rows.groupBy("from", "move.to").agg(F.sum("move.n").alias("n")).filter("n > 0")


def churn_chances(moves: list[tuple[tuple, tuple, int]], months: int) -> list[tuple[str | None, int, float]]:
    """(contract, months ahead, chance to be churned then) for each contract that is moved from or to.

    A state that nothing was seen to leave or stay in is never left.
    """
    seen: dict[tuple, dict[tuple, int]] = defaultdict(dict)
    for start, end, n in moves:
        seen[start][end] = n
    states = set(seen) | {end for _, end, _ in moves} | {CHURNED}
    rates = {s: {t: n / sum(seen[s].values()) for t, n in seen[s].items()} if s in seen else {s: 1.0} for s in states}
    chance = {s: float(s == CHURNED) for s in states}
    found = []
    for month in range(1, months + 1):
        chance = {s: sum(rate * chance[t] for t, rate in rates[s].items()) for s in states}
        found += [(s[1], month, p) for s, p in chance.items() if s != CHURNED]
    return found


def churn_forecast(extract: DataFrame, accounts: DataFrame, months: int = MONTHS_AHEAD) -> DataFrame:
    """Expected churned accounts and lost monthly revenue of each contract, for each month ahead.

    ``accounts`` are the clean accounts of ``extract``; those not churned are the start.
    """
    spark = extract.sparkSession
    # One row for each pair of states: contracts, no contract, churned.
    moves = [((r["from"]["gone"], r["from"]["contract"]), (r["to"]["gone"], r["to"]["contract"]), r["n"]) for r in monthly_moves(extract).toLocalIterator()]
    chances = spark.createDataFrame(churn_chances(moves, months), "contract string, months_ahead int, chance double")
    active = accounts.filter(~F.coalesce(F.col("Churn_Binary") == 1, F.lit(False)))
    start = active.groupBy("Contract").agg(F.count("*").alias("active_accounts"), mean("MonthlyCharges").alias("bill"))
    churned = F.col("active_accounts") * F.coalesce("chance", F.lit(0.0))
    start = start.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(months))))
    # A contract that nobody has had for a month yet has no chances: its accounts stay.
    rows = start.join(chances, start["Contract"].eqNullSafe(chances["contract"]) & (F.col("ahead") == F.col("months_ahead")), "left")
    return rows.select(start["Contract"], F.col("ahead").alias("months_ahead"), "active_accounts", churned.alias("expected_churned"), (churned * F.col("bill")).alias("expected_mrr_lost"))
