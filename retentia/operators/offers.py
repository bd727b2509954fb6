"""Which retention offer should save the most, judged by how similar accounts churn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentia.operators.segments import is_retained

LEAST_PEERS = 30
NO_OFFER = "None"
PEER_COLUMNS = ["Contract", "InternetService", "OnlineSecurity", "TechSupport", "payment"]
#: Offers in order of preference: whom they are for, and what they change.
OFFERS = [
    ("Annual contract", {"Contract": "Month-to-month"}, {"Contract": "One year"}),
    ("Security and support", {"InternetService": "Fiber optic"}, {"OnlineSecurity": "Yes", "TechSupport": "Yes"}),
    ("Automatic payment", {"payment": "Electronic check"}, {"payment": "automatic"}),
]


def _peers(changes: dict[str, str]) -> Column:
    """What peers have in common, after the changes; null is a value like any other."""
    return F.array(*[F.lit(changes[c]) if c in changes else F.coalesce(c, F.lit("")) for c in PEER_COLUMNS])


def best_retention_offer(accounts: DataFrame) -> DataFrame:
    """The offer with the largest yearly saving for each active account, or none if nothing is saved."""
    automatic = F.col("PaymentMethod").isin("Bank transfer (automatic)", "Credit card (automatic)")
    accounts = accounts.withColumn("payment", F.when(automatic, "automatic").otherwise(F.col("PaymentMethod")))
    rate = F.count_if(F.col("Churn_Binary") == 1) / F.count("*")
    # A row for each combination of the columns' few values.
    rates = accounts.groupBy(*PEER_COLUMNS).agg(F.count("*").alias("peers"), rate.alias("rate"))
    targets = rates.filter(F.col("peers") >= LEAST_PEERS).select(_peers({}).alias("target"), F.col("rate").alias("offer_rate"))

    open_offers = []
    for i, (name, held, changes) in enumerate(OFFERS):
        fits = F.lit(True)
        for c, value in held.items():
            fits &= F.col(c).eqNullSafe(F.lit(value))
        open_offers.append(F.when(fits, F.struct(F.lit(-i).alias("order"), F.lit(name).alias("offer"), _peers(changes).alias("target"))))
    offered = rates.select(_peers({}).alias("own"), F.explode(F.array_compact(F.array(*open_offers))).alias("o")).select("own", "o.*")
    offers = offered.join(targets, "target").groupBy("own").agg(F.collect_list(F.struct("order", "offer", "offer_rate")).alias("offers"))
    known = rates.select(_peers({}).alias("own"), F.col("rate").alias("current_rate")).join(offers, "own", "left")

    yearly = 12 * F.coalesce("MonthlyCharges", F.lit(0)).cast("double")
    saved = F.transform("offers", lambda o: F.struct((yearly * (F.col("current_rate") - o["offer_rate"])).alias("saving"), o["order"].alias("order"), o["offer"].alias("offer"), o["offer_rate"].alias("offer_rate")))
    active = accounts.filter(is_retained()).select("customerID", "MonthlyCharges", _peers({}).alias("own")).join(known, "own")
    best = active.select("customerID", "current_rate", F.array_max(F.filter(saved, lambda o: o["saving"] > 0)).alias("best"))
    return best.select(
        "customerID",
        F.coalesce("best.offer", F.lit(NO_OFFER)).alias("offer"),
        "current_rate",
        F.coalesce("best.offer_rate", "current_rate").alias("offer_rate"),
        F.coalesce("best.saving", F.lit(0.0)).alias("saving"),
    )
