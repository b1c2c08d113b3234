"""Coin prices against other sources: live ticks and forex rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxpulse.functions.numeric import pct_change
from fxpulse.functions.times import seconds_between
from fxpulse.operators.as_of import last_at_or_before
from fxpulse.operators.rates import CRYPTO_SOURCE, FOREX_BASE, FOREX_SOURCE


def snapshot_stream_check(crypto_rates: DataFrame, ticks: DataFrame) -> DataFrame:
    """Each daily crypto rate next to the coin's last tick at the moment the
    snapshot was taken, with the tick's age and the difference in percent.
    Rates without such a tick stay with nulls. ``ticks`` are raw ticks with
    their ``broker_time``."""
    rates = crypto_rates.select("run_date", "currency_pair", "rate", F.col("ingested_at").cast("timestamp").alias("_at"))
    events = ticks.select(
        F.concat("coin", F.lit("/USD")).alias("currency_pair"), "event_time", "broker_time", "kafka_partition", "kafka_offset", "price_usd"
    )
    order = ["event_time", "broker_time", "kafka_partition", "kafka_offset"]
    found = last_at_or_before(rates, events, "currency_pair", "_at", order, ["price_usd"])
    price = F.col("event.price_usd")
    return found.select(
        "run_date",
        "currency_pair",
        "rate",
        price.alias("tick_price"),
        seconds_between(F.col("_at"), F.col("event.event_time")).alias("tick_age_s"),
        pct_change(F.col("rate"), price).alias("pct_diff"),
    )


def coin_prices_in_currencies(typed: DataFrame) -> DataFrame:
    """Every stored coin rate in euro and all other forex currencies.

    A currency's rate of a day serves all days up to its next one, so weekends
    and gaps take the last date that has both the euro's dollar rate and the
    currency's. Each such stretch is unfolded into its days, a few rows per
    currency, and coins join on the day.
    """
    stands = F.max_by("rate", F.struct("transformed_at", "id")).alias("rate")
    rates = typed.where(F.col("rate_date").isNotNull() & (F.col("rate") > 0)).groupBy("source", "currency_pair", "rate_date").agg(stands)
    pair, rate = F.col("currency_pair"), F.col("rate").cast("double")
    coins = rates.where((F.col("source") == CRYPTO_SOURCE) & pair.rlike(r"(?s)^.+/USD\z")).select(
        F.regexp_replace(pair, r"/USD\z", "").alias("coin"), "rate_date", rate.alias("_coin")
    )
    forex = rates.where((F.col("source") == FOREX_SOURCE) & pair.startswith(f"{FOREX_BASE}/")).select(
        F.substring(pair, 5, 1 << 30).alias("currency"), F.col("rate_date").alias("fx_date"), rate.alias("_per_euro")
    )
    dollars = forex.where("currency = 'USD'").select("fx_date", F.col("_per_euro").alias("_dollars"))
    euro = dollars.select(F.lit(FOREX_BASE).alias("currency"), "fx_date", F.lit(1.0).alias("_per_euro"), "_dollars")
    legs = forex.where(~F.col("currency").isin("USD", FOREX_BASE)).join(dollars, "fx_date").unionByName(euro)
    following = F.lead("fx_date").over(Window.partitionBy("currency").orderBy("fx_date"))
    last_day = coins.agg(F.max("rate_date")).scalar()
    until = F.least(F.coalesce(F.date_sub(following, 1), last_day), last_day)
    days = (
        legs.withColumn("_until", until)
        .where(F.col("_until") >= F.col("fx_date"))
        .withColumn("rate_date", F.explode(F.sequence("fx_date", "_until")))
    )
    return coins.join(days, "rate_date").select(
        "coin", "currency", "rate_date", "fx_date", (F.col("_coin") / F.col("_dollars") * F.col("_per_euro")).alias("price")
    )
