"""The cash forecast on made-up branches with known seasons, and on held-out days."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerstack.operators import forecast
from ledgerstack.plans import jobs

FACT = "TransactionID long, BranchID long, TransactionDate timestamp_ntz, Amount int, TransactionType string"


@pytest.mark.parametrize("as_of", [dt.date(2024, 7, 1), dt.date(2024, 9, 15), dt.date(2024, 11, 30)])
def test_beats_repeating_the_last_week(spark, data_dir, as_of):
    fact = jobs.gold(spark, f"{data_dir}/sf0.001")["FactTransaction"]
    errors = forecast.forecast_errors(fact, as_of).agg(F.avg("ForecastError"), F.avg("LastWeekError")).first()
    assert errors[0] < 0.9 * errors[1]
    # later transactions play no part
    cut = fact.where(F.col("TransactionDate") < F.lit(as_of + dt.timedelta(days=1)))
    a, b = (sorted(map(tuple, forecast.cash_forecast(f, as_of=as_of).select("BranchID", "Date", F.round("NetCashFlow", 3)).collect())) for f in (fact, cut))
    assert a == b
