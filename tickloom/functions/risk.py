"""Risk metrics computed over a short array of prices in a single row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    expr,
    greatest,
    least,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    zip_with,
)

from tickloom.functions.numeric import ColumnOrName, relative_change


def array_volatility(prices: ColumnOrName) -> Column:
    """Compute the population standard deviation of simple returns; null if no return is defined."""

    def update_moments(moments: Column, value: Column) -> Column:
        # Welford's update, which stays exact when all returns are equal.
        count = moments["count"] + 1
        delta = value - moments["mean"]
        mean = moments["mean"] + delta / count
        sum_squares = moments["squares"] + delta * (value - mean)
        return struct(
            count.alias("count"), mean.alias("mean"), sum_squares.alias("squares")
        )

    next_prices = F.slice(prices, 2, size(prices))
    return aggregate(
        array_compact(zip_with(next_prices, prices, relative_change)),
        expr("named_struct('count', 0D, 'mean', 0D, 'squares', 0D)"),
        update_moments,
        lambda moments: sqrt(try_divide(moments["squares"], moments["count"])),
    )


def array_max_drawdown(prices: ColumnOrName) -> Column:
    """Compute maximum drawdown relative to the running peak; null for fewer than two prices or if every peak is 0."""

    def update_drawdown(acc: Column, price: Column) -> Column:
        peak = greatest(acc["peak"], price)
        drawdown = least(acc["fall"], relative_change(price, peak))
        return struct(peak.alias("peak"), drawdown.alias("fall"))

    initial_state = expr("named_struct('peak', double(NULL), 'fall', double(NULL))")
    max_drawdown = aggregate(
        prices, initial_state, update_drawdown, lambda acc: F.abs(acc["fall"])
    )
    return when(size(prices) >= 2, max_drawdown)
