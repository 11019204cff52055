"""Build a back-adjusted continuous daily series from the contracts of a futures product."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lag,
    lit,
    max_by,
    product,
    regexp_extract,
    when,
)

from quotelake.functions.times import to_calendar_date, to_wall_clock
from quotelake.functions.values import is_positive
from quotelake.operators.records import first_per_key, filter_by_interval

# A futures symbol is a product code followed by the delivery year and month, as in "qva2501".
_FUTURES_SYMBOL_PATTERN = r"\A([A-Za-z]+)[0-9]{4}\z"


def build_continuous_series(bars: DataFrame, zone: str) -> DataFrame:
    """Select each product's contract with the highest open interest for every day in ``zone``.

    At each roll, all earlier closes are back-adjusted by the ratio of the new contract's close to
    the old contract's close on that day, so the roll itself produces no return.
    """
    product_key = ["product", "exchange"]
    daily_key = [*product_key, "trading_day"]
    closes = (
        filter_by_interval(bars, "d")
        .filter(
            is_positive("close_price", "open_interest")
            & col("symbol").rlike(_FUTURES_SYMBOL_PATTERN)
        )
        .groupBy(
            "symbol",
            "exchange",
            to_calendar_date(to_wall_clock("datetime", zone)).alias("trading_day"),
        )
        .agg(
            *(
                max_by(name, "datetime").alias(name)
                for name in ("close_price", "open_interest")
            )
        )
    )
    active_contracts = first_per_key(
        closes.withColumn(
            "product", regexp_extract("symbol", _FUTURES_SYMBOL_PATTERN, 1)
        ),
        daily_key,
        desc("open_interest"),
        "symbol",
    )
    previous_contract_closes = closes.selectExpr(
        "symbol AS previous", "exchange", "trading_day", "close_price AS previous_close"
    )
    # A product has one active contract per calendar day, which bounds the window partition size.
    product_window = Window.partitionBy(product_key).orderBy("trading_day")
    later_days = product_window.orderBy(desc("trading_day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    roll_ratio = when(col("rolled"), col("close_price") / col("previous_close"))
    adjustment = coalesce(product(roll_ratio).over(later_days), lit(1.0))
    return (
        active_contracts.withColumn("previous", lag("symbol").over(product_window))
        .withColumn("rolled", expr("(symbol != previous) IS TRUE"))
        .join(previous_contract_closes, ["previous", "exchange", "trading_day"], "left")
        .withColumn("adjusted_close", col("close_price") * adjustment)
        .select(*daily_key, "symbol", "close_price", "rolled", "adjusted_close")
    )
