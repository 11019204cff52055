"""Order flow analytics: consolidated best quotes across exchanges and trade side classification."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from quotelake.functions.times import to_calendar_date
from quotelake.functions.values import is_positive, is_quoted
from quotelake.operators.joins import skew_aware_join
from quotelake.operators.ordered import last_before, with_running_aggregates
from quotelake.schema import INSTRUMENT_COLUMNS
from quotelake.workspace import materialize_if_large


def consolidate_quotes(ticks: DataFrame) -> DataFrame:
    """Return each symbol's best bid and ask across exchanges at each tick time, without lookahead.

    Each exchange contributes its latest tick of the same UTC day. On days with a single exchange,
    ticks pass through without a shuffle; otherwise they are copied per exchange for an as-of join.
    """
    day_keys = ["symbol", "day"]
    book = struct(
        "exchange", _top_of_book("bid").alias("bid"), _top_of_book("ask").alias("ask")
    )
    quotes = ticks.select(
        "symbol",
        "datetime",
        to_calendar_date("datetime").alias("day"),
        book.alias("book"),
    )
    venues = quotes.groupBy(day_keys).agg(collect_set("book.exchange").alias("venues"))
    quotes = skew_aware_join(
        quotes, venues.filter("size(venues) > 1"), day_keys, "left"
    )
    single_venue = quotes.filter("venues IS NULL").selectExpr(
        "symbol", "datetime", "array(book) AS books"
    )

    exploded = quotes.withColumn("venue", explode("venues")).drop("venues")
    is_other_venue = expr("venue != book.exchange")
    exploded = exploded.withColumns(
        {"foreign": is_other_venue, "book": when(~is_other_venue, col("book"))}
    )
    order_cols = ["datetime", "foreign"]
    filled = with_running_aggregates(
        exploded, [*day_keys, "venue"], order_cols, last=last_before("book")
    )
    multi_venue = filled.groupBy("symbol", "datetime").agg(
        collect_set(coalesce("book", "last"))
    )
    best_quotes = single_venue.union(multi_venue).select(
        "symbol", "datetime", *_best("bid"), *_best("ask")
    )
    return best_quotes.withColumn("crossed", expr("(best_bid > best_ask) IS TRUE"))


def compute_daily_order_flow(ticks: DataFrame) -> DataFrame:
    """Compute buy, sell and unsigned volume, VWAP and effective spread per instrument and UTC day.

    A trade at or above the previous tick's ask is a buy, and one at or below its bid is a sell.
    Other trades fall back to the tick rule: the sign of that day's last trade price change, if any.
    """
    day_keys = [*INSTRUMENT_COLUMNS, "utc_day"]
    is_valid_quote = is_positive("bid_price_1", "ask_price_1") & expr(
        "bid_price_1 < ask_price_1"
    )
    quote = struct(
        *(when(is_valid_quote, col(f"{n}_price_1")).alias(n) for n in ("bid", "ask"))
    )
    ticks = ticks.select(
        *INSTRUMENT_COLUMNS,
        "datetime",
        to_calendar_date("datetime").alias("utc_day"),
        when(is_positive("last_price", "last_volume"), col("last_price")).alias(
            "price"
        ),
        col("last_volume").alias("size"),
        quote.alias("quote"),
    )
    running_aggs = {"met": last_before("quote"), "previous": last_before("price")}
    trades = with_running_aggregates(
        ticks, day_keys, ["datetime"], **running_aggs
    ).filter("price IS NOT NULL")
    direction_sql = "nullif(sign(price - previous), 0) AS move"
    trades = materialize_if_large(
        trades.selectExpr(
            *day_keys, "datetime", "price", "size", "met.*", direction_sql
        )
    )
    side_sql = "coalesce(CASE WHEN price >= ask THEN 1 WHEN price <= bid THEN -1 END, move, moved, 0)"
    return (
        with_running_aggregates(
            trades, day_keys, ["datetime"], moved=last_before("move")
        )
        .withColumns({"side": expr(side_sql), "mid": expr("(bid + ask) / 2")})
        .groupBy(day_keys)
        .agg(
            count("*").alias("trade_count"),
            expr("sum(if(side = 1, size, 0)) AS buy_volume"),
            expr("sum(if(side = -1, size, 0)) AS sell_volume"),
            expr("sum(if(side = 0, size, 0)) AS unsigned_volume"),
            expr("sum(price * size) / sum(size) AS vwap"),
            expr(
                "sum(size * 20000 * abs(price - mid) / mid) / sum(nvl2(mid, size, NULL))"
            ).alias("effective_spread_bps"),
        )
    )


def _top_of_book(side: str) -> Column:
    """Return the level 1 price and volume for one side of the book, or null if it is not quoted."""
    price_col = f"{side}_price_1"
    volume_col = f"{side}_volume_1"
    top_level = struct(col(price_col).alias("price"), col(volume_col).alias("volume"))
    return when(is_quoted(price_col) & is_positive(volume_col), top_level)


def _best(side: str) -> list[Column]:
    """Return the best price in ``books``, its total volume and its first exchange by name."""
    best_price = (array_max if side == "bid" else array_min)(f"books.{side}.price")
    best_books = sort_array(
        F.filter("books", lambda book: book[side].price == best_price)
    )
    volume = aggregate(best_books, lit(0.0), lambda acc, book: acc + book[side].volume)
    return [
        best_price.alias(f"best_{side}"),
        when(best_price.isNotNull(), volume).alias(f"{side}_volume"),
        get(best_books, 0).exchange.alias(f"{side}_exchange"),
    ]
