"""Backtests and trading analytics on stored market data."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import breakouts, order_flow, peers
from quotelake.schema import BARS, TICKS
from quotelake.sources.dataset import Dataset


def backtest_breakout_grid(
    spark: SparkSession,
    folder: str,
    entries: tuple[int, ...] = (20, 40, 60),
    exits: tuple[int, ...] = (5, 10, 20),
) -> DataFrame:
    """Backtest a channel breakout on every bar series, for each pair of entry and exit windows.

    The strategy goes long or short one unit on a close outside the entry channel, and exits on a
    close beyond the opposite side of the exit channel. Series with no trades report zeros.
    """
    return breakouts.backtest(Dataset(spark, folder).live(BARS), entries, exits)


def consolidated_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the best bid and ask per symbol across exchanges at each tick timestamp.

    Volumes at the best price are summed. ``crossed`` flags one exchange's bid above another's ask.
    """
    return order_flow.consolidate_quotes(Dataset(spark, folder).live(TICKS))


def daily_order_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Compute buyer- and seller-initiated volume and the spread paid, per series and UTC day."""
    return order_flow.compute_daily_order_flow(Dataset(spark, folder).live(TICKS))


def correlated_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Find each instrument's top five peers on the same exchange by daily return correlation.

    These are the leading candidates for a hedge or a pair trade.
    """
    return peers.find_most_correlated_peers(Dataset(spark, folder).live(BARS))
