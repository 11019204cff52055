"""Data quality checks for stored history."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import audits, sessions, spikes, validation
from quotelake.schema import BARS, TICKS
from quotelake.sources.dataset import Dataset


def check_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Count unknown exchange and interval codes in the live rows and the feeds.

    Run this before opening a store with ``known_codes``, as its saves and overviews fail on them.
    """
    data = Dataset(spark, folder)
    sources = {
        "stored_bars": data.live(BARS),
        "stored_ticks": data.live(TICKS),
        "bar_feed": data.feed(BARS),
        "tick_feed": data.feed(TICKS),
    }
    return validation.count_unknown_codes(sources, data.known_codes())


def audit_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Find live bars with missing, invalid or misaligned values, one row per violation.

    Saves do not validate values, so bad bars are only detected here. See
    ``audits.find_bar_violations`` for the rules.
    """
    return audits.find_bar_violations(Dataset(spark, folder).live(BARS))


def audit_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Find live ticks with no price, an invalid order book or a trade outside the price limits.

    Returns one row per violation. A price of 0 is treated as missing, while negative prices are
    valid. See ``audits.find_tick_violations`` for the rules.
    """
    return audits.find_tick_violations(Dataset(spark, folder).live(TICKS))


def bar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each minute bar series, counting only minutes when its exchange was open.

    These are the ranges to backfill. A gap can span breaks, nights and holidays, and always lies
    between the first and last live bar of its series.
    """
    data = Dataset(spark, folder)
    return sessions.find_minute_gaps(data.live(BARS), data.read("trading_sessions"))


def off_session_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Find live ticks outside their exchange's sessions, with the previous close and next open.

    These are mostly stale snapshots and would produce bars for times with no trading. Sessions are
    half-open, ``[open, close)``. If an exchange has no sessions, all of its ticks are returned.
    """
    data = Dataset(spark, folder)
    off_session = sessions.filter_off_session(
        data.live(TICKS), data.read("trading_sessions")
    )
    return off_session.select(*TICKS.key, "previous_close", "next_open", "last_price")


def check_bars_against_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each minute's tick prices fall within the range of its stored bar.

    The two tables come from different gateways, so a positive ``ticks_outside`` means that one of
    them is wrong. Bars without a priced tick are omitted.
    """
    data = Dataset(spark, folder)
    return audits.reconcile_bars_with_ticks(data.live(BARS), data.live(TICKS))


def clip_price_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect price spikes per tick series and day using iterative outlier clipping.

    One large spike inflates the deviation and masks smaller ones, so clipping repeats until no more
    outliers are found. The table is not modified.
    """
    return spikes.detect_price_spikes(Dataset(spark, folder).live(TICKS))
