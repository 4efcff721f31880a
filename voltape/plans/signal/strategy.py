"""The parameters and rules of the momentum strategy."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from voltape.functions.numbers import exceeds, falls_below
from voltape.functions.times import HOUR, floor_time, shift_time
from voltape.kernels.scans import Ema, Scan, VolumeVwap
from voltape.names import EXECUTED, PERIOD
from voltape.operators.timeline import SnapshotSchedule
from voltape.plans.load.as_known import DEADLINE
from voltape.plans.load.error import LOAD_SERIES
from voltape.plans.spot.hourly import SPOT_SERIES

HOURLY_PRODUCT = "XBID_Hour_Power"
INDICATORS = ["vwap_short", "vwap_long", "ema_short", "ema_long"]


def has_momentum(
    vwap_short: str, vwap_long: str, ema_short: str, ema_long: str, threshold: float
) -> Column:
    """Return true where both indicator pairs trend up and the short VWAP exceeds ``spot``; never null."""
    is_uptrend = exceeds(vwap_short, col(vwap_long) + threshold) & exceeds(
        ema_short, col(ema_long)
    )
    return coalesce(is_uptrend & exceeds(vwap_short, col("spot")), lit(False))


@dataclass(frozen=True)
class Strategy:
    """Buy a delivery hour whose price is rising above spot while grid load appears under-forecast.

    Attributes:
        short_window, long_window: The lookback volumes of the two VWAPs, in MW.
        ema_short_span, ema_long_span: The spans of the two EMAs, in trades.
        threshold: The margin by which the short VWAP must exceed the long VWAP, in EUR/MWh.
        gate: The exclusive upper bound on forecast minus expected load, in MW.
        limit_markup: The markup added to the short VWAP to give the limit price, in EUR/MWh.
        opens, closes: How long before delivery the strategy's trading window opens and closes.
        poll_pause: The interval between evaluations of the live signal.
        product, spot_series, load_series: The labels that select the three inputs.
    """

    short_window: float = 5
    long_window: float = 20
    ema_short_span: int = 5
    ema_long_span: int = 20
    threshold: float = 5
    gate: float = -300
    limit_markup: float = 20
    opens: timedelta = timedelta(hours=4)
    closes: timedelta = DEADLINE
    poll_pause: timedelta = timedelta(seconds=30)
    product: str = HOURLY_PRODUCT
    spot_series: Mapping[str, object] = field(default_factory=SPOT_SERIES.copy)
    load_series: Mapping[str, object] = field(default_factory=LOAD_SERIES.copy)

    def __post_init__(self):
        if self.opens <= self.closes:
            raise ValueError("the watched trading must open before it closes")
        self.indicators()

    def indicators(self) -> dict[str, Scan]:
        """Return the four indicators by column name, rejecting out-of-range windows and spans."""
        vwaps = map(VolumeVwap, (self.short_window, self.long_window))
        emas = map(Ema, (self.ema_short_span, self.ema_long_span))
        return dict(zip(INDICATORS, [*vwaps, *emas], strict=True))

    def polls(self) -> SnapshotSchedule:
        """Return a delivery's poll schedule, from the window's start until just before the deadline."""
        n_polls = -((self.closes - self.opens) // self.poll_pause)
        return SnapshotSchedule(self.opens, self.poll_pause, n_polls)

    def deadline(self, delivery: Column | str = PERIOD) -> Column:
        """Return the time at which a delivery's trading window closes."""
        return shift_time(delivery, -self.closes)

    def target_delivery(self, now: Column | str) -> Column:
        """Return the latest delivery hour whose trading window has opened by ``now``."""
        return floor_time(shift_time(now, self.opens), HOUR)

    def in_watched_trading(self) -> Column:
        """Return true for trades executed within the trading window, bounds inclusive."""
        return col(EXECUTED).between(shift_time(PERIOD, -self.opens), self.deadline())

    def shows_momentum(self) -> Column:
        """Apply ``has_momentum`` to the four indicator columns."""
        return has_momentum(*INDICATORS, self.threshold)

    def opens_gate(self, delta: Column | str = "forecasted_delta") -> Column:
        """Return true where ``delta`` is below ``gate`` (load is under-forecast); null if unknown."""
        return falls_below(delta, self.gate)

    def limit_price(self) -> Column:
        """Return a signal's maximum buy price: the short VWAP plus the markup."""
        return col("vwap_short") + self.limit_markup


DEFAULT_STRATEGY = Strategy()
