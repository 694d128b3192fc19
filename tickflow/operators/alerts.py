"""Price move alerts, each measured from the price of the previous alert (the anchor).

The anchor makes this sequential. However, a slice's final anchor depends only on the first trade in
the slice that triggers an alert, and that trade is always a running high or low of the slice. Slices
are therefore reduced in parallel to those extremes, which suffice to propagate the anchor between them.
"""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnan, isnotnull, when

from tickflow.functions.numbers import is_positive
from tickflow.operators.ordered import Slices
from tickflow.operators.sequential import with_outcome
from tickflow.settings import require_positive

# A running high or low: (index, price, the slice's final anchor if this trade triggers an alert).
Extreme = Sequence[float]
_NO_MOVE = 0.0


@dataclass(frozen=True)
class PriceMove:
    """A price change of at least ``threshold`` in either direction, as a fraction of the anchor price.

    Implements a sequential rule whose state is the anchor price.
    """

    threshold: float = 0.01

    def __post_init__(self) -> None:
        require_positive(threshold=self.threshold)

    def digest(self, values: np.ndarray) -> np.ndarray:
        """Summarize a slice as its count of running highs, then the running highs and lows, each latest first."""
        # Consecutive prices this far apart trigger an alert for any anchor, so earlier trades can be skipped.
        low = np.minimum(values[:-1], values[1:])
        high = np.maximum(values[:-1], values[1:])
        jump_indices = np.flatnonzero(low < high * (1 - 3 * self.threshold))
        prices = values[jump_indices[-1] if len(jump_indices) else 0 :].tolist()
        highs, lows = [], []
        for i, price in reversed(list(enumerate(prices))):
            extreme = (i, price, self._last_anchor(price, highs, lows))
            while highs and highs[-1][1] <= price:
                highs.pop()
            while lows and lows[-1][1] >= price:
                lows.pop()
            highs.append(extreme)
            lows.append(extreme)
        return np.append(len(highs), highs + lows)

    def advance(self, state: np.ndarray, summary: np.ndarray) -> np.ndarray:
        """Return the anchor after a slice, given the incoming state and the slice's summary."""
        extremes = summary[1:].reshape(-1, 3).tolist()
        n_highs = int(summary[0])
        highs = extremes[:n_highs]
        lows = extremes[n_highs:]
        return np.array(
            [
                (
                    self._last_anchor(state.item(), highs, lows)
                    if len(state)
                    else highs[-1][2]
                )
            ]
        )

    def decide(self, state: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the anchor that each trade replaces: 0 if none, NaN if it sets the initial anchor."""
        replaced_anchors = np.full(len(values), _NO_MOVE)
        anchor = state.item() if len(state) else np.nan
        threshold = self.threshold
        for i, price in enumerate(values.tolist()):
            if not abs(price / anchor - 1) < threshold:
                replaced_anchors[i], anchor = anchor, price
        return replaced_anchors

    def _last_anchor(
        self, anchor: float, highs: list[Extreme], lows: list[Extreme]
    ) -> float:
        """Return the final anchor for a sequence of trades with these extremes, starting from ``anchor``."""
        if (
            not highs
            or max(highs[0][1] / anchor - 1, 1 - lows[0][1] / anchor) < self.threshold
        ):
            return anchor
        n_rises = bisect_left(
            highs, True, key=lambda high: high[1] / anchor - 1 < self.threshold
        )
        n_falls = bisect_left(
            lows, True, key=lambda low: 1 - low[1] / anchor < self.threshold
        )
        alert_candidates = (
            highs[max(n_rises - 1, 0) : n_rises] + lows[max(n_falls - 1, 0) : n_falls]
        )
        return min(alert_candidates)[2] if alert_candidates else anchor


def find_anchor_trades(
    trades: DataFrame, rule: PriceMove = PriceMove(), order_by: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the trades that become their symbol's anchor, with the anchor that they replace.

    These are the symbol's first trade, whose ``anchor_price`` is null, and every alert: a trade whose
    ``price_change`` from the anchor reaches the ``rule`` threshold. Duplicate trades never trigger an alert.
    """
    trades = trades.filter(isnotnull("symbol") & is_positive("price"))
    slices = Slices.of(trades, *order_by)
    evaluated = with_outcome(
        slices.uncrowded(trades), slices, "symbol", col("price"), rule
    )
    anchor = when(~isnan("outcome"), col("outcome"))
    return evaluated.filter(col("outcome") != _NO_MOVE).select(
        *trades.columns,
        anchor.alias("anchor_price"),
        (col("price") / anchor - 1).alias("price_change")
    )
