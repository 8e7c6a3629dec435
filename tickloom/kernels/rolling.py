"""Rolling volatility and maximum drawdown of a price series."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def window_risk(prices: np.ndarray, window_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the volatility and maximum drawdown of each window of ``window_size`` prices, or NaN where undefined."""
    n_windows = len(prices) - window_size + 1
    with np.errstate(all="ignore"):
        has_return = prices[:-1] != 0
        # Each column of these views is one window.
        returns = sliding_window_view(
            np.where(has_return, np.diff(prices) / prices[:-1], 0.0), n_windows
        )
        valid_mask = sliding_window_view(has_return, n_windows)
        count = valid_mask.sum(axis=0)
        deviations = (returns - returns.sum(axis=0) / count) * valid_mask
        volatility = np.sqrt(np.square(deviations).sum(axis=0) / count)

        windows = sliding_window_view(prices, n_windows)
        peaks = np.maximum.accumulate(windows, axis=0)
        peaks[peaks == 0] = np.nan
        return volatility, np.abs(np.fmin.reduce((windows - peaks) / peaks, axis=0))
