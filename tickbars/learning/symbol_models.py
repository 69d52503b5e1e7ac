"""Per-symbol models: a log-linear price trend and GARCH(1,1) volatility."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.operators.series import (
    SeriesBatch,
    collect_series,
    map_series,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

GRID_STEP = 0.05
MAX_PERSISTENCE = 0.95


def fit_log_price_trends(
    closes: DataFrame, min_days: int = 10, horizon_days: int = 7
) -> DataFrame:
    """Regress each symbol's log close on calendar day and project the close `horizon_days` ahead."""
    fits = (
        closes.selectExpr(
            "symbol", "double(unix_date(trade_date)) AS day", "ln(close_price) AS level"
        )
        .groupBy("symbol")
        .agg(
            F.expr("count(*) AS day_count"),
            F.expr("regr_slope(level, day) AS slope"),
            F.expr("avg(level) AS mean_level"),
            F.expr("min(day) - avg(day) AS first_day"),
            F.expr("max(day) - avg(day) AS last_day"),
            F.expr(
                "if(min(level) = max(level), NULL, regr_r2(level, day)) AS r_squared"
            ),
        )
    )
    return fits.where(f"day_count >= {min_days}").selectExpr(
        "symbol",
        "day_count",
        "exp(slope) AS daily_growth",
        "exp(mean_level + slope * first_day) AS start_level",
        f"exp(mean_level + slope * (last_day + {horizon_days})) AS projected_close",
        "r_squared",
    )


def _parameter_grid() -> tuple[np.ndarray, np.ndarray]:
    """Return all (alpha, beta) pairs in steps of `GRID_STEP` whose sum is at most `MAX_PERSISTENCE`."""
    steps = round(MAX_PERSISTENCE / GRID_STEP)
    alpha, beta = np.round(
        GRID_STEP
        * np.array([(i, j) for i in range(steps + 1) for j in range(steps + 1 - i)]).T,
        2,
    )
    # Floating-point rounding puts some boundary sums one ULP above the limit.
    return alpha, np.where(alpha + beta > MAX_PERSISTENCE, np.nextafter(beta, 0), beta)


def _fit_garch(batch: SeriesBatch) -> dict:
    """Run the GARCH recursion vectorised over symbols and grid points, and return each symbol's best fit."""
    alpha, beta = _parameter_grid()
    squared_returns = batch.values**2
    base_variance = np.add.reduceat(squared_returns, batch.starts) / batch.lengths
    omega = np.outer(base_variance, 1 - alpha - beta)
    variance = np.outer(base_variance, np.ones_like(alpha))
    loss = np.zeros_like(variance)
    for series_idx, value_idx in batch.steps():
        prev_variance = variance[series_idx]
        squared_return = squared_returns[value_idx, None]
        loss[series_idx] += np.log(prev_variance) + squared_return / prev_variance
        variance[series_idx] = (
            omega[series_idx] + alpha * squared_return + beta * prev_variance
        )
    best_idx = loss.argmin(axis=1)
    return {
        "symbol": batch.symbols,
        "return_count": batch.lengths.astype(np.int64),
        "base_variance": base_variance,
        "alpha": alpha[best_idx],
        "beta": beta[best_idx],
        "next_volatility": np.sqrt(variance[np.arange(len(best_idx)), best_idx]),
    }


def fit_garch_models(returns: DataFrame, min_returns: int = 40) -> DataFrame:
    """Fit GARCH(1,1) to each symbol with a non-zero return and forecast its next-day volatility.

    The long-run variance is fixed at the mean squared return. Alpha and beta are chosen by grid search
    to maximise the Gaussian likelihood, which has too many local maxima for hill climbing.
    """
    series = collect_series(returns, "daily_return", min_returns).where(
        "exists(values, value -> value <> 0)"
    )
    schema = "symbol string, return_count bigint, base_variance double, alpha double, beta double, next_volatility double"
    return map_series(series, _fit_garch, schema)
