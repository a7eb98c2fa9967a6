"""Forecast each symbol's volatility over its next ten bars.

The model is a heterogeneous autoregression (Corsi, 2009): a linear combination of mean absolute
returns over short, medium and long lookback windows. It is fitted on square-root-transformed
values, so residuals are roughly symmetric and a constant price needs no special handling.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    sqrt,
    stddev_samp,
    struct,
    when,
)

from martlet.functions.numbers import finite
from martlet.operators.prices.bars import (
    BAR_KEY,
    DAILY_SERIES,
    deduplicate_bars,
    find_skewed_symbols,
)
from martlet.operators.prices.indicators import returns
from martlet.operators.series import BLOCK_ROWS, Series, apply_over_series

HORIZON = 10
MIN_HISTORY = 20
LOOKBACKS = (5, 20, 60)
_FEATURES = [f"movement_{lookback}" for lookback in LOOKBACKS]

# Larger returns indicate a stock split or a bad quote, and are clipped to avoid distorting the fit.
MAX_ABS_RETURN = 0.5
# Round the fitted weights, as nondeterministic summation order affects their last digits.
_WEIGHT_DIGITS = 6


@dataclass(frozen=True)
class VolatilityModel:
    """Regression weights per lookback window, with ``mean_target`` as the constant baseline.

    Fitting requires more training rows than weights. Otherwise ``fitted`` is false and the
    default weights extrapolate the volatility of the last 20 bars.
    """

    intercept: float = 0.0
    weights: Sequence[float] = (0.0, 1.1, 0.0)
    mean_target: float = 0.0
    largest_move: float = MAX_ABS_RETURN
    fitted: bool = False

    def predict(self) -> Column:
        """Return the finite, non-negative forecast for a row of ``build_forecast_examples``."""
        terms = (
            col(name) * weight
            for name, weight in zip(_FEATURES, self.weights, strict=True)
        )
        return greatest(sum(terms, lit(self.intercept)), lit(0.0)) ** 2


def build_forecast_examples(
    raw: DataFrame, largest_move: float = MAX_ABS_RETURN, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Build the features and target volatility for each deduplicated bar with enough history.

    ``known_on`` is the date ``realized_volatility`` became available, and is null until then.
    Absolute returns are clipped to ``largest_move`` in the features, but not in the target.
    """
    bars = deduplicate_bars(raw).select(*BAR_KEY, "close_price")
    skewed_symbols = find_skewed_symbols(raw, block_rows)
    add_features = partial(_with_features, largest_move=largest_move)
    features_df = apply_over_series(
        bars,
        DAILY_SERIES,
        add_features,
        skewed_symbols,
        max(LOOKBACKS),
        HORIZON,
        block_rows,
    )
    eligible_df = features_df.filter("_eligible")
    return eligible_df.select(*BAR_KEY, *_FEATURES, "known_on", "realized_volatility")


def _with_features(bars: DataFrame, series: Series, largest_move: float) -> DataFrame:
    daily_return = col("_change")
    clipped_abs_return = when(
        daily_return.isNotNull(), least(F.abs(daily_return), lit(largest_move))
    )
    model_cols = {
        name: sqrt(avg(clipped_abs_return).over(series.trailing(lookback)))
        for name, lookback in zip(_FEATURES, LOOKBACKS, strict=True)
    }
    forward_volatility = stddev_samp(daily_return).over(
        series.window.rowsBetween(1, HORIZON)
    )
    model_cols["realized_volatility"] = when(isnotnull("known_on"), forward_volatility)
    base_cols = {
        "_change": returns(series),
        "_eligible": series.position() > MIN_HISTORY,
        "known_on": lead("bar_date", HORIZON).over(series.window),
    }
    return bars.withColumns(base_cols).withColumns(model_cols)


def train_volatility_model(
    examples: DataFrame, cutoff_date: date, largest_move: float = MAX_ABS_RETURN
) -> VolatilityModel:
    """Fit on examples whose target was known before ``cutoff_date``, to avoid data leakage."""
    target = finite(col("realized_volatility"))
    train_df = examples.filter((col("known_on") < cutoff_date) & target.isNotNull())
    row_count, mean_target = train_df.agg(count("*"), avg(target)).first()
    if row_count <= len(_FEATURES):
        return VolatilityModel(
            mean_target=mean_target or 0.0, largest_move=largest_move
        )
    labelled_df = train_df.withColumn("label", sqrt(least(target, lit(largest_move))))
    assembled_df = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        labelled_df
    )
    lr_model = LinearRegression(solver="normal", regParam=1e-4).fit(assembled_df)
    weights = tuple(
        round(float(weight), _WEIGHT_DIGITS)
        for weight in lr_model.coefficients.toArray()
    )
    intercept = round(lr_model.intercept, _WEIGHT_DIGITS)
    return VolatilityModel(intercept, weights, mean_target, largest_move, fitted=True)


def evaluate_forecasts(forecasts: DataFrame, model: VolatilityModel) -> DataFrame:
    """Return one row with the model parameters and the model and baseline mean absolute errors."""
    realized = col("realized_volatility")
    return forecasts.agg(
        count(realized).alias("held_out_rows"),
        avg(F.abs(realized - col("predicted_volatility"))).alias("model_error"),
        avg(F.abs(realized - model.mean_target)).alias("constant_error"),
        struct(
            lit(model.intercept).alias("intercept"),
            lit(list(model.weights)).alias("weights"),
            lit(model.mean_target).alias("mean_target"),
            lit(float(model.largest_move)).alias("largest_move"),
            lit(model.fitted).alias("fitted"),
        ).alias("model"),
    )
