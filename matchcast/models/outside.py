"""External forecasts, used for calibration, blending and evaluation but never as input to this project's models."""

from pyspark.sql import DataFrame

from matchcast.functions.numeric import is_finite

# Saved temperature-scaling parameter that calibrates the external forecaster's overconfident logits.
EXTERNAL_FORECAST_TEMPERATURE = 1.8841


def calibrate_valid_forecasts(
    forecasts: DataFrame, temperature: float = EXTERNAL_FORECAST_TEMPERATURE
) -> DataFrame:
    """Return the raw ``logit``, calibrated ``model_logit`` and points of each forecast with a finite logit."""
    return forecasts.filter(is_finite("home_logit")).selectExpr(
        "game_id",
        "home_logit AS logit",
        f"home_logit / {temperature!r}D AS model_logit",
        "home_points",
        "away_points",
    )
