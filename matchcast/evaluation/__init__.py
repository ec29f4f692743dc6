"""Forecast metrics, walk-forward backtests and data quality audits."""
