"""Betting market processing: odds snapshots, game lines, calibration, model-market blending and overlays."""
