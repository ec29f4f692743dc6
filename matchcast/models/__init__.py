"""Fitted models. Training data stays on the executors; only size-checked aggregates are collected to the driver."""
