"""Fit, select and persist regression models. Rows stay on the executors; only bounded-size summaries are collected."""
