"""mixspark: marketing-mix modelling as Spark jobs.

Loads versioned weekly marketing data, stages each series' latest snapshot, prepares
model inputs, fits a Bayesian model with carry-over and saturation effects, and turns
saved draws into diagnostics, attribution reports and published run records, all as
ordinary DataFrames.
"""

from mixspark.columns import CHANNELS, ColumnRoles, ModelSpec

__all__ = ["CHANNELS", "ColumnRoles", "ModelSpec"]
