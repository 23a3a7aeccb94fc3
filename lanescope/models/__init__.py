"""Models fitted to the trade flows: forecasting, missing-value imputation and early warnings."""
