"""The analyses: functions from the input DataFrames to a result DataFrame."""
