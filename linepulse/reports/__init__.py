"""Data quality and service reports. Each report is a function that takes DataFrames and returns a DataFrame."""
