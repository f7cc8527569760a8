"""Analytics on runs, records and events beyond the daily report. Each query takes DataFrames and returns one."""
