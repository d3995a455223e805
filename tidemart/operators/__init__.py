"""Table-level operators: versioned history, incremental merges, the daily replay and data checks."""
