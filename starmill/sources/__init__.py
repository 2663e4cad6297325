"""Reading raw tables and CSV files, and publishing result tables."""
