"""Sources: typed collision tables, raw CSV export lines and CSV files."""
