"""Generic DataFrame operators: windows, aggregates, cleaning, quality checks and statistics."""
