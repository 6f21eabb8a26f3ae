"""Data quality checks for inputs and outputs: source audits, report validation and run-to-run comparison."""
