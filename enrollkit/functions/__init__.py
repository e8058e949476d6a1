"""Column functions: dates, text keys and the label rules of the reports."""
