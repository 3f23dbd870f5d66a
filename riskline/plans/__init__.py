"""Jobs that read named tables, run the operators and write results."""
