"""Jobs that compose operators, read the stored tables and write results."""
