"""Table operators.  Each takes and returns DataFrames and runs wholly on Spark."""
