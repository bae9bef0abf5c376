"""Jobs: functions that take a SparkSession and a data directory and return a result DataFrame."""
