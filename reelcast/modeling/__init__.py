"""Train, select and compare Spark ML models using rolling time-series validation."""
