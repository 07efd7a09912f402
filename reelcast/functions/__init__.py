"""Column expressions shared by all jobs. Nothing here reads data or runs a Spark job."""
