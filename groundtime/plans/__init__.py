"""End-to-end jobs. Each public job takes a SparkSession and a folder of source tables (or
explicit paths and options) and returns the resulting DataFrame; jobs that persist stages write
them under the session's checkpoint folder or a folder the caller names."""
