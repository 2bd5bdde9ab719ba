"""The listing change feed: batch reports and Structured Streaming jobs."""
