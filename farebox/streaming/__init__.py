"""Structured Streaming jobs: Silver, the hourly rollup and quality counts maintained as files arrive."""
