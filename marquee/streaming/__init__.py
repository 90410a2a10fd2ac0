"""Structured Streaming jobs that keep royalty tables current as report files arrive."""
