"""Structured Streaming jobs over landing streams of export lines and landed transactions."""
