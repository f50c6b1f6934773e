"""Structured Streaming jobs over the fine-grain sales feed as rows are appended."""
