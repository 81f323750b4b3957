"""Incremental versions of the cleaning and fact jobs over streamed exports."""
