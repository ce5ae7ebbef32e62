"""Readers and writers: bucket listings, archives, CSV files, weather API responses and stored tables."""
