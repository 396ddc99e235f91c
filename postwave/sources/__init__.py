"""Readers for the inputs: topic tables, raw feed lines, keyword files, zone names."""
