"""Batch jobs that read from input paths and write to subdirectories of one output directory."""
