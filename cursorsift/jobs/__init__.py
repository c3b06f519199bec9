"""Batch jobs that read from an input folder and write their results to an output folder."""
