"""End-to-end batch jobs that read sources, transform them and write the results."""
