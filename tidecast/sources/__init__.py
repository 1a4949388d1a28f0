"""Read tables and CSV datasets, and write results to shared storage."""
