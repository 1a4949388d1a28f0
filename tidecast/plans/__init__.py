"""End-to-end pipelines composed from the operators: describe, prepare, export and train."""
