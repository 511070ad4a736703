"""Batch jobs. Each reads its inputs, runs operators and writes tables to an output directory."""
