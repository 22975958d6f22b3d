"""Batch jobs that orchestrate operators, write outputs and report results."""
