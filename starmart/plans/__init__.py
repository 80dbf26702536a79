"""Batch jobs that load sales from delivered files through bronze and silver into the star schema."""
