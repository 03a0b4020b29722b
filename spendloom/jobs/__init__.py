"""Batch jobs that load, build, check, publish and maintain a warehouse."""
