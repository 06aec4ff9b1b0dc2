"""Micro-batch jobs on Structured Streaming: runner, sinks and the restartable jobs."""
