"""Structured Streaming jobs: the same operators as the batch jobs, with
watermarks, checkpoints and sinks that survive restarts."""
