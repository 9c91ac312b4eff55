"""Structured Streaming jobs: pick-stream deduplication, hourly throughput, continuous
container state, a continuous price audit and a watch for unanswered postings. Each runs from a checkpoint, so a
restart neither loses nor repeats output."""
