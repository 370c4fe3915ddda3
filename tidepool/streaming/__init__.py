"""Streaming runners: the batch operators run per micro-batch with state
carried between batches, plus file-sink jobs that survive restarts."""
