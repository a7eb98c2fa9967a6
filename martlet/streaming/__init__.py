"""Continuous monitors built on Structured Streaming.

Each monitor takes a stream and a warehouse and returns a writer that is ready to start; the
caller chooses the trigger. Checkpoints and state are stored in the warehouse, so a restarted
monitor resumes where it stopped.

No monitor sets a watermark: each row is counted exactly once, even if it arrives late or is
redelivered. This costs one entry per id in the RocksDB state store. If a stream's lateness is
bounded, pass it through ``runner.apply_watermark`` so that old ids are evicted from state.
"""
