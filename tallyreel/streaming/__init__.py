"""Structured Streaming jobs that process files arriving in an input directory.

Each job stores its checkpoint and tables in a work directory and returns a snapshot of its result.
Restarting with the same directory resumes from the checkpoint: Spark replays an unfinished
micro-batch with the same batch ID, and versioned tables commit each batch ID only once.
"""
