"""Structured Streaming jobs over landing screening rows.

Every job reads its input as a file stream, keeps progress and state in a checkpoint
folder, and runs with ``availableNow`` triggers: each run processes what has landed
since the last one and stops, and a stopped run resumes from its checkpoint without
loss or repeats.  State lives in the RocksDB state store, so deduplication state can
outgrow executor memory.
"""
