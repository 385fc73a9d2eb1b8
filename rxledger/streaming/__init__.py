"""Structured Streaming jobs over arriving invoice lines.

Each job reads the lines as a file stream, keeps its progress in a checkpoint
folder, and writes to a sink that is exactly-once across restarts: either
Spark's file sink (its commit log lists the files of each batch), or a
``foreachBatch`` writer that writes every attempt of a batch to a new folder with
a commit record, and reads back one committed attempt per batch, so a batch
replayed after a failure is counted once and nothing is overwritten.
"""
