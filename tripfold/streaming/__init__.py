"""Structured Streaming jobs over a folder that receives trip feed files.

Every job reads the folder with an explicit schema, processes each
micro-batch with ``foreachBatch`` and keeps its progress in a checkpoint, so a
stopped job picks up where it left off. Output tables are keyed by batch id:
replaying a batch after a failure rewrites the same folder instead of adding
rows twice.
"""
