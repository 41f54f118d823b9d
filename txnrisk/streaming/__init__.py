"""Structured Streaming jobs over landed files and status changes.

Sources are folders that receive one file per landing (or per delivery of status
changes); each micro-batch takes the next file. Sinks are lakehouse tables written from
``foreachBatch``; every sink keeps a batch log so that a batch replayed after a restart
(committed to the table but not yet to the stream checkpoint) is recognised and skipped.
"""
