"""Streaming jobs that keep a `Database` up to date.

Late data is always accepted, so there are no watermarks; keys are checked against the stored tables.
Every job checkpoints to the database's folder, resumes from that checkpoint, and produces the same
final tables regardless of input order or batching.
"""
