"""Structured Streaming jobs: enrichment of arriving posts, streaming ingest
of landed records with a change feed, and continuously updated reports.

Every query is checkpointed, so a restart with the same checkpoint resumes
after the last committed micro-batch, and every sink is idempotent per
micro-batch, so a batch replayed after a failure changes nothing twice.
"""
