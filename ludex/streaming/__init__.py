"""Structured Streaming jobs: review ingest, live counts, rating refresh and
continuous onboarding.  Each writes its results per micro-batch under a
folder keyed by the batch id, so a batch replayed after a restart finds its
output already published and writes nothing twice."""
