"""Structured Streaming versions of the daily jobs.

Sources are folders into which new files arrive; each query keeps a
checkpoint so a restart neither repeats nor skips files.  Micro-batches are
handled with ``foreachBatch``: every write a batch makes goes to a folder
named after its batch id and is overwritten on replay, so a batch that is
retried after a failure writes the same result once.
"""
