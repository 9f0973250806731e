"""Incremental and streaming jobs.

Every job here consumes numbered batches: a loop over batches of a table,
or a Structured Streaming query whose ``foreachBatch`` hands over each
micro-batch with its epoch id. State lives in write-once folders per batch
id (per-batch stores, versioned result tables); a batch replayed after a
stop commits the same rows again and readers take one committed attempt.
A line delivered again, however late, is recognised and counted once: by
the stream's de-duplication state, or by the store of lines already
counted when batches come from a table.
"""
