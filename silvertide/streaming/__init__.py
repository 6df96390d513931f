"""Structured Streaming versions of the incremental jobs.

State lives in the target table, not in a state store: ``foreachBatch`` merges each
micro-batch into Silver, or adds it to a history, a replica or the timeline, under a name made
of the stream's id and the batch's number. A repeated batch is recognised by that name, and
only rows at least as new as the stored ones count, so late rows never overwrite newer state.
Progress is kept in the query's checkpoint, so a restart resumes where it stopped.
"""
