"""Streaming versions of jobs whose inputs arrive over time.

Every stream writes, per micro-batch, a partial aggregate to a folder named
after the batch id, replacing whatever an earlier attempt of the same batch
left there.  Spark's checkpoint fixes which rows belong to which batch, so
a restart after a failure replays a batch into the same folder: nothing is
lost and nothing is counted twice.  The current result is the merge of all
partial aggregates, which is small and cheap to compute on read.
"""
