"""Structured Streaming jobs for corpus deliveries landing as files.

Sources read a landing folder of delivery files (Parquet, corpus-line schema); each job
keeps its progress in a checkpoint folder on shared storage, so a restart resumes
where the last committed micro-batch ended. Outputs are written per micro-batch under
the batch's id, replacing any earlier attempt of the same batch, which makes a batch
replayed after a failure write the same files once.
"""
