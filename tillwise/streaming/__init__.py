"""Continuous loads with Structured Streaming.

Landed files are read with ``readStream`` from a landing folder, oldest
first, and each micro-batch is merged into a published table in
``foreachBatch``:

- the stored table carries the ordering columns of each key's winning record
  (for sales: ``landed_at``, ``file_name`` and positions), so a merge is
  ``union`` + last-wins aggregate: an out-of-order or replayed batch can never
  overwrite a newer record;
- each micro-batch writes a new table version named after its batch id and
  then publishes it, so a replay after a crash rewrites only its own,
  identical version;
- the streaming checkpoint records which files were applied; a restart
  resumes after the last committed batch without skipping or re-applying
  files.

No watermark is used: a revision or a reading of any age must still apply.
"""

__all__ = [
    
    
]
