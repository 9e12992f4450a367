"""Writers and their readers: archives, records, snapshots, bulk-load lines,
messages and trend tables.  Every writer is safe to re-run for the same batch."""
