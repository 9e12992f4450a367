"""DataFrame -> DataFrame operators; each works on tables and inside micro-batches."""
