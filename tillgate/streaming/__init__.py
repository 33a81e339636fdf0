"""Structured Streaming jobs that keep the store's tables up to date.

Records can reach the warehouse weeks late, so no job uses a watermark: rows may arrive out of
order, late data is never dropped, and results do not depend on micro-batch boundaries. Each job
resumes from its checkpoint in the store and stops after processing all available data, unless its
``TriggerConfig`` has an interval. Concurrent streams each need their own store. After a job
rewrites a table's files, the streams that read that table rebuild their output tables.
"""
