"""Structured Streaming jobs over export files arriving in a folder.

Every job reads the exports as a file stream with the declared schema, keeps
its aggregates in Spark's checkpointed state store, and writes results with
``foreachBatch`` into versioned tables.  State updates arrive as absolute
values (update mode), so writing a micro-batch twice stores the same table:
a restart from the checkpoint neither loses nor double counts rows.  No
watermark is set: late rows are never dropped, they update their own key.
"""
