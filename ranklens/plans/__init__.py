"""Named analyses bound to the warehouse, plus the batch jobs that store them."""
