"""Structured Streaming jobs: measurements from arriving tiles, bloom alerts,
request contexts and the answers table.  Each runs ``foreachBatch`` against
keyed tables so that a restart from its checkpoint neither loses nor repeats
rows."""
