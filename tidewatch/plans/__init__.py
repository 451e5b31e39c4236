"""End-to-end pipelines and the named jobs that run them over a data folder."""
