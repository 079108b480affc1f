"""Column-level functions shared by the jobs: text, dates, hashing and geometry."""
