"""Column-level functions shared by every job."""
