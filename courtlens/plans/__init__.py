"""The stored-table model and the jobs that answer each question."""
