"""End-to-end, idempotent jobs that read input directories, apply operators and write tables."""
