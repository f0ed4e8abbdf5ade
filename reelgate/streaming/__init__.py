"""Long-running streaming jobs, their persisted state and their metrics."""
