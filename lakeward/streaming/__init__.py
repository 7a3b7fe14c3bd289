"""Structured Streaming jobs: each reads arriving files, keeps its progress (and state)
in a checkpoint folder and appends to an output folder, so a stopped job resumes where
it left off without losing or repeating input."""
