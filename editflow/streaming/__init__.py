"""Streaming jobs. Each keeps its progress and state in a durable checkpoint, so a
stopped query resumes where it stopped, without loss and without counting twice."""
