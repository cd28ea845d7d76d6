"""Composed jobs: loads, model builds, whole runs and mart questions."""
