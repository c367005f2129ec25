"""Structured Streaming jobs: till rows and symptom cases processed as they arrive."""
