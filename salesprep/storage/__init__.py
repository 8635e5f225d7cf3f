"""Persisting results to shared storage so that they survive job interruptions."""
