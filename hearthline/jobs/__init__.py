"""Batch jobs that modify a workspace. Each is safe to rerun after an interruption at any point."""
