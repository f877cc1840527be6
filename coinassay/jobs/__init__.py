"""Scheduled jobs that read a store and write tables. All are safe to rerun."""
