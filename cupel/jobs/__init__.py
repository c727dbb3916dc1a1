"""Scheduled batch jobs that maintain the storage layers."""
