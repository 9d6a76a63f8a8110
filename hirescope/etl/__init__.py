"""Batch jobs that extract, clean, merge and publish postings."""
