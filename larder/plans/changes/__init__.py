"""Batch processing of the application's change requests: orders, stock corrections and edits.

Each job derives new tables from the day's current rows and the full batch, and overwrites its previous output.
Jobs are therefore idempotent: a rerun, even with later requests appended, applies nothing twice and keeps ids stable.
"""
