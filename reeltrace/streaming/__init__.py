"""Structured Streaming versions of the batch jobs.

Each function starts a query and returns it. Without an ``interval`` the query processes all available data
and stops; on restart, it resumes from its checkpoint in the state folder.
"""
