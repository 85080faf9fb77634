"""Assembled jobs: the cleaning pipeline and the reports built on it."""
