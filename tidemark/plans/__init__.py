"""Composed jobs: the order in which operators apply for each end-to-end flow."""
