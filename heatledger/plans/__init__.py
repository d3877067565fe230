"""Batch jobs that combine operators and write their results to a store.

Except for the nightly run, which commits after each stage, jobs leave the commit to the caller, so
several jobs can be published in a single commit.
"""
