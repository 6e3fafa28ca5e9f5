"""Batch jobs. Each job reads its inputs, quarantines invalid data and commits one version to a store."""
