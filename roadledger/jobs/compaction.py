"""Compaction of the small files written by append jobs and streams."""

from __future__ import annotations

from pyspark.sql.functions import lit

from roadledger.sources.store import Store, Version, partitions_in


def compact(output: Store, max_folders: int = 32) -> Version:
    """Rewrite every table partition that spans more than ``max_folders`` folders.

    Rows and job metadata are unchanged, so the job or stream that owns the output can resume afterwards.
    """
    with output.commit() as pending:
        for name in list(pending.datasets):
            for partition, n_folders in pending.folder_counts(name).items():
                if n_folders > max(max_folders, 1):
                    df = pending.read(name, partitions_in({partition})).hint(
                        "rebalance"
                    )
                    pending.write(
                        name,
                        df,
                        lit(partition) if partition else None,
                        partitions_in({partition}),
                        clustered=True,
                    )
    return pending
