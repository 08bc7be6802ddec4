"""Find a store's expired data folders and reclaim their space."""

import logging
import time
from datetime import timedelta

from tillstar.storage.store import STAGING, Store

logger = logging.getLogger(__name__)

DEFAULT_RETENTION = timedelta(days=7)


def expired_folders(store: Store, retention: timedelta) -> list[str]:
    """Return the data folders that have been unreferenced and unmodified for ``retention``.

    The retention period must exceed the longest read and the longest uncommitted write, and any
    catalog that lists the folders must be republished within it. Paths are relative to the store.
    """
    # Reopen the store: the handle may be stale, and the latest commit's folders must be protected.
    store = Store(store.spark, store.root)
    cutoff = time.time() - retention.total_seconds()
    protected = set()
    for version in range(store.version, 0, -1):
        commit = store.commit_record(version)
        protected |= {
            f"{table}/{f}"
            for table, folders in commit["folders"].items()
            for f in folders
        }
        # This commit was current at the cutoff, so earlier ones were already superseded.
        if commit.get("time", 0) <= cutoff:
            break
    return [
        folder
        for folder in _data_folders(store)
        if folder not in protected and store.files.modified_at(folder) <= cutoff
    ]


def reclaim_space(store: Store, retention: timedelta) -> list[str]:
    """Delete the :func:`expired_folders` written by this process, and return the remaining ones.

    The library only deletes data written in the same run. The returned paths are safe to remove
    manually or with the storage system's own tools.
    """
    remaining = []
    for folder in expired_folders(store, retention):
        if store.files.is_own(folder):
            store.files.delete_own(folder)
        else:
            remaining.append(f"{store.root}/{folder}")
    if remaining:
        logger.warning(
            "%d folders from earlier runs are out of use under %s",
            len(remaining),
            store.root,
        )
    return remaining


def _data_folders(store: Store) -> list[str]:
    """List each write's folder, or its partition folders if it is partitioned by period."""

    def children(parent: str, prefix: str) -> list[str]:
        return [
            f"{parent}/{name}"
            for name in store.files.names(parent)
            if name.startswith(prefix)
        ]

    tables = [*store.files.names("."), *children(STAGING, "")]
    writes = (write for table in tables for write in children(table, "write_id=w"))
    return [
        folder for write in writes for folder in children(write, "period=") or [write]
    ]
